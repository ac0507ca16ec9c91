"""Store tables and marts in a relational database over JDBC.

Reads are split on the table's integer key: the key's bounds are fetched first
(one tiny query) and Spark issues ``num_partitions`` range queries in parallel,
instead of one task reading the whole table.  Columns are cast to the declared
types on read.  Writes declare text columns as ``VARCHAR`` of their limits so
the database can compare them (and accept pushed-down filters).

Connection settings (URL, user, password, driver class) come from the caller.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import TableSpec


@dataclass(frozen=True)
class JdbcStore:
    url: str
    properties: dict = field(default_factory=dict)
    num_partitions: int = 8
    fetch_size: int = 10_000


def key_bounds(spark: SparkSession, db: JdbcStore, table: str, key: str) -> tuple:
    """(min, max) of ``key`` in ``table``; (None, None) when the table is empty.

    The aggregate is pushed down to the database, which quotes identifiers its
    own way, so only two numbers cross the wire.
    """
    t = (spark.read.format("jdbc")
         .options(url=db.url, dbtable=table, pushDownAggregate="true", **db.properties).load())
    cols = {c.lower(): c for c in t.columns}
    row = t.agg(F.min(cols[key.lower()]), F.max(cols[key.lower()])).first()
    return row[0], row[1]


def read_table(spark: SparkSession, db: JdbcStore, spec: TableSpec, table: str | None = None) -> DataFrame:
    """Read a whole store table in parallel range partitions on its key."""
    table = table or spec.store_name
    props = {**db.properties, "fetchsize": str(db.fetch_size)}
    lo, hi = key_bounds(spark, db, table, spec.key)
    if lo is None:
        df = spark.read.jdbc(db.url, table, properties=props)
    else:
        df = spark.read.jdbc(db.url, table, column=spec.key, lowerBound=int(lo),
                             upperBound=int(hi) + 1, numPartitions=db.num_partitions,
                             properties=props)
    cols = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(cols[c.name.lower()]).cast(c.dtype).alias(c.name) for c in spec.columns])


def column_types(schema: T.StructType, limits: dict[str, int] | None = None,
                 default_text: int = 255) -> str:
    """``createTableColumnTypes`` declaring every text column as VARCHAR."""
    limits = limits or {}
    return ", ".join(f"{f.name} VARCHAR({limits.get(f.name, default_text)})"
                     for f in schema.fields if isinstance(f.dataType, T.StringType))


def append_table(df: DataFrame, db: JdbcStore, table: str, limits: dict[str, int] | None = None) -> None:
    """Append rows, creating the table if absent."""
    w = df.write.mode("append")
    types = column_types(df.schema, limits)
    if types:
        w = w.option("createTableColumnTypes", types)
    w.jdbc(db.url, table, properties=db.properties)


def overwrite_table(df: DataFrame, db: JdbcStore, table: str,
                    limits: dict[str, int] | None = None) -> None:
    """Replace a table with ``df``.

    The result is computed and staged by Spark before the target is touched,
    but the database replacement itself (drop and re-create, then insert) is
    not atomic; use the Parquet mart store where readers must never see a
    partial table.
    """
    w = df.checkpoint(eager=True).write.mode("overwrite")
    types = column_types(df.schema, limits)
    if types:
        w = w.option("createTableColumnTypes", types)
    w.jdbc(db.url, table, properties=db.properties)
