"""Store tables kept as Parquet folders.

A store is a directory holding one Parquet dataset per table.  Users and orders
live under ``shop_users`` and ``shop_orders``; the other tables under their own
names; the raw topic backlog under ``topic_messages``.

Marts are replaced atomically: each write goes to a new version folder and a
row naming it is appended to the table's version log only after the write
committed, so readers never see a half-written mart and a failed run leaves
the previous version readable.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas as S

BACKLOG = "topic_messages"
REPLAY = "topic_replay"


def table_path(root: str, name: str) -> str:
    """Path of a table inside a store folder (``name.parquet`` if it exists)."""
    plain = f"{root.rstrip('/')}/{name}"
    for path in (plain, plain + ".parquet"):
        if _is_local(root) and os.path.exists(_local(path)):
            return path
    return f"{root.rstrip('/')}/{{{name},{name}.parquet}}"   # either name, by glob


def read_table(spark: SparkSession, root: str, spec: S.TableSpec) -> DataFrame:
    """Read a store table with its declared column names and types."""
    df = spark.read.parquet(table_path(root, spec.store_name))
    return df.select(*[df[c.name].cast(c.dtype).alias(c.name) for c in spec.columns])


def users(spark, root):
    return read_table(spark, root, S.USERS)


def orders(spark, root):
    return read_table(spark, root, S.ORDERS)


def order_details(spark, root):
    return read_table(spark, root, S.ORDER_DETAILS)


def products(spark, root):
    return read_table(spark, root, S.PRODUCTS)


def categories(spark, root):
    return read_table(spark, root, S.CATEGORIES)


def checkouts(spark: SparkSession, root: str) -> DataFrame:
    """How each order was placed: device, payment attempts and seconds at the checkout."""
    return spark.read.parquet(table_path(root, "order_checkouts"))


def backlog(spark: SparkSession, root: str, name: str = BACKLOG) -> DataFrame:
    """The raw topic backlog: topic, partition, offset, timestamp, key, value."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in S.MESSAGE_SCHEMA.fields])


# ---------------------------------------------------------------- versioned marts

def _is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def _local(path: str) -> str:
    return path[5:] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def keyed_writer(df: DataFrame, key: str) -> DataFrameWriter:
    """A writer that adds a Bloom filter on the unique column ``key`` to each row group.

    A search for few keys then skips most row groups, also where keys are in no order.
    """
    return (df.write.option(f"parquet.bloom.filter.enabled#{key}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
            .option(f"parquet.enable.dictionary#{key}", "false"))  # a dictionary would take the filter's place


def replace_folder(df: DataFrame, path: str, aside: str, key: str | None = None) -> None:
    """Write ``df`` and put it in the place of the folder ``path``, which is moved to ``aside``.

    ``df`` may read ``path``.  Readers find the old files or all new ones; only between two
    renames of the file system the folder is missing.  The old one stays under ``aside``
    for those who still read it.
    """
    name = uuid.uuid4().hex
    (keyed_writer(df, key) if key else df.write).parquet(f"{aside}/{name}-new")
    jvm = df.sparkSession.sparkContext._jvm
    new, old, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (f"{aside}/{name}-new", f"{aside}/{name}-old", path))
    files = target.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    for source, to in ((target, old), (new, target)):
        if files.exists(source) and not files.rename(source, to):
            raise OSError(f"can't move {source} to {to}")


def _log(folder: str) -> str:
    return f"{folder.rstrip('/')}/_versions"


#: A row of the log: a new version of the whole table, or of one part of it.
LOG_SCHEMA = "version string, part string"


def replace_table(df: DataFrame, folder: str, partition_by: list[str] | None = None,
                  parts: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``folder``, or of some ``parts`` of it.

    The data goes to a fresh version folder.  Only after that write committed are the
    rows that name it appended to the table's log, all of them in one file, which any file
    system shows whole or not at all.  So readers see the previous version or the
    complete new one, however many parts it changes.  Old versions stay for readers
    still using them.
    """
    spark = df.sparkSession
    version = f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    target = f"{folder.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    (spark.createDataFrame([(version, part) for part in ([None] if parts is None else parts)], LOG_SCHEMA)
     .coalesce(1).write.mode("append").parquet(_log(folder)))
    return target


def current_versions(folder: str, spark: SparkSession) -> dict[str | None, str]:
    """The folder of the table's current version, under None, and of each part changed since.

    Empty before the first write.
    """
    try:
        latest = (spark.read.schema(LOG_SCHEMA).parquet(_log(folder))
                  .groupBy("part").agg(F.max("version").alias("version")).collect())  # one row for each part at most
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return {}
        raise
    found = {r.part: r.version for r in latest}
    return {part: f"{folder.rstrip('/')}/{v}" for part, v in found.items() if v >= found[None]}
