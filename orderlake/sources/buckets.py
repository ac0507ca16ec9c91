"""Orders and their lines in buckets of ``order_id``.

Both tables are divided in the same way, so a join of an order with its lines, and
whatever is grouped by order, reads matching buckets side by side and shuffles nothing.
Rows are moved once, when they are stored, rather than at each refresh of a mart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas as S

BUCKET_KEY = "order_id"


@dataclass
class OrderBuckets:
    """Bucketed tables ``<name>_orders`` and ``<name>_order_details`` under the folder ``root``.

    ``buckets`` is fixed once rows are stored.  A few hundred MB of lines for each is a
    good size; a session that joins the tables should have no more cores than buckets.
    """

    spark: SparkSession
    root: str
    name: str
    buckets: int

    def table_name(self, spec: S.TableSpec) -> str:
        return f"{self.name}_{spec.name}"

    def attach(self) -> OrderBuckets:
        """Make the tables known to the session's catalog; their files may exist already."""
        for spec in (S.ORDERS, S.ORDER_DETAILS):
            columns = ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in spec.columns)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table_name(spec)} ({columns}) USING parquet CLUSTERED BY ({BUCKET_KEY}) "
                f"SORTED BY ({BUCKET_KEY}) INTO {self.buckets} BUCKETS LOCATION '{self.root.rstrip('/')}/{spec.name}'")
        return self

    def detach(self) -> None:
        """Take the tables out of the catalog.  Their files stay, and frames that read them go on working."""
        for spec in (S.ORDERS, S.ORDER_DETAILS):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(spec)}")

    def table(self, spec: S.TableSpec) -> DataFrame:
        return self.spark.table(self.table_name(spec))

    def append(self, orders: DataFrame, lines: DataFrame) -> None:
        """Store the rows whose keys are not stored yet, so that an append can be repeated.

        Rows without an order id are stored too, those without a key of their own each time.
        """
        for spec, rows in ((S.ORDERS, orders), (S.ORDER_DETAILS, lines)):
            # The order id takes part in the search, which keeps stored rows in their buckets.
            keys = list(dict.fromkeys((BUCKET_KEY, spec.key)))
            new, stored = rows.select(*spec.names).alias("n"), self.table(spec).select(*keys).alias("s")
            same = [new[k].eqNullSafe(stored[k]) if k != spec.key else new[k] == stored[k] for k in keys]
            fresh = new.join(stored, same, "left_anti")
            # One task for each bucket writes one file for it.
            fresh.repartition(self.buckets, BUCKET_KEY).write.insertInto(self.table_name(spec))
