"""Dense key assignment that continues an id sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ranking import positions


def max_key(rows: DataFrame, key: str) -> Column:
    """The highest value of ``key`` as a scalar column (NULL for an empty table)."""
    return rows.select(F.max(key)).scalar()


def assign_keys(rows: DataFrame, order: list[str], after: Column | int = 0,
                name: str = "id") -> DataFrame:
    """Give ``rows`` consecutive ids ``after + 1 .. after + n`` in ``order``.

    ``order`` must be unique (end it with a key); the ids are then dense and
    the same for any partitioning.  An empty table continues from 0.
    """
    start = F.coalesce(F.lit(after) if isinstance(after, int) else after, F.lit(0))
    numbered = positions(rows, order, name="_seq")
    return numbered.withColumn(name, (start + F.col("_seq")).cast("bigint")).drop("_seq")


# DuckDB statement stating the numbering of every stored order as new.
ASSIGN_KEYS_SQL = """
SELECT order_id, order_date AT TIME ZONE 'UTC' AS order_date,
       row_number() OVER (ORDER BY order_date, order_id) AS new_id
FROM shop_orders
"""
