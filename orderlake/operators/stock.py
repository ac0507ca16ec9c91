"""Sharing out stock among the orders that wait for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.marts import FACT_JOIN
from orderlake.operators.ranking import running_totals

PENDING = "Pending"


def allocate_stock(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """What each line of a pending order gets of its product's stock, oldest orders first.

    A line gets its quantity or, if less is left, all that is left; orders that can't be
    shipped in full keep what they got.  ``order_ready`` tells whether all lines of the
    order are served.  Products that aren't in the catalogue and negative stocks count as
    none; a line with a quantity below 1 needs nothing and counts as served.

    What is left for a line follows from the quantities asked for before it, a running
    total that spreads a product in high demand over many tasks.
    """
    pending = orders.where(F.col("status") == F.lit(PENDING)).select("order_id", "order_date")
    asked = (lines.select("order_detail_id", "order_id", "product_id", "quantity")
             .join(pending.hint(FACT_JOIN), "order_id")
             .withColumn("_needed", F.greatest(F.col("quantity"), F.lit(0)).cast("bigint")))
    queued = running_totals(asked, ["order_date", "order_id", "order_detail_id"], {"_up_to": F.col("_needed")}, ["product_id"])
    in_stock = products.select("product_id", F.greatest(F.col("stock_quantity"), F.lit(0)).alias("_stock"))
    left = F.greatest(F.coalesce("_stock", F.lit(0)) - (F.col("_up_to") - F.col("_needed")), F.lit(0))
    shared = (queued.join(in_stock, "product_id", "left")
              .select("order_detail_id", "order_id", "product_id", "quantity", "_needed",
                      F.least("_needed", left).cast("int").alias("allocated")))
    ready = shared.groupBy("order_id").agg(F.bool_and(F.col("allocated") == F.col("_needed")).alias("order_ready"))
    return shared.drop("_needed").join(ready.hint(FACT_JOIN), "order_id").select(
        "order_detail_id", "order_id", "product_id", "quantity", "allocated", "order_ready")


ALLOCATE_STOCK_SQL = """
WITH asked AS (
    SELECT d.order_detail_id, d.order_id, d.product_id, d.quantity, o.order_date,
           greatest(d.quantity, 0) AS needed
    FROM order_details d JOIN shop_orders o ON o.order_id = d.order_id
    WHERE o.status = 'Pending'),
queued AS (
    SELECT a.*, greatest(coalesce(p.stock_quantity, 0), 0) AS stock,
           coalesce(sum(needed) OVER (PARTITION BY a.product_id
                                      ORDER BY order_date, order_id, order_detail_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
    FROM asked a LEFT JOIN products p ON p.product_id = a.product_id),
shared AS (
    SELECT *, CASE WHEN earlier >= stock THEN 0
                   WHEN earlier + needed > stock THEN stock - earlier
                   ELSE needed END AS allocated
    FROM queued)
SELECT order_detail_id, order_id, product_id, quantity, allocated,
       min(allocated = needed) OVER (PARTITION BY order_id) AS order_ready
FROM shared
"""
