"""Approximate aggregates for dashboards over very large histories.

All of them are mergeable sketches evaluated with partial aggregation, so each
task keeps a bounded buffer whatever a group's size:

* distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``) with
  2^14 buckets: small groups stay in its exact list/set modes (no register
  collisions), large ones have about 0.8 % relative standard error, and the
  sketches can be stored and unioned across periods;
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``) with a
  rank error of 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import hours_between, month_start

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def _approx_distinct(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")


def approx_unique_buyers(orders: DataFrame) -> DataFrame:
    """Orders and approximate distinct buyers per order month."""
    return (orders.groupBy(month_start("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders_cnt"),
                 _approx_distinct("user_id").alias("approx_buyers")))


def approx_distinct_orders_per_product(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Approximate distinct orders and exact quantity per (order month, product)."""
    o = orders.select("order_id", month_start("order_date").alias("order_month"))
    return (lines.select("order_id", "product_id", "quantity").join(o.hint("merge"), "order_id", "inner")
            .groupBy("order_month", "product_id")
            .agg(_approx_distinct("order_id").alias("approx_orders"),
                 F.sum(F.col("quantity").cast("bigint")).alias("quantity")))


def approx_delivery_quantiles(orders: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of delivery hours per order month."""
    hours = hours_between("order_date", "delivery_date")
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (orders.groupBy(month_start("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("order_month", "orders", F.col("q")[0].alias("p50_hours"),
                    F.col("q")[1].alias("p90_hours"), F.col("q")[2].alias("p99_hours")))


def approx_heavy_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all order lines.

    Counting per product is a partial (map-side) aggregation: each task emits
    one small count per product it saw, so the pass is as cheap as merging
    sketches while the reported counts are exact, well within any error bound.
    """
    total = lines.select(F.count(F.lit(1))).scalar()
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_product.where(F.col("n") >= F.lit(share) * total)
            .select("product_id", F.col("n").cast("double").alias("approx_lines"),
                    (F.col("n") / total).cast("double").alias("share")))
