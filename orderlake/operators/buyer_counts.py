"""Exact numbers of different buyers that add up, kept as bitmaps.

A distinct count can't be added to: whether a new order brings a new buyer depends on all
orders before it.  So a period's buyers are kept as bitmaps, one bit for each user id, 32,768
ids to a bitmap.  Each delivery of orders adds parts of its own, and merging the parts
gives exact counts for months, quarters and years without reading an order again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import month_start
from orderlake.operators.marts import ABORTED, FACT_JOIN

PERIODS = ("month", "quarter", "year")


def buyer_parts(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders, revenue and buyers per month of order date, loyalty tier and range of user ids.

    Orders without a user are left out.  Parts of different orders may be put together in
    any number; see :func:`buyers_by_period`.
    """
    paid = F.when(F.col("status") != F.lit(ABORTED), F.col("total_amount"))
    # A row for each buyer and month first, so that a buyer with many orders is no hot key.
    bought = (orders.groupBy("user_id", month_start("order_date").alias("order_month"))
              .agg(F.count(F.lit(1)).alias("orders_cnt"), F.sum(paid).alias("revenue")))
    tiers = users.select("user_id", "loyalty_status")
    return (bought.join(tiers.hint(FACT_JOIN), "user_id")
            .groupBy("order_month", "loyalty_status", F.bitmap_bucket_number("user_id").alias("bucket"))
            .agg(F.sum("orders_cnt").alias("orders_cnt"), F.sum("revenue").cast("decimal(29,2)").alias("revenue"),
                 F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("buyers")))


def buyers_by_period(parts: DataFrame) -> DataFrame:
    """Orders, different buyers and revenue per calendar month, quarter and year and loyalty tier.

    A buyer counts once in each period, in however many months and parts they appear.
    """
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "order_month").alias("period_start")) for p in PERIODS])
    keys = ["period", "period_start", "loyalty_status"]
    merged = (parts.select("*", F.inline(periods)).groupBy(*keys, "bucket")
              .agg(F.sum("orders_cnt").alias("orders_cnt"), F.sum("revenue").alias("revenue"),
                   F.bitmap_count(F.bitmap_or_agg("buyers")).alias("buyers")))
    return merged.groupBy(*keys).agg(
        F.sum("orders_cnt").alias("orders_cnt"), F.sum("buyers").alias("unique_buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(29,2)").alias("revenue"))


def add_parts(parts: DataFrame, folder: str, delivery: str) -> None:
    """Store the parts of one delivery of orders; storing it again replaces them."""
    parts.write.mode("overwrite").parquet(f"{folder}/delivery={delivery}")


def stored_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The parts of all deliveries."""
    return spark.read.parquet(folder).drop("delivery")
