"""Scheduled mart refresh: rebuild from full history and replace the stored mart.

A mart is stored as a Parquet table partitioned by ``month_key`` (``yyyy-MM``)
inside a versioned folder (see ``sources.store.replace_table``):

* a full rebuild writes a new version and switches the pointer only after the
  write committed, so a failed run leaves the previous mart readable;
* an incremental refresh writes only the months it recomputed, as a version of their
  own, and switches all of them in one step; a crash at any point leaves the old mart.

``refresh_marts`` rebuilds user_sales, then product_sales only if the first
succeeded, retrying each mart up to twice.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators import marts
from orderlake.sources import store

log = logging.getLogger(__name__)

MONTH_KEY = "month_key"
MART_KEYS = {
    "user_sales": ["order_month", "loyalty_status"],
    "product_sales": ["order_month", "product_category", "product_name"],
}
MART_COLUMNS = {"user_sales": marts.USER_SALES_COLUMNS, "product_sales": marts.PRODUCT_SALES_COLUMNS}
MART_SCHEMAS = {
    "user_sales": T.StructType([
        T.StructField("order_month", T.TimestampType()), T.StructField("loyalty_status", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in (
            "orders_cnt", "paid_orders", "completed_orders", "pending_orders", "aborted_orders",
            "unique_users")],
        T.StructField("total_order_amount", T.DecimalType(29, 2)),
        T.StructField("avg_order_amount", T.DecimalType(23, 6)),
        T.StructField("total_revenue", T.DecimalType(29, 2)),
        T.StructField("avg_delivery_period", T.DoubleType()),
        T.StructField(MONTH_KEY, T.StringType())]),
    "product_sales": T.StructType([
        T.StructField("order_month", T.TimestampType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in (
            "order_cnt", "ordered_quantity", "aborted_quantity", "paid_quantity",
            "pending_quantity", "completed_quantity")],
        T.StructField("total_amount", T.DecimalType(29, 2)),
        T.StructField("total_revenue", T.DecimalType(29, 2)),
        T.StructField(MONTH_KEY, T.StringType())]),
}


def _with_month_key(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH_KEY, F.date_format("order_month", "yyyy-MM"))


def _ordered(result: DataFrame, name: str) -> DataFrame:
    # The month comes first, as the writer would otherwise sort by it and lose the order.
    return _with_month_key(result).repartition(MONTH_KEY).sortWithinPartitions(MONTH_KEY, *MART_KEYS[name])


def replace_mart(result: DataFrame, folder: str, name: str) -> str:
    """Write a complete mart as a new version (sorted by its keys) and switch to it."""
    return store.replace_table(_ordered(result, name), folder, partition_by=[MONTH_KEY])


def replace_months(result: DataFrame, folder: str, name: str, months: list[str]) -> None:
    """Put ``result`` in the place of the stored mart's ``months`` (``yyyy-MM``).

    A month without a row in ``result`` has none in the mart afterwards.
    """
    if not store.current_versions(folder, result.sparkSession):
        raise FileNotFoundError(f"no stored mart at {folder}")
    within = result.where(F.date_format("order_month", "yyyy-MM").isin(months))
    store.replace_table(_ordered(within, name), folder, partition_by=[MONTH_KEY], parts=months)


def update_months(result: DataFrame, months: DataFrame, folder: str, name: str) -> int:
    """Replace those ``months`` of a stored mart in which ``result`` differs from it.

    ``months`` holds ``order_month`` and ``result`` all rows of these months.  Months that
    stay as they are keep their files.  Returns how many changed.
    """
    fresh = result.checkpoint(eager=True)
    columns = MART_COLUMNS[name]
    stored = (read_mart(result.sparkSession, folder, name)
              .join(F.broadcast(months.select("order_month").distinct()), "order_month", "left_semi").select(*columns))
    now = fresh.select(*columns)
    # one row per calendar month at most
    changed = [r[0] for r in now.subtract(stored).unionByName(stored.subtract(now))
               .select(F.date_format("order_month", "yyyy-MM")).distinct().collect()]
    if changed:
        replace_months(fresh, folder, name, changed)
    return len(changed)


def read_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored mart in key order, with its own columns only."""
    versions = store.current_versions(folder, spark)
    whole = spark.read.schema(MART_SCHEMAS[name]).parquet(versions.pop(None))
    df = whole.where(~F.col(MONTH_KEY).isin([*versions])) if versions else whole
    for path in sorted(set(versions.values())):  # at most one for each month
        months = [month for month, own in versions.items() if own == path]
        df = df.unionByName(spark.read.schema(MART_SCHEMAS[name]).parquet(path).where(F.col(MONTH_KEY).isin(months)))
    return df.select(*MART_COLUMNS[name]).orderBy(*MART_KEYS[name])


def preview(spark: SparkSession, folder: str, name: str, rows: int = 10) -> list:
    """First rows of the stored mart in key order, logged for the operator."""
    head = read_mart(spark, folder, name).limit(rows).collect()
    for r in head:
        log.info("%s: %s", name, r)
    return head


def refresh(spark: SparkSession, build: Callable[[], DataFrame], folder: str, name: str,
            preview_rows: int = 10) -> int:
    """Rebuild one mart from full history, replace it, preview it; returns its row count."""
    replace_mart(build(), folder, name)
    preview(spark, folder, name, preview_rows)
    return read_mart(spark, folder, name).count()


def with_retries(fn: Callable[[], int], retries: int = 2, delay_seconds: float = 0.0) -> int:
    """Run ``fn``; on failure retry up to ``retries`` times, ``delay_seconds`` apart."""
    for attempt in range(retries + 1):
        try:
            return fn()
        except Exception:
            if attempt == retries:
                raise
            log.warning("mart refresh failed (attempt %d), retrying", attempt + 1, exc_info=True)
            time.sleep(delay_seconds)
    raise AssertionError("unreachable")


def refresh_marts(spark: SparkSession, store_dir: str, marts_root: str, retries: int = 2,
                  delay_seconds: float = 0.0) -> DataFrame:
    """Rebuild user_sales, then (only if that succeeded) product_sales.

    Returns one row per mart with the number of rows the stored mart holds.
    """
    def build_users():
        return marts.user_sales(store.orders(spark, store_dir), store.users(spark, store_dir))

    def build_products():
        return marts.product_sales(store.order_details(spark, store_dir),
                                   store.orders(spark, store_dir),
                                   store.products(spark, store_dir),
                                   store.categories(spark, store_dir))

    written = {}
    for name, build in (("user_sales", build_users), ("product_sales", build_products)):
        folder = f"{marts_root.rstrip('/')}/{name}"
        written[name] = with_retries(lambda b=build, f=folder, n=name: refresh(spark, b, f, n),
                                     retries, delay_seconds)
    return spark.createDataFrame([(k, v) for k, v in written.items()],
                                 "mart_name string, rows_written bigint")
