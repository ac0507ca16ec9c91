"""Predictive reports: order abort risk and next-month product demand.

``order_abort_risk`` trains a logistic regression (Spark ML, distributed
L-BFGS) on stored orders -- label: status is exactly 'Aborted' -- and scores new
orders.  Features are built with joins and aggregations only:

* order size: log of the total, number of lines, distinct products, units;
* promised delivery time in hours;
* the buyer's loyalty tier (one-hot; unknown tiers share one slot) and account
  age at the time of the order in days.

``product_demand_forecast`` forecasts each product's ordered quantity for the
month after the latest order month as an exponentially weighted average of the
previous ``months`` months (months without orders count as zero).  The weighted
sum is a plain aggregate, so no product-by-month grid is materialized.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions.dates import floor_days, hours_between, month_start
from orderlake.operators.marts import ABORTED
from orderlake.session import stored

FEATURES = ["log_total", "lines", "products", "units", "delivery_hours", "account_days",
            *[f"tier_{t.lower()}" for t in S.LOYALTY_TIERS], "tier_other"]


def order_features(orders: DataFrame, users: DataFrame, lines: DataFrame) -> DataFrame:
    """One feature row per order (orders without lines or without a user included)."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"))
    u = users.select("user_id", "loyalty_status", "registration_date")
    j = (orders.select("order_id", "user_id", "order_date", "delivery_date", "total_amount", "status")
         .join(per_order, "order_id", "left")
         .join(u, "user_id", "left"))
    tiers = [F.when(F.col("loyalty_status") == t, 1.0).otherwise(0.0).alias(f"tier_{t.lower()}")
             for t in S.LOYALTY_TIERS]
    other = F.when(F.col("loyalty_status").isin(*S.LOYALTY_TIERS), 0.0).otherwise(1.0)
    return j.select(
        "order_id", "status",
        F.log1p(F.greatest(F.col("total_amount").cast("double"), F.lit(0.0))).alias("log_total"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
        F.coalesce("products", F.lit(0)).cast("double").alias("products"),
        F.coalesce("units", F.lit(0)).cast("double").alias("units"),
        hours_between("order_date", "delivery_date").alias("delivery_hours"),
        F.coalesce(floor_days("registration_date", "order_date"), F.lit(0)).cast("double")
        .alias("account_days"),
        *tiers, other.alias("tier_other"))


def train_abort_model(features: DataFrame, max_iter: int = 50):
    """Fit scaler and logistic regression on labelled feature rows."""
    labelled = features.withColumn("label", (F.col("status") == F.lit(ABORTED)).cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=0.01),
    ])
    return pipeline.fit(labelled)


def score_abort_risk(model, features: DataFrame) -> DataFrame:
    """Probability that each order ends Aborted."""
    scored = model.transform(features)
    return scored.select("order_id",
                         vector_to_array("probability")[1].alias("abort_probability"))


def order_abort_risk(stored_orders: DataFrame, users: DataFrame, stored_lines: DataFrame,
                     new_orders: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Train on stored orders, score ``new_orders`` (with their own lines).

    Scaling and fitting each read the features again, so these are written once.
    """
    model = train_abort_model(stored(order_features(stored_orders, users, stored_lines), "features"))
    return score_abort_risk(model, order_features(new_orders, users, new_lines))


def product_demand_forecast(lines: DataFrame, orders: DataFrame, products: DataFrame,
                            alpha: float = 0.2) -> DataFrame:
    """Next-month ordered quantity per product: an average of all its months, months
    without a sale included, in which each month weighs ``1 - alpha`` times the next."""
    monthly = (lines.select("order_id", "product_id", "quantity")
               .join(orders.select("order_id", month_start("order_date").alias("m")), "order_id")
               .groupBy("product_id", "m")
               .agg(F.sum(F.col("quantity").cast("bigint")).alias("q")))
    latest = orders.select(F.max(month_start("order_date"))).scalar()
    earliest = orders.select(F.min(month_start("order_date"))).scalar()
    forecast_month = F.add_months(latest, 1).cast("timestamp")
    age = F.months_between(F.lit(forecast_month), F.col("m")).cast("int") - 1
    span = F.months_between(F.lit(forecast_month), earliest)
    norm = 1 - F.pow(F.lit(1 - alpha), span)
    weighted = (monthly.groupBy("product_id")
                .agg(F.sum(F.col("q") * F.lit(alpha) * F.pow(F.lit(1 - alpha), age)).alias("wq")))
    return (products.select("product_id").join(weighted, "product_id", "left")
            .select("product_id", forecast_month.alias("forecast_month"),
                    (F.coalesce("wq", F.lit(0.0)) / norm).cast("double")
                    .alias("forecast_quantity")))
