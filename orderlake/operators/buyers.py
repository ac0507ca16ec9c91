"""What is known of buyers over time: their history before each order, and who is active."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import month_start
from orderlake.operators.marts import ABORTED, FACT_JOIN
from orderlake.operators.ranking import running_totals


def order_history_features(orders: DataFrame, checkouts: DataFrame) -> DataFrame:
    """For every order, its checkout and its buyer's history as known when it was placed.

    An order counts from its order date, its outcome once the delivery date has passed as
    well.  Only what happened before an order is counted, so later orders never change its
    row, and orders placed at the same instant don't see each other.

    Each order adds two events to its buyer's history, its placing and its outcome; what
    an order sees is the running total of these up to its own date.  So a buyer with very
    many orders is neither joined with themselves nor held in one task.
    """
    aborted = F.col("status").eqNullSafe(F.lit(ABORTED))
    columns = ["user_id", "order_id"]
    # At one instant, orders look before events are added.
    looks = orders.select(*columns, F.col("order_date").alias("at"), F.lit(0).alias("kind"), aborted.alias("aborted"),
                          F.lit(None).cast("decimal(19,2)").alias("paid"))
    placed = orders.select(*columns, F.col("order_date").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("boolean").alias("aborted"),
                           F.lit(None).cast("decimal(19,2)").alias("paid"))
    settled = (orders.where(F.col("delivery_date").isNotNull())
               .select(*columns, F.greatest("order_date", "delivery_date").alias("at"), F.lit(2).alias("kind"),
                       aborted.alias("aborted"), F.when(~aborted, F.col("total_amount")).alias("paid")))
    outcome = F.col("kind") == 2
    history = running_totals(
        looks.unionByName(placed).unionByName(settled), ["at", "kind", "order_id"],
        {"earlier_orders": (F.col("kind") == 1).cast("bigint"),
         "settled_orders": outcome.cast("bigint"),
         "settled_aborted": (outcome & F.col("aborted")).cast("bigint"),
         "settled_revenue": F.col("paid")}, ["user_id"]).where(F.col("kind") == 0)
    checkout = checkouts.select("order_id", "device", "payment_attempts", "checkout_seconds")
    return (history.join(checkout.hint(FACT_JOIN), "order_id", "left")
            .select("order_id", "device", "payment_attempts", "checkout_seconds", "earlier_orders", "settled_orders",
                    "settled_aborted", F.col("settled_revenue").cast("decimal(29,2)").alias("settled_revenue"), "aborted"))


ORDER_HISTORY_FEATURES_SQL = """
SELECT o.order_id, any_value(c.device) AS device, any_value(c.payment_attempts) AS payment_attempts,
       any_value(c.checkout_seconds) AS checkout_seconds,
       count(e.order_id) AS earlier_orders,
       count(e.order_id) FILTER (e.delivery_date < o.order_date) AS settled_orders,
       count(e.order_id) FILTER (e.delivery_date < o.order_date AND e.status = 'Aborted') AS settled_aborted,
       coalesce(sum(e.total_amount) FILTER (e.delivery_date < o.order_date AND e.status <> 'Aborted'), 0)
           ::DECIMAL(29, 2) AS settled_revenue,
       any_value(o.status = 'Aborted') AS aborted
FROM shop_orders o
LEFT JOIN shop_orders e ON e.user_id = o.user_id AND e.order_date < o.order_date
LEFT JOIN order_checkouts c ON c.order_id = o.order_id
GROUP BY o.order_id
"""


def _month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month) - 1


def active_buyers(orders: DataFrame, users: DataFrame, months: int = 12) -> DataFrame:
    """Per month: buyers with an order in the last ``months`` months, and who came and went.

    ``new_buyers`` order for the first time, ``returned_buyers`` again after they had
    dropped out, ``lost_buyers`` drop out.  Months without an order between the first and
    the last are included.

    A buyer's months are compared with the one before and the one after, which tells when
    they come and go; the number of active buyers is the running total of that.  So no
    buyer is repeated for each month in which they are active.
    """
    bought = (orders.select("user_id", _month_number(F.col("order_date")).alias("month")).distinct()
              .join(users.select("user_id").hint(FACT_JOIN), "user_id", "left_semi"))
    own = Window.partitionBy("user_id").orderBy("month")  # a row for each calendar month at most
    near = bought.select("month", F.lag("month").over(own).alias("before"), F.lead("month").over(own).alias("after"))
    away = F.lit(months)
    comes = near.select("month", F.col("before").isNull().cast("int").alias("new"),
                        F.coalesce(F.col("month") - F.col("before") > away, F.lit(False)).cast("int").alias("returned"),
                        F.lit(0).alias("lost"))
    goes = (near.where(F.col("after").isNull() | (F.col("after") - F.col("month") > away))
            .select((F.col("month") + away).alias("month"), F.lit(0).alias("new"), F.lit(0).alias("returned"), F.lit(1).alias("lost")))
    moves = comes.unionByName(goes).groupBy("month").agg(*[F.sum(c).alias(c) for c in ("new", "returned", "lost")])
    span = bought.agg(F.min("month").alias("first"), F.max("month").alias("last")).where(F.col("first").isNotNull())
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("month"))
    # From here on there is one row for each calendar month.
    counted = calendar.join(moves, "month", "left").na.fill(0)
    change = F.col("new") + F.col("returned") - F.col("lost")
    start = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return counted.select(month_start(start.cast("timestamp")).alias("order_month"),
                          F.sum(change).over(Window.orderBy("month")).alias("active_buyers"),
                          F.col("new").alias("new_buyers"), F.col("returned").alias("returned_buyers"),
                          F.col("lost").alias("lost_buyers"))


ACTIVE_BUYERS_SQL = """
WITH bought AS (
    SELECT DISTINCT o.user_id, date_trunc('month', o.order_date::TIMESTAMP) AS m
    FROM shop_orders o WHERE o.user_id IN (SELECT user_id FROM shop_users)),
calendar AS (
    SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM bought),
active AS (
    SELECT DISTINCT c.m, b.user_id FROM calendar c
    JOIN bought b ON b.m <= c.m AND b.m > c.m - INTERVAL 12 MONTH),
firsts AS (SELECT user_id, min(m) AS m FROM bought GROUP BY user_id),
gained AS (
    SELECT a.m, count(*) FILTER (f.m = a.m) AS new_buyers, count(*) FILTER (f.m < a.m) AS returned_buyers
    FROM active a JOIN firsts f ON f.user_id = a.user_id
    WHERE NOT EXISTS (SELECT 1 FROM active p WHERE p.user_id = a.user_id AND p.m = a.m - INTERVAL 1 MONTH)
    GROUP BY a.m),
lost AS (
    SELECT p.m + INTERVAL 1 MONTH AS m, count(*) AS lost_buyers FROM active p
    WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.user_id = p.user_id AND a.m = p.m + INTERVAL 1 MONTH)
    GROUP BY p.m)
SELECT c.m AS order_month, (SELECT count(*) FROM active a WHERE a.m = c.m) AS active_buyers,
       coalesce(g.new_buyers, 0) AS new_buyers, coalesce(g.returned_buyers, 0) AS returned_buyers,
       coalesce(l.lost_buyers, 0) AS lost_buyers
FROM calendar c LEFT JOIN gained g ON g.m = c.m LEFT JOIN lost l ON l.m = c.m
"""
