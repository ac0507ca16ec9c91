"""Buyer, product and calendar reports over the store tables.

All reports are single-pass aggregations or joins planned by Catalyst.  Where
an ordering is needed over a group that can be arbitrarily large (all users,
one hot buyer, one month), positions come from ``ranking.positions`` instead of
a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import floor_days, hours_between, micros_between, month_start
from orderlake.operators.marts import ABORTED, FACT_JOIN
from orderlake.operators.ranking import nearest_rank, positions



def _not_aborted():
    return F.col("status") != F.lit(ABORTED)


def _zero_money():
    return F.lit(0).cast("decimal(29,2)")


def late_order_months(accepted_orders: DataFrame) -> DataFrame:
    """Per order month: replicated orders, late ones (dated over a day before their
    message), the greatest lateness in whole days, and the latest broker time."""
    o = accepted_orders.select(month_start("order_date").alias("order_month"), "order_date",
                               F.col("_src.timestamp").alias("broker_time"))
    late = micros_between("order_date", "broker_time") > F.lit(86_400_000_000)
    return (o.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(late, 1)).alias("late_orders"),
        F.max(floor_days("order_date", "broker_time")).alias("max_lateness_days"),
        F.max("broker_time").alias("last_broker_time")))


def user_lifetime_value(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per user (with or without orders): order count, revenue, first and last order."""
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders_cnt"),
        F.sum(F.when(_not_aborted(), F.col("total_amount"))).alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    return (users.select("user_id", "loyalty_status").join(per_user, "user_id", "left")
            .select("user_id", "loyalty_status",
                    F.coalesce("orders_cnt", F.lit(0)).cast("bigint").alias("orders_cnt"),
                    F.coalesce("revenue", _zero_money()).cast("decimal(29,2)").alias("revenue"),
                    "first_order_date", "last_order_date"))


def monthly_revenue_rollup(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per (month, tier), per month, and overall."""
    j = (orders.select("user_id", "status", "total_amount",
                       month_start("order_date").alias("order_month"))
         .join(users.select("user_id", "loyalty_status").hint(FACT_JOIN), "user_id", "inner"))
    agg = j.rollup("order_month", "loyalty_status").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("orders_cnt"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum(F.when(_not_aborted(), F.col("total_amount"))).alias("revenue"))
    level = (F.when(F.col("_g") == 0, "tier").when(F.col("_g") == 1, "month").otherwise("all"))
    return agg.select(level.alias("level"), "order_month", "loyalty_status", "orders_cnt",
                      "unique_users", F.col("revenue").cast("decimal(29,2)").alias("revenue"))


def top_products_by_revenue(lines: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most non-aborted revenue per month (ties: lower id)."""
    paid = orders.where(_not_aborted()).select("order_id", month_start("order_date").alias("order_month"))
    per_product = (lines.select("order_id", "product_id", "quantity", "total_amount")
                   .join(paid.hint(FACT_JOIN), "order_id", "inner")
                   .groupBy("order_month", "product_id")
                   .agg(F.sum("total_amount").alias("revenue"),
                        F.sum(F.col("quantity").cast("bigint")).alias("quantity")))
    w = Window.partitionBy("order_month").orderBy(F.col("revenue").desc(), F.col("product_id"))
    return (per_product.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("order_month", "rank", "product_id", "revenue", "quantity"))


def _month_index(ts) -> F.Column:
    return F.year(ts) * 12 + F.month(ts)


def cohort_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct active users per (registration cohort month, months since cohort)."""
    u = users.select("user_id", month_start("registration_date").alias("cohort_month"))
    sizes = u.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # One row for each buyer and month: a buyer with many orders is no hot key of the join.
    active = (orders.select("user_id", month_start("order_date").alias("order_month")).distinct()
              .join(u.hint(FACT_JOIN), "user_id", "inner")
              .select("user_id", "cohort_month",
                      (_month_index(F.col("order_month")) - _month_index(F.col("cohort_month")))
                      .cast("int").alias("month_offset"))
              .groupBy("cohort_month", "month_offset")
              .agg(F.count_distinct("user_id").alias("active_users")))
    return (active.join(sizes, "cohort_month", "inner")
            .select("cohort_month", "month_offset", "cohort_size", "active_users"))


def frequent_product_pairs(lines: DataFrame, min_orders: int = 3, chunk: int = 1000) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` baskets, with lift.

    Baskets are distinct (order, product) pairs.  A product in fewer than
    ``min_orders`` baskets cannot be in a frequent pair, so such products are
    pruned first (a-priori pruning).
    """
    baskets = lines.select("order_id", "product_id").distinct()
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders_n"))
    total = baskets.select(F.count_distinct("order_id")).scalar()
    frequent = support.where(F.col("orders_n") >= min_orders).select("product_id")
    pairs = (products_together(baskets.join(frequent, "product_id", "left_semi"), chunk)
             .where(F.col("orders_together") >= min_orders))
    sa = support.select(F.col("product_id").alias("product_a"), F.col("orders_n").alias("na"))
    sb = support.select(F.col("product_id").alias("product_b"), F.col("orders_n").alias("nb"))
    return (pairs.join(sa, "product_a").join(sb, "product_b")
            .select("product_a", "product_b", "orders_together",
                    (F.col("orders_together").cast("double") * total
                     / (F.col("na").cast("double") * F.col("nb"))).alias("lift")))


def products_together(baskets: DataFrame, chunk: int = 1000) -> DataFrame:
    """In how many orders each two products (``product_a < product_b``) occur together.

    ``baskets`` holds distinct (order, product) pairs and is joined with itself on
    the order.  An order with more than ``chunk`` products is cut into hash chunks
    of about that size and each pair of chunks is joined under its own key, so no
    task ever holds more than two chunks of one basket, however large the basket.
    """
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    items = (baskets.join(sizes, "order_id")
             .withColumn("m", F.greatest(F.ceil(F.col("n") / F.lit(chunk)), F.lit(1)).cast("int"))
             .withColumn("c", F.pmod(F.xxhash64("product_id"), F.col("m")).cast("int")))
    left = items.select("order_id", F.col("product_id").alias("x"), F.col("c").alias("lo"),
                        F.explode(F.sequence(F.col("c"), F.col("m") - 1)).alias("hi"))
    right = items.select("order_id", F.col("product_id").alias("y"), F.col("c").alias("hi"),
                         F.explode(F.sequence(F.lit(0), F.col("c"))).alias("lo"))
    joined = (left.join(right.hint(FACT_JOIN), ["order_id", "lo", "hi"], "inner")
              .where((F.col("lo") < F.col("hi")) | (F.col("x") < F.col("y"))))
    return (joined.select(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))


def delivery_time_percentiles(orders: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of delivery hours per order month."""
    o = orders.select("order_id", month_start("order_date").alias("order_month"),
                      hours_between("order_date", "delivery_date").alias("hours"))
    ranked = positions(o, ["hours", "order_id"], ["order_month"])
    stats = o.groupBy("order_month").agg(F.count(F.lit(1)).alias("orders"),
                                         F.max("hours").alias("max_hours"))
    targets = stats.select("order_month", "orders", "max_hours",
                           nearest_rank(F.col("orders"), 1, 2).alias("k50"),
                           nearest_rank(F.col("orders"), 9, 10).alias("k90"))
    picked = (ranked.join(F.broadcast(targets.select("order_month", "k50", "k90")), "order_month")
              .where((F.col("pos") == F.col("k50")) | (F.col("pos") == F.col("k90")))
              .groupBy("order_month")
              .agg(F.max(F.when(F.col("pos") == F.col("k50"), F.col("hours"))).alias("p50_hours"),
                   F.max(F.when(F.col("pos") == F.col("k90"), F.col("hours"))).alias("p90_hours")))
    return (targets.join(picked, "order_month", "left")
            .select("order_month", "orders", "p50_hours", "p90_hours", "max_hours"))


def stock_coverage(products: DataFrame, lines: DataFrame, orders: DataFrame,
                   window_days: int = 30) -> DataFrame:
    """Per product: quantity ordered in the last ``window_days`` days of order history
    (non-aborted orders) and the days of stock that rate covers."""
    latest = orders.select(F.max("order_date")).scalar()
    recent = (orders
              .where((F.col("order_date") > latest - F.expr(f"INTERVAL {window_days} DAYS"))
                     & (F.col("order_date") <= latest) & _not_aborted())
              .select("order_id"))
    demand = (lines.select("order_id", "product_id", "quantity").join(recent, "order_id", "inner")
              .groupBy("product_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("q")))
    return (products.select("product_id", "stock_quantity").join(demand, "product_id", "left")
            .select("product_id", "stock_quantity",
                    F.coalesce("q", F.lit(0)).cast("bigint").alias("ordered_30d"),
                    F.when(F.coalesce("q", F.lit(0)) > 0,
                           F.col("stock_quantity").cast("double") * window_days / F.col("q"))
                    .alias("cover_days")))


def first_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Each buyer's first order (earliest date, then lowest id) and its delay after
    registration in whole days."""
    firsts = (orders.groupBy("user_id")
              .agg(F.min_by(F.struct("order_id", "order_date"),
                            F.struct("order_date", "order_id")).alias("f"))
              .select("user_id", "f.order_id", "f.order_date"))
    return (firsts.join(users.select("user_id", "registration_date").hint(FACT_JOIN), "user_id",
                        "inner")
            .select("user_id", "order_id", "order_date",
                    floor_days("registration_date", "order_date").alias("days_after_registration")))


def user_order_gaps(orders: DataFrame) -> DataFrame:
    """Each order's position among its buyer's orders and seconds since the previous one."""
    seq = positions(orders.select("order_id", "user_id", "order_date"),
                    ["order_date", "order_id"], ["user_id"], name="order_seq")
    prev = seq.select("user_id", (F.col("order_seq") + 1).alias("order_seq"),
                      F.col("order_date").alias("prev_date"))
    return (seq.join(prev, ["user_id", "order_seq"], "left")
            .select("order_id", "user_id", "order_seq",
                    (micros_between("prev_date", "order_date") / 1_000_000).cast("bigint")
                    .alias("gap_seconds")))


def running_monthly_revenue(orders: DataFrame) -> DataFrame:
    """Monthly non-aborted revenue and its running total.  The running sum runs
    over the monthly table, whose size is bounded by the calendar."""
    monthly = (orders.groupBy(month_start("order_date").alias("order_month"))
               .agg(F.count(F.lit(1)).alias("orders_cnt"),
                    F.coalesce(F.sum(F.when(_not_aborted(), F.col("total_amount"))), _zero_money())
                    .cast("decimal(29,2)").alias("revenue")))
    w = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("order_month", "orders_cnt", "revenue",
                          F.sum("revenue").over(w).cast("decimal(38,2)").alias("cumulative_revenue"))


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 best) per buyer with a
    non-aborted order.  Ranks are global, computed with ``positions``."""
    latest = orders.select(F.max("order_date")).scalar()
    per_user = (orders.where(_not_aborted()).groupBy("user_id")
                .agg(F.max("order_date").alias("last_date"),
                     F.count(F.lit(1)).alias("frequency"),
                     F.sum("total_amount").cast("decimal(29,2)").alias("monetary"))
                .withColumn("recency_days", floor_days(F.col("last_date"), latest))
                .drop("last_date")
                .checkpoint(eager=True))
    n = per_user.count()
    r = positions(per_user.select("user_id", "recency_days"), ["recency_days", "user_id"],
                  name="r_rank")
    f = positions(per_user.select("user_id", F.col("frequency")),
                  [F.col("frequency").desc(), "user_id"], name="f_rank")
    m = positions(per_user.select("user_id", F.col("monetary")),
                  [F.col("monetary").desc(), "user_id"], name="m_rank")

    def score(rank):
        return (F.lit(5) - F.floor(F.lit(5) * (F.col(rank) - 1) / F.lit(n))).cast("int")

    return (per_user
            .join(r.select("user_id", "r_rank"), "user_id")
            .join(f.select("user_id", "f_rank"), "user_id")
            .join(m.select("user_id", "m_rank"), "user_id")
            .select("user_id", "recency_days", "frequency", "monetary",
                    score("r_rank").alias("r_score"), score("f_rank").alias("f_score"),
                    score("m_rank").alias("m_score")))


def orders_before_registration(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders dated strictly before their buyer registered, with whole days early."""
    return (orders.select("order_id", "user_id", "order_date")
            .join(users.select("user_id", "registration_date").hint(FACT_JOIN), "user_id", "inner")
            .where(F.col("order_date") < F.col("registration_date"))
            .select("order_id", "user_id", "order_date", "registration_date",
                    floor_days("order_date", "registration_date").alias("days_early")))


def duplicate_user_emails(users: DataFrame) -> DataFrame:
    """Addresses (trimmed, lower-cased) shared by at least two users."""
    # lower() maps these two letters by their place or to two characters.
    simple = F.translate(F.col("email"), "Σİ", "σi")
    norm = F.lower(F.regexp_replace(simple, r"(?U)^\s+|\s+$", ""))
    return (users.select(norm.alias("email_norm"), "user_id")
            .groupBy("email_norm")
            .agg(F.count_distinct("user_id").alias("users"),
                 F.min("user_id").alias("min_user_id"), F.max("user_id").alias("max_user_id"))
            .where(F.col("users") >= 2))


# DuckDB statements stating what the reports return, over the store tables
# registered as views.  Timestamps are returned as naive UTC.

_MONTH = "date_trunc('month', {} AT TIME ZONE 'UTC')"
_DAYS = "CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"

USER_LIFETIME_VALUE_SQL = """
SELECT u.user_id, u.loyalty_status, count(o.order_id) AS orders_cnt,
       CAST(coalesce(sum(CASE WHEN o.status <> 'Aborted' THEN o.total_amount END), 0)
            AS DECIMAL(29,2)) AS revenue,
       min(o.order_date) AT TIME ZONE 'UTC' AS first_order_date,
       max(o.order_date) AT TIME ZONE 'UTC' AS last_order_date
FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.user_id
GROUP BY u.user_id, u.loyalty_status
"""

MONTHLY_REVENUE_ROLLUP_SQL = """
SELECT CASE GROUPING(order_month, loyalty_status) WHEN 0 THEN 'tier' WHEN 1 THEN 'month'
            ELSE 'all' END AS level,
       order_month, loyalty_status, count(*) AS orders_cnt, count(DISTINCT user_id) AS unique_users,
       CAST(sum(CASE WHEN status <> 'Aborted' THEN total_amount END) AS DECIMAL(29,2)) AS revenue
FROM (SELECT o.user_id, o.status, o.total_amount, u.loyalty_status,
             """ + _MONTH.format("o.order_date") + """ AS order_month
      FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id) j
GROUP BY ROLLUP (order_month, loyalty_status)
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT order_month, CAST(rnk AS INTEGER) AS rank, product_id, revenue, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, product_id) AS rnk
  FROM (SELECT """ + _MONTH.format("o.order_date") + """ AS order_month, d.product_id,
               CAST(sum(d.total_amount) AS DECIMAL(29,2)) AS revenue,
               CAST(sum(d.quantity) AS BIGINT) AS quantity
        FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id
        WHERE o.status <> 'Aborted' GROUP BY 1, 2) a) r
WHERE rnk <= 10
"""

COHORT_RETENTION_SQL = """
WITH u AS (SELECT user_id, """ + _MONTH.format("registration_date") + """ AS cohort_month
           FROM shop_users),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM u GROUP BY 1),
o AS (SELECT user_id, """ + _MONTH.format("order_date") + """ AS m FROM shop_orders),
act AS (SELECT u.cohort_month,
               CAST((year(o.m) * 12 + month(o.m)) - (year(u.cohort_month) * 12 + month(u.cohort_month))
                    AS INTEGER) AS month_offset,
               count(DISTINCT o.user_id) AS active_users
        FROM o JOIN u ON o.user_id = u.user_id GROUP BY 1, 2)
SELECT a.cohort_month, a.month_offset, s.cohort_size, a.active_users
FROM act a JOIN sizes s ON a.cohort_month = s.cohort_month
"""

FREQUENT_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_details),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
tot AS (SELECT count(DISTINCT order_id) AS bn FROM b),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.product_a, p.product_b, p.orders_together,
       CAST(p.orders_together * tot.bn AS DOUBLE) / (sa.n * sb.n) AS lift
FROM p JOIN s sa ON sa.product_id = p.product_a JOIN s sb ON sb.product_id = p.product_b
CROSS JOIN tot
"""

DELIVERY_TIME_PERCENTILES_SQL = """
WITH h AS (SELECT order_id, """ + _MONTH.format("order_date") + """ AS order_month,
                  (epoch_us(delivery_date) - epoch_us(order_date)) / 3.6e9 AS hours
           FROM shop_orders),
r AS (SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY hours, order_id) AS pos,
             count(*) OVER (PARTITION BY order_month) AS n FROM h)
SELECT order_month, max(n) AS orders,
       max(CASE WHEN pos = (n + 1) // 2 THEN hours END) AS p50_hours,
       max(CASE WHEN pos = (9 * n + 9) // 10 THEN hours END) AS p90_hours,
       max(hours) AS max_hours
FROM r GROUP BY order_month
"""

STOCK_COVERAGE_SQL = """
WITH t AS (SELECT max(order_date) AT TIME ZONE 'UTC' AS mx FROM shop_orders),
recent AS (SELECT d.product_id, sum(d.quantity) AS q
           FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id CROSS JOIN t
           WHERE o.order_date AT TIME ZONE 'UTC' > t.mx - INTERVAL 30 DAY
             AND o.order_date AT TIME ZONE 'UTC' <= t.mx
             AND o.status <> 'Aborted'
           GROUP BY 1)
SELECT p.product_id, p.stock_quantity, CAST(coalesce(r.q, 0) AS BIGINT) AS ordered_30d,
       CASE WHEN coalesce(r.q, 0) > 0 THEN CAST(p.stock_quantity AS DOUBLE) * 30 / r.q END
           AS cover_days
FROM products p LEFT JOIN recent r ON p.product_id = r.product_id
"""

FIRST_ORDERS_SQL = """
SELECT user_id, order_id, order_date AT TIME ZONE 'UTC' AS order_date,
       """ + _DAYS.format(end="order_date", start="registration_date") + """ AS days_after_registration
FROM (SELECT o.user_id, o.order_id, o.order_date, u.registration_date,
             row_number() OVER (PARTITION BY o.user_id ORDER BY o.order_date, o.order_id) AS rn
      FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id) x
WHERE rn = 1
"""

USER_ORDER_GAPS_SQL = """
SELECT order_id, user_id, row_number() OVER w AS order_seq,
       (epoch_us(order_date) - epoch_us(lag(order_date) OVER w)) // 1000000 AS gap_seconds
FROM shop_orders
WINDOW w AS (PARTITION BY user_id ORDER BY order_date, order_id)
"""

RUNNING_MONTHLY_REVENUE_SQL = """
SELECT order_month, orders_cnt, revenue,
       CAST(sum(revenue) OVER (ORDER BY order_month ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2))
           AS cumulative_revenue
FROM (SELECT """ + _MONTH.format("order_date") + """ AS order_month, count(*) AS orders_cnt,
             CAST(coalesce(sum(CASE WHEN status <> 'Aborted' THEN total_amount END), 0)
                  AS DECIMAL(29,2)) AS revenue
      FROM shop_orders GROUP BY 1) m
"""

RFM_SCORES_SQL = """
WITH t AS (SELECT max(order_date) AS mx FROM shop_orders),
u AS (SELECT user_id, """ + _DAYS.format(end="any_value(t.mx)", start="max(order_date)") + """
             AS recency_days,
             count(*) AS frequency, CAST(sum(total_amount) AS DECIMAL(29,2)) AS monetary
      FROM shop_orders CROSS JOIN t WHERE status <> 'Aborted' GROUP BY user_id),
n AS (SELECT count(*) AS n FROM u),
r AS (SELECT u.*, row_number() OVER (ORDER BY recency_days, user_id) AS rr,
             row_number() OVER (ORDER BY frequency DESC, user_id) AS fr,
             row_number() OVER (ORDER BY monetary DESC, user_id) AS mr FROM u)
SELECT user_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (rr - 1) / n.n) AS INTEGER) AS r_score,
       CAST(5 - floor(5 * (fr - 1) / n.n) AS INTEGER) AS f_score,
       CAST(5 - floor(5 * (mr - 1) / n.n) AS INTEGER) AS m_score
FROM r CROSS JOIN n
"""

ORDERS_BEFORE_REGISTRATION_SQL = """
SELECT o.order_id, o.user_id, o.order_date AT TIME ZONE 'UTC' AS order_date,
       u.registration_date AT TIME ZONE 'UTC' AS registration_date,
       """ + _DAYS.format(end="u.registration_date", start="o.order_date") + """ AS days_early
FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
WHERE o.order_date < u.registration_date
"""

DUPLICATE_USER_EMAILS_SQL = """
SELECT email_norm, count(DISTINCT user_id) AS users, min(user_id) AS min_user_id,
       max(user_id) AS max_user_id
FROM (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm, user_id
      FROM shop_users) x
GROUP BY email_norm HAVING count(DISTINCT user_id) >= 2
"""
