"""The monthly sales marts and the joins that feed them.

``user_sales``: ten order measures per (order month, buyer loyalty tier).
``product_sales``: eight line measures per (order month, direct category name,
product name).

Semantics kept on purpose:

* a conditional count is 0 without matches, but a conditional sum is NULL;
* revenue means "status is not exactly 'Aborted'" (case-sensitive);
* product_sales groups by *names*, so same-named products in same-named
  categories merge, and the category is the product's direct one;
* inner joins drop orphans, differently in each mart.

Plan shape: the only fact-to-fact join (lines to orders) is a shuffle join on
``order_id``; before it, lines get the names of their product and category, without a
shuffle unless the catalogue is large, as one product can be on a tenth of all lines.
user_sales adds orders up by buyer and month before it joins the buyers, so a hot buyer
does not land on one task;
product_sales joins on the order, over more partitions the more lines there are, and
counts an order's groups where the join left them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import calendar_days, month_start
from orderlake.operators.dealing import deal, look_up

ABORTED = "Aborted"

#: Join strategy for two tables that both grow with the data (lines and orders,
#: orders and users): a shuffle join, whose skewed keys adaptive execution
#: splits.  Dimension tables of bounded size are left to adaptive execution,
#: which broadcasts them once their runtime size is known.
FACT_JOIN = "merge"

USER_SALES_COLUMNS = [
    "order_month", "loyalty_status", "orders_cnt", "paid_orders", "completed_orders",
    "pending_orders", "aborted_orders", "unique_users", "total_order_amount",
    "avg_order_amount", "total_revenue", "avg_delivery_period",
]
PRODUCT_SALES_COLUMNS = [
    "order_month", "product_category", "product_name", "order_cnt", "ordered_quantity",
    "aborted_quantity", "paid_quantity", "pending_quantity", "completed_quantity",
    "total_amount", "total_revenue",
]


def order_calendar(orders: DataFrame) -> DataFrame:
    """Every order plus ``order_month`` (UTC month start) and ``delivery_period``
    (whole calendar days from order date to delivery date)."""
    return (orders
            .withColumn("order_month", month_start("order_date"))
            .withColumn("delivery_period", calendar_days("order_date", "delivery_date")))


def orders_with_users(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders joined to their buyer (inner), projected to the user_sales inputs."""
    cal = order_calendar(orders.select("order_id", "user_id", "order_date", "delivery_date",
                                       "status", "total_amount"))
    return (cal.join(users.select("user_id", "loyalty_status").hint(FACT_JOIN), "user_id", "inner")
            .select("order_id", "user_id", "order_month", "delivery_period", "status",
                    "total_amount", "loyalty_status"))


def order_lines_enriched(lines: DataFrame, orders: DataFrame, products: DataFrame,
                         categories: DataFrame) -> DataFrame:
    """Lines whose order, product and direct category exist, with the product_sales inputs.

    ``total_amount`` and ``quantity`` are the line's own.
    """
    return _with_orders(_named(lines, products, categories), orders)


def _named(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Lines with the names of their product and its direct category."""
    p = products.select("product_id", F.col("name").alias("product_name"), "category_id")
    c = categories.select("category_id", F.col("name").alias("product_category"))
    return look_up("product_id", lines.select("order_detail_id", "order_id", "product_id", "quantity", "total_amount"),
                   p.join(c, "category_id", "inner").drop("category_id"))


def _with_orders(named: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.select("order_id", month_start("order_date").alias("order_month"), "status")
    return (named.join(o.hint(FACT_JOIN), "order_id", "inner")
            .select("order_detail_id", "order_id", "order_month", "status", "product_category",
                    "product_name", "quantity", "total_amount"))


def _status_is(word: str):
    return F.col("status") == F.lit(word)


def user_sales_from_enriched(enriched: DataFrame) -> DataFrame:
    """Aggregate ``orders_with_users`` rows into the user_sales mart."""
    return (enriched.groupBy("order_month", "loyalty_status").agg(
        F.count("order_id").alias("orders_cnt"),
        F.count(F.when(_status_is("Paid"), 1)).alias("paid_orders"),
        F.count(F.when(_status_is("Completed"), 1)).alias("completed_orders"),
        F.count(F.when(_status_is("Pending"), 1)).alias("pending_orders"),
        F.count(F.when(_status_is(ABORTED), 1)).alias("aborted_orders"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum("total_amount").alias("total_order_amount"),
        F.avg("total_amount").alias("avg_order_amount"),
        F.sum(F.when(F.col("status") != F.lit(ABORTED), F.col("total_amount"))).alias("total_revenue"),
        F.avg("delivery_period").alias("avg_delivery_period"),
    ).select(*USER_SALES_COLUMNS))


def user_sales(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Ten order measures per calendar month of order date and buyer loyalty tier.

    Orders are first added up by buyer and month.  A buyer with very many orders is
    then one row a month in the join, and distinct buyers are a count of rows.
    """
    amount = F.col("total_amount")
    statuses = {"paid_orders": "Paid", "completed_orders": "Completed", "pending_orders": "Pending", "aborted_orders": ABORTED}
    calendar = order_calendar(orders.select("order_id", "user_id", "order_date", "delivery_date", "status", "total_amount"))
    monthly = (deal(["user_id", "order_month"], calendar)[0].groupBy("user_id", "order_month").agg(
        F.count("order_id").alias("orders_cnt"),
        *[F.count(F.when(_status_is(status), 1)).alias(name) for name, status in statuses.items()],
        F.sum(amount).alias("total_order_amount"), F.count(amount).alias("amounts"),
        F.sum(F.when(F.col("status") != F.lit(ABORTED), amount)).alias("total_revenue"),
        F.sum("delivery_period").alias("days"), F.count("delivery_period").alias("deliveries")))
    money = "decimal(29,2)"
    return (monthly.join(users.select("user_id", "loyalty_status").hint(FACT_JOIN), "user_id", "inner")
            .groupBy("order_month", "loyalty_status").agg(
        *[F.sum(name).alias(name) for name in ("orders_cnt", *statuses)],
        F.count(F.lit(1)).alias("unique_users"),
        F.sum("total_order_amount").cast(money).alias("total_order_amount"),
        (F.sum("total_order_amount").cast(money) / F.sum("amounts")).cast("decimal(23,6)").alias("avg_order_amount"),
        F.sum("total_revenue").cast(money).alias("total_revenue"),
        (F.sum("days") / F.sum("deliveries")).alias("avg_delivery_period"),
    ).select(*USER_SALES_COLUMNS))


def product_sales_from_enriched(enriched: DataFrame) -> DataFrame:
    """Aggregate ``order_lines_enriched`` rows into the product_sales mart."""
    qty = F.col("quantity")
    return (enriched.groupBy("order_month", "product_category", "product_name").agg(
        F.count_distinct("order_id").alias("order_cnt"),
        F.sum(qty.cast("bigint")).alias("ordered_quantity"),
        F.sum(F.when(_status_is(ABORTED), qty.cast("bigint"))).alias("aborted_quantity"),
        F.sum(F.when(_status_is("Paid"), qty.cast("bigint"))).alias("paid_quantity"),
        F.sum(F.when(_status_is("Pending"), qty.cast("bigint"))).alias("pending_quantity"),
        F.sum(F.when(_status_is("Completed"), qty.cast("bigint"))).alias("completed_quantity"),
        F.sum("total_amount").alias("total_amount"),
        F.sum(F.when(F.col("status") != F.lit(ABORTED), F.col("total_amount"))).alias("total_revenue"),
    ).select(*PRODUCT_SALES_COLUMNS))


def product_sales(lines: DataFrame, orders: DataFrame, products: DataFrame,
                  categories: DataFrame, bucketed: bool = False) -> DataFrame:
    """Eight line measures per month, direct category name and product name.

    ``bucketed`` lines and orders are stored together by order and stay where they are.
    """
    named = _named(lines, products, categories)
    if not bucketed:
        named, orders = deal("order_id", named.drop("product_id"), orders.select("order_id", "order_date", "status"))
    return product_sales_from_enriched(_with_orders(named, orders))


# DuckDB statements stating what the marts return, over the store tables
# registered as views (shop_orders, shop_users, order_details, products,
# product_categories).  Timestamps are returned as naive UTC.

ORDER_CALENDAR_SQL = """
SELECT order_id, user_id, order_date AT TIME ZONE 'UTC' AS order_date, total_amount, status,
       delivery_date AT TIME ZONE 'UTC' AS delivery_date,
       date_trunc('month', order_date AT TIME ZONE 'UTC') AS order_month,
       CAST(CAST(delivery_date AT TIME ZONE 'UTC' AS DATE)
            - CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS delivery_period
FROM shop_orders
"""

ORDERS_WITH_USERS_SQL = """
SELECT o.order_id, o.user_id,
       date_trunc('month', o.order_date AT TIME ZONE 'UTC') AS order_month,
       CAST(CAST(o.delivery_date AT TIME ZONE 'UTC' AS DATE)
            - CAST(o.order_date AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS delivery_period,
       o.status, o.total_amount, u.loyalty_status
FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
"""

USER_SALES_SQL = """
SELECT order_month, loyalty_status,
       count(order_id) AS orders_cnt,
       count(CASE WHEN status = 'Paid' THEN 1 END) AS paid_orders,
       count(CASE WHEN status = 'Completed' THEN 1 END) AS completed_orders,
       count(CASE WHEN status = 'Pending' THEN 1 END) AS pending_orders,
       count(CASE WHEN status = 'Aborted' THEN 1 END) AS aborted_orders,
       count(DISTINCT user_id) AS unique_users,
       CAST(sum(total_amount) AS DECIMAL(29,2)) AS total_order_amount,
       CAST(CAST((2 * CAST(sum(total_amount) * 100 AS HUGEINT) * 10000 + count(total_amount))
                 // (2 * count(total_amount)) AS DOUBLE) / 1e6 AS DECIMAL(23,6)) AS avg_order_amount,
       CAST(sum(CASE WHEN status <> 'Aborted' THEN total_amount END) AS DECIMAL(29,2)) AS total_revenue,
       avg(delivery_period) AS avg_delivery_period
FROM (""" + ORDERS_WITH_USERS_SQL + """) enriched
GROUP BY order_month, loyalty_status
"""

ORDER_LINES_ENRICHED_SQL = """
SELECT d.order_detail_id, d.order_id,
       date_trunc('month', o.order_date AT TIME ZONE 'UTC') AS order_month, o.status,
       c.name AS product_category, p.name AS product_name, d.quantity, d.total_amount
FROM order_details d
JOIN shop_orders o ON d.order_id = o.order_id
JOIN products p ON d.product_id = p.product_id
JOIN product_categories c ON p.category_id = c.category_id
"""

PRODUCT_SALES_SQL = """
SELECT order_month, product_category, product_name,
       count(DISTINCT order_id) AS order_cnt,
       CAST(sum(quantity) AS BIGINT) AS ordered_quantity,
       CAST(sum(CASE WHEN status = 'Aborted' THEN quantity END) AS BIGINT) AS aborted_quantity,
       CAST(sum(CASE WHEN status = 'Paid' THEN quantity END) AS BIGINT) AS paid_quantity,
       CAST(sum(CASE WHEN status = 'Pending' THEN quantity END) AS BIGINT) AS pending_quantity,
       CAST(sum(CASE WHEN status = 'Completed' THEN quantity END) AS BIGINT) AS completed_quantity,
       CAST(sum(total_amount) AS DECIMAL(29,2)) AS total_amount,
       CAST(sum(CASE WHEN status <> 'Aborted' THEN total_amount END) AS DECIMAL(29,2)) AS total_revenue
FROM (""" + ORDER_LINES_ENRICHED_SQL + """) enriched
GROUP BY order_month, product_category, product_name
"""
