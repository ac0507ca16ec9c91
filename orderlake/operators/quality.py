"""Data-quality checks and reconciliations over the five store tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.operators import marts


def store_constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking a declared constraint or documented value domain.

    ``tables`` maps ``product_categories, products, shop_users, shop_orders,
    order_details`` to their DataFrames.  Reasons: duplicate_key, null,
    too_long (characters), unknown_value (order status, loyalty tier).

    Each table is scanned once for its row checks (every failing check becomes
    one element of an array that is then exploded) and once more for the
    duplicate-key aggregate.
    """
    specs = {"product_categories": S.CATEGORIES, "products": S.PRODUCTS, "shop_users": S.USERS,
             "shop_orders": S.ORDERS, "order_details": S.ORDER_DETAILS}
    domains = {("shop_orders", "status"): S.ORDER_STATUSES,
               ("shop_users", "loyalty_status"): S.LOYALTY_TIERS}
    parts = []
    for table_name, spec in specs.items():
        df = tables[table_name]
        key = spec.key
        checks = []
        for c in spec.columns:
            if c.name != "parent_category_id":
                checks.append((F.col(c.name).isNull(), c.name, "null"))
            if c.max_len:
                checks.append((F.char_length(c.name) > c.max_len, c.name, "too_long"))
            allowed = domains.get((table_name, c.name))
            if allowed:
                checks.append((F.col(c.name).isNotNull() & ~F.col(c.name).isin(*allowed),
                               c.name, "unknown_value"))
        found = F.filter(F.array(*[F.when(cond, F.struct(F.lit(col).alias("column_name"),
                                                          F.lit(reason).alias("reason")))
                                   for cond, col, reason in checks]),
                         lambda x: x.isNotNull())
        row_checks = (df.select(F.col(key).cast("bigint").alias("row_key"),
                                F.explode(found).alias("v"))
                      .select(F.lit(table_name).alias("table_name"), "row_key",
                              "v.column_name", "v.reason"))
        dup = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > 1)
               .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                       F.lit(key).alias("column_name"), F.lit("duplicate_key").alias("reason")))
        parts += [row_checks, dup]
    return reduce(DataFrame.unionByName, parts).distinct()


def orphan_references(users, products, categories, orders, lines) -> DataFrame:
    """Referenced ids that match no row, per undeclared foreign key.

    References are counted per id first (partial aggregation), so the anti join
    sees one row per distinct id rather than one per referencing row.
    """
    relations = [
        ("shop_orders.user_id", orders, "user_id", users, "user_id"),
        ("order_details.order_id", lines, "order_id", orders, "order_id"),
        ("order_details.product_id", lines, "product_id", products, "product_id"),
        ("products.category_id", products, "category_id", categories, "category_id"),
        ("product_categories.parent_category_id", categories, "parent_category_id",
         categories, "category_id"),
    ]
    parts = []
    for name, src, col, ref, ref_key in relations:
        counts = (src.where(F.col(col).isNotNull())
                  .groupBy(F.col(col).alias("missing_id"))
                  .agg(F.count(F.lit(1)).alias("referencing_rows")))
        keys = ref.select(F.col(ref_key).alias("missing_id"))
        parts.append(counts.join(keys, "missing_id", "left_anti")
                     .select(F.lit(name).alias("relation"), "missing_id", "referencing_rows"))
    return reduce(DataFrame.unionByName, parts)


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's total recomputed from its lines (0.00 and 0 lines when none)."""
    per_order = lines.groupBy("order_id").agg(F.sum("total_amount").alias("lines_total"),
                                             F.count(F.lit(1)).alias("line_count"))
    return (orders.select("order_id", "total_amount").join(per_order, "order_id", "left")
            .select("order_id", "total_amount",
                    F.coalesce("lines_total", F.lit(0).cast("decimal(29,2)"))
                    .cast("decimal(29,2)").alias("lines_total"),
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")))


def order_total_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose header total differs from the sum of their stored lines."""
    t = order_totals(orders, lines)
    return (t.where(F.col("total_amount") != F.col("lines_total"))
            .select("order_id", "total_amount", "lines_total", "line_count",
                    (F.col("total_amount") - F.col("lines_total")).cast("decimal(30,2)")
                    .alias("difference")))


def price_snapshot_drift(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: lines whose price snapshot or total disagrees with the catalogue."""
    j = (lines.select("product_id", "quantity", "price_per_unit", "total_amount")
         .join(products.select("product_id", F.col("price").alias("current_price")),
               "product_id", "inner"))
    return (j.groupBy("product_id", "current_price").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("price_per_unit") != F.col("current_price"), 1)).alias("drifted_lines"),
        F.count(F.when(F.col("total_amount") != F.col("price_per_unit") * F.col("quantity"), 1))
        .alias("bad_total_lines"),
        F.min("price_per_unit").alias("min_line_price"),
        F.max("price_per_unit").alias("max_line_price"))
        .select("product_id", "current_price", "lines", "drifted_lines", "bad_total_lines",
                "min_line_price", "max_line_price"))


def mart_reconciliation(user_sales: DataFrame, product_sales: DataFrame) -> DataFrame:
    """Monthly amounts of the two marts side by side (each drops different orphans)."""
    u = user_sales.groupBy("order_month").agg(
        F.sum("total_order_amount").cast("decimal(38,2)").alias("user_amount"))
    p = product_sales.groupBy("order_month").agg(
        F.sum("total_amount").cast("decimal(38,2)").alias("line_amount"))
    return (u.join(p, "order_month", "full")
            .select("order_month", "user_amount", "line_amount",
                    (F.col("user_amount") - F.col("line_amount")).cast("decimal(38,2)")
                    .alias("difference")))


def max_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Highest key and row count per store table (five rows, NULL key when empty)."""
    keys = {"product_categories": "category_id", "products": "product_id",
            "shop_users": "user_id", "shop_orders": "order_id", "order_details": "order_detail_id"}
    return reduce(DataFrame.unionByName, [
        tables[name].agg(F.max(F.col(key).cast("bigint")).alias("max_key"),
                         F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "max_key", "row_count")
        for name, key in keys.items()])


def lookup_ordered_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalogue rows of every product that appears on at least one line."""
    return products.join(lines.select("product_id").distinct(), "product_id", "left_semi")


def price_order_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price lines at the product's current price; total = price x quantity."""
    priced = (lines.select("order_detail_id", "order_id", "product_id", "quantity")
              .join(products.select("product_id", F.col("price").alias("price_per_unit")),
                    "product_id", "inner"))
    return priced.select("order_detail_id", "order_id", "product_id", "quantity", "price_per_unit",
                         (F.col("price_per_unit") * F.col("quantity")).cast(S.MONEY)
                         .alias("total_amount"))


def unpriced_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product is not in the catalogue (they cannot be priced)."""
    return lines.join(products.select("product_id"), "product_id", "left_anti")


def marts_for_reconciliation(users, products, categories, orders, lines) -> DataFrame:
    return mart_reconciliation(marts.user_sales(orders, users),
                               marts.product_sales(lines, orders, products, categories))


# DuckDB statements stating what the checks return, over the store tables
# registered as views.

def _violations_sql() -> str:
    specs = {"product_categories": S.CATEGORIES, "products": S.PRODUCTS, "shop_users": S.USERS,
             "shop_orders": S.ORDERS, "order_details": S.ORDER_DETAILS}
    domains = {("shop_orders", "status"): S.ORDER_STATUSES,
               ("shop_users", "loyalty_status"): S.LOYALTY_TIERS}
    parts = []
    for table, spec in specs.items():
        k = spec.key
        parts.append(f"SELECT '{table}' AS table_name, {k} AS row_key, '{k}' AS column_name, "
                     f"'duplicate_key' AS reason FROM {table} WHERE {k} IS NOT NULL "
                     f"GROUP BY {k} HAVING count(*) > 1")
        for c in spec.columns:
            if c.name != "parent_category_id":
                parts.append(f"SELECT '{table}', {k}, '{c.name}', 'null' FROM {table} "
                             f"WHERE {c.name} IS NULL")
            if c.max_len:
                parts.append(f"SELECT '{table}', {k}, '{c.name}', 'too_long' FROM {table} "
                             f"WHERE length({c.name}) > {c.max_len}")
            allowed = domains.get((table, c.name))
            if allowed:
                words = ", ".join(f"'{w}'" for w in allowed)
                parts.append(f"SELECT '{table}', {k}, '{c.name}', 'unknown_value' FROM {table} "
                             f"WHERE {c.name} IS NOT NULL AND {c.name} NOT IN ({words})")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) v"


STORE_CONSTRAINT_VIOLATIONS_SQL = _violations_sql()

ORPHAN_REFERENCES_SQL = """
SELECT 'shop_orders.user_id' AS relation, user_id AS missing_id, count(*) AS referencing_rows
FROM shop_orders WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users)
GROUP BY user_id
UNION ALL
SELECT 'order_details.order_id', order_id, count(*) FROM order_details
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY order_id
UNION ALL
SELECT 'order_details.product_id', product_id, count(*) FROM order_details
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id
UNION ALL
SELECT 'products.category_id', category_id, count(*) FROM products
WHERE category_id IS NOT NULL
  AND category_id NOT IN (SELECT category_id FROM product_categories) GROUP BY category_id
UNION ALL
SELECT 'product_categories.parent_category_id', parent_category_id, count(*)
FROM product_categories
WHERE parent_category_id IS NOT NULL
  AND parent_category_id NOT IN (SELECT category_id FROM product_categories)
GROUP BY parent_category_id
"""

ORDER_TOTALS_SQL = """
SELECT o.order_id, CAST(coalesce(sum(d.total_amount), 0) AS DECIMAL(29,2)) AS lines_total,
       count(d.order_detail_id) AS line_count
FROM shop_orders o LEFT JOIN order_details d ON d.order_id = o.order_id
GROUP BY o.order_id
"""

ORDER_TOTAL_MISMATCHES_SQL = """
SELECT o.order_id, o.total_amount, t.lines_total, t.line_count,
       CAST(o.total_amount - t.lines_total AS DECIMAL(30,2)) AS difference
FROM shop_orders o JOIN (""" + ORDER_TOTALS_SQL + """) t ON o.order_id = t.order_id
WHERE o.total_amount <> t.lines_total
"""

PRICE_SNAPSHOT_DRIFT_SQL = """
SELECT d.product_id, p.price AS current_price, count(*) AS lines,
       count(CASE WHEN d.price_per_unit <> p.price THEN 1 END) AS drifted_lines,
       count(CASE WHEN d.total_amount <> d.price_per_unit * d.quantity THEN 1 END) AS bad_total_lines,
       min(d.price_per_unit) AS min_line_price, max(d.price_per_unit) AS max_line_price
FROM order_details d JOIN products p ON d.product_id = p.product_id
GROUP BY d.product_id, p.price
"""

MAX_KEYS_SQL = """
SELECT 'product_categories' AS table_name, max(category_id) AS max_key, count(*) AS row_count
FROM product_categories
UNION ALL SELECT 'products', max(product_id), count(*) FROM products
UNION ALL SELECT 'shop_users', max(user_id), count(*) FROM shop_users
UNION ALL SELECT 'shop_orders', max(order_id), count(*) FROM shop_orders
UNION ALL SELECT 'order_details', max(order_detail_id), count(*) FROM order_details
"""

LOOKUP_ORDERED_PRODUCTS_SQL = """
SELECT product_id, name, description, category_id, price, stock_quantity,
       creation_date AT TIME ZONE 'UTC' AS creation_date
FROM products WHERE product_id IN (SELECT product_id FROM order_details)
"""

PRICE_ORDER_LINES_SQL = """
SELECT d.order_detail_id, d.order_id, d.product_id, d.quantity, p.price AS price_per_unit,
       CAST(p.price * d.quantity AS DECIMAL(19,2)) AS total_amount
FROM order_details d JOIN products p ON d.product_id = p.product_id
"""

MART_RECONCILIATION_SQL = """
WITH u AS (SELECT order_month, CAST(sum(total_order_amount) AS DECIMAL(38,2)) AS user_amount
           FROM (""" + marts.USER_SALES_SQL + """) us GROUP BY 1),
p AS (SELECT order_month, CAST(sum(total_amount) AS DECIMAL(38,2)) AS line_amount
      FROM (""" + marts.PRODUCT_SALES_SQL + """) ps GROUP BY 1)
SELECT coalesce(u.order_month, p.order_month) AS order_month, u.user_amount, p.line_amount,
       CAST(u.user_amount - p.line_amount AS DECIMAL(38,2)) AS difference
FROM u FULL OUTER JOIN p ON u.order_month = p.order_month
"""
