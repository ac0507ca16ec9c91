"""Product suggestions from what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.analytics import products_together
from orderlake.operators.dealing import deal, partitions
from orderlake.session import stored

#: Of a catalogue up to this size, every task can hold all products' partners.
SMALL_CATALOGUE = 50_000
#: A buyer's product leads to some twenty others, so a task takes fewer of these rows.
BUYERS_PRODUCTS = 100_000


def recommend_products(orders: DataFrame, lines: DataFrame, products: DataFrame,
                       partners: int = 20, suggestions: int = 5) -> DataFrame:
    """Up to ``suggestions`` products per buyer that they have never ordered.

    A product's partners are those most often in one order with it.  A buyer's score
    for a product is the number of such orders, added up over the products they have
    that count it as a partner.  Ties go to the lower id.  Lines of unknown orders or
    products don't count; a buyer without a scored product has no row.

    Buyers' products are moved to their buyer once.  Partners are looked up and scored
    there, unless the catalogue is too large for every task to hold its partners.
    """
    lines, orders = deal("order_id", lines.select("order_id", "product_id"), orders.select("order_id", "user_id"))
    bought = stored(lines.distinct().join(products.select("product_id"), "product_id", "left_semi")
                    .join(orders.groupBy("order_id").agg(F.collect_set("user_id").alias("users")).hint("merge"), "order_id"), "bought")
    together = products_together(bought.select("order_id", "product_id"))
    both_ways = (together.select(F.col("product_a").alias("product_id"), F.col("product_b").alias("partner"), "orders_together")
                 .unionByName(together.select(F.col("product_b").alias("product_id"), F.col("product_a").alias("partner"),
                                              "orders_together")))
    closest = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "partner")
    best = both_ways.withColumn("n", F.row_number().over(closest)).where(F.col("n") <= partners).drop("n")
    # Each product also leads to itself, which tells what a buyer has.
    catalogue = products.select("product_id").distinct()
    leads = (best.withColumn("owned", F.lit(False))
             .unionByName(catalogue.select("product_id", F.col("product_id").alias("partner"),
                                           F.lit(0).cast("bigint").alias("orders_together"), F.lit(True).alias("owned"))))
    if catalogue.count() <= SMALL_CATALOGUE:
        leads = F.broadcast(leads)
    tasks = max(partitions(bought.count(), BUYERS_PRODUCTS), orders.sparkSession.sparkContext.defaultParallelism)
    owned = bought.select(F.explode("users").alias("user_id"), "product_id").distinct().repartition(tasks, "user_id")
    scored = (owned.join(leads, "product_id").groupBy("user_id", F.col("partner").alias("product_id"))
              .agg(F.sum("orders_together").alias("score"), F.max("owned").alias("owned"))
              .where(~F.col("owned")))
    top = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (scored.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= suggestions)
            .select("user_id", "rank", "product_id", "score"))


RECOMMEND_PRODUCTS_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_details
                 WHERE order_id IN (SELECT order_id FROM shop_orders)
                   AND product_id IN (SELECT product_id FROM products)),
together AS (SELECT a.product_id AS p, b.product_id AS q, count(*) AS n
             FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
             GROUP BY 1, 2),
partners AS (SELECT * FROM together QUALIFY row_number() OVER (PARTITION BY p ORDER BY n DESC, q) <= 20),
owned AS (SELECT DISTINCT o.user_id, b.product_id AS p FROM baskets b JOIN shop_orders o USING (order_id)
          WHERE o.user_id IS NOT NULL),
scored AS (SELECT owned.user_id, q AS product_id, CAST(sum(n) AS BIGINT) AS score
           FROM owned JOIN partners USING (p)
           WHERE NOT EXISTS (SELECT 1 FROM owned h WHERE h.user_id = owned.user_id AND h.p = partners.q)
           GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, score
FROM scored QUALIFY rank <= 5
"""
