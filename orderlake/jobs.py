"""Entry points: one function per report or job, each taking ``(spark, store_dir)``.

``store_dir`` is a store folder (see ``orderlake.sources.store``).  Every
function reads whole tables from it, applies the session settings the library
relies on (UTC), and returns a DataFrame.  Jobs that write (marts, replicated
tables, published topics) write under a fresh folder in the session's
checkpoint root and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake import session as _session
from orderlake.operators import (analytics, approx, buyer_counts, buyers, categories, dealing, keys, marts, messages,
                                 models, offsets, quality, recommend, replication, stock)
from orderlake.plans import backlog, corrections, refresh
from orderlake.sources import buckets, store, topics
from orderlake.streaming import incremental
from orderlake.streaming import monitor
from orderlake.streaming import replicate as replicate_stream


def _ready(spark: SparkSession) -> SparkSession:
    return _session.prepare(spark)


# ------------------------------------------------------------------ marts

def order_calendar(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    return marts.order_calendar(store.orders(spark, store_dir))


def orders_with_users(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    return marts.orders_with_users(store.orders(spark, store_dir), store.users(spark, store_dir))


def user_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    return marts.user_sales(store.orders(spark, store_dir), store.users(spark, store_dir))


def order_lines_enriched(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    return marts.order_lines_enriched(store.order_details(spark, store_dir),
                                      store.orders(spark, store_dir),
                                      store.products(spark, store_dir),
                                      store.categories(spark, store_dir))


def product_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    return marts.product_sales(store.order_details(spark, store_dir),
                               store.orders(spark, store_dir),
                               store.products(spark, store_dir),
                               store.categories(spark, store_dir))


# ------------------------------------------------------------------ messages

def _backlog(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    return store.backlog(spark, store_dir)


def topic_scan(spark: SparkSession, store_dir: str) -> DataFrame:
    return messages.topic_scan(_backlog(spark, store_dir))


def decode_user_messages(spark: SparkSession, store_dir: str) -> DataFrame:
    return messages.decode_topic(_backlog(spark, store_dir), S.USERS)


def decode_product_messages(spark: SparkSession, store_dir: str) -> DataFrame:
    return messages.decode_topic(_backlog(spark, store_dir), S.PRODUCTS)


def decode_category_messages(spark: SparkSession, store_dir: str) -> DataFrame:
    return messages.decode_topic(_backlog(spark, store_dir), S.CATEGORIES)


def decode_order_messages(spark: SparkSession, store_dir: str) -> DataFrame:
    return messages.decode_order_headers(_backlog(spark, store_dir))


def explode_order_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    return messages.explode_order_lines(_backlog(spark, store_dir))


def message_key_mismatches(spark: SparkSession, store_dir: str) -> DataFrame:
    return messages.message_key_mismatches(_backlog(spark, store_dir))


def replay_conflicts(spark: SparkSession, store_dir: str) -> DataFrame:
    return replication.replay_conflicts(_backlog(spark, store_dir))


def nest_order_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    return messages.nest_order_documents(store.orders(spark, store_dir),
                                         store.order_details(spark, store_dir))


def _publish(spark: SparkSession, msgs: DataFrame, label: str) -> DataFrame:
    """Append messages to a topic sink in a fresh folder and return what was written."""
    sink = _session.new_work_dir(spark, f"publish-{label}")
    topics.write_messages(msgs, f"{sink}/messages")
    out = spark.read.parquet(f"{sink}/messages")
    return out.select("topic", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"))


def publish_users(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    return _publish(spark, messages.to_messages(store.users(spark, store_dir), S.USERS), "users")


def publish_products(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    return _publish(spark, messages.to_messages(store.products(spark, store_dir), S.PRODUCTS),
                    "products")


def publish_product_categories(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    return _publish(spark, messages.to_messages(store.categories(spark, store_dir), S.CATEGORIES),
                    "categories")


def publish_order_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    return _publish(spark, messages.publish_order_documents(store.orders(spark, store_dir),
                                                            store.order_details(spark, store_dir)),
                    "orders")


# ------------------------------------------------------------------ replication

def _replicated(spark: SparkSession, store_dir: str, topics_: list[str]) -> "replicate_stream.Replica":
    _ready(spark)
    source = topics.TopicSource(path=store.table_path(store_dir, store.BACKLOG))
    return replicate_stream.replicate(spark, source, _session.new_work_dir(spark, "replica"), topics_)


def replicate_users(spark: SparkSession, store_dir: str) -> DataFrame:
    return _replicated(spark, store_dir, ["users"]).delta(S.USERS)


def replicate_products(spark: SparkSession, store_dir: str) -> DataFrame:
    return _replicated(spark, store_dir, ["products"]).delta(S.PRODUCTS)


def replicate_product_categories(spark: SparkSession, store_dir: str) -> DataFrame:
    return _replicated(spark, store_dir, ["product_categories"]).delta(S.CATEGORIES)


def replicate_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    return _replicated(spark, store_dir, ["orders"]).delta(S.ORDERS)


def replicate_order_details(spark: SparkSession, store_dir: str) -> DataFrame:
    return _replicated(spark, store_dir, ["orders"]).delta(S.ORDER_DETAILS)


def replicate_all(spark: SparkSession, store_dir: str) -> DataFrame:
    return replicate_stream.summary(_replicated(spark, store_dir, list(replicate_stream.TOPIC_TARGETS)))


def compact_replicas(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rows of the plain replicated tables after the backlog and after later re-sends, and their conflicts."""
    _ready(spark)
    sources = {name: topics.TopicSource(path=store.table_path(store_dir, name)) for name in (store.BACKLOG, store.REPLAY)}
    return replicate_stream.compaction_report(spark, sources, _session.new_work_dir(spark, "replica"))


def quarantine_report(spark: SparkSession, store_dir: str) -> DataFrame:
    classified = backlog.classify_backlog(_backlog(spark, store_dir))
    q = None
    for c in classified.values():
        q = c.quarantine if q is None else q.unionByName(c.quarantine)
    return replication.quarantine_report(q)


def late_order_months(spark: SparkSession, store_dir: str) -> DataFrame:
    accepted = replication.replicate(_backlog(spark, store_dir), S.ORDERS).accepted
    return analytics.late_order_months(accepted)


def _applied(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    _ready(spark)
    return backlog.apply_backlog(spark, store_dir, _session.new_work_dir(spark, "merge"), table)


def merge_users_backlog(spark: SparkSession, store_dir: str) -> DataFrame:
    return _applied(spark, store_dir, S.USERS.name)


def merge_products_backlog(spark: SparkSession, store_dir: str) -> DataFrame:
    return _applied(spark, store_dir, S.PRODUCTS.name)


def merge_categories_backlog(spark: SparkSession, store_dir: str) -> DataFrame:
    return _applied(spark, store_dir, S.CATEGORIES.name)


def merge_orders_backlog(spark: SparkSession, store_dir: str) -> DataFrame:
    return _applied(spark, store_dir, S.ORDERS.name)


def merge_order_details_backlog(spark: SparkSession, store_dir: str) -> DataFrame:
    return _applied(spark, store_dir, S.ORDER_DETAILS.name)


# ------------------------------------------------------------------ mart refresh

def refresh_user_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    folder = _session.new_work_dir(spark, "marts") + "/user_sales"
    refresh.refresh(spark, lambda: marts.user_sales(store.orders(spark, store_dir),
                                                    store.users(spark, store_dir)),
                    folder, "user_sales")
    return refresh.read_mart(spark, folder, "user_sales")


def refresh_product_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    folder = _session.new_work_dir(spark, "marts") + "/product_sales"
    refresh.refresh(spark, lambda: product_sales(spark, store_dir), folder, "product_sales")
    return refresh.read_mart(spark, folder, "product_sales")


def bucketed_product_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    """product_sales from orders and lines that are stored in common buckets, which joins them without a shuffle."""
    _ready(spark)
    folder = _session.new_work_dir(spark, "buckets")
    lines = store.order_details(spark, store_dir)
    count = max(int(spark.conf.get("spark.sql.shuffle.partitions")), dealing.partitions(lines.count()))
    stored = buckets.OrderBuckets(spark, folder, f"orders_{folder.rsplit('-', 1)[-1]}", count).attach()
    try:
        stored.append(store.orders(spark, store_dir), lines)
        return marts.product_sales(stored.table(S.ORDER_DETAILS), stored.table(S.ORDERS),
                                   store.products(spark, store_dir), store.categories(spark, store_dir), bucketed=True)
    finally:
        stored.detach()


def refresh_marts(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    return refresh.refresh_marts(spark, store_dir, _session.new_work_dir(spark, "marts"))


def _mart_after_backlog(spark: SparkSession, store_dir: str, name: str, mart: DataFrame) -> DataFrame:
    """A stored mart brought up to date after the backlog is merged into the tables it is made of."""
    work = _session.new_work_dir(spark, "marts")
    refresh.replace_mart(mart, f"{work}/{name}", name)
    backlog.refresh_after_backlog(spark, store_dir, f"{work}/store", work, (name,))
    return refresh.read_mart(spark, f"{work}/{name}", name)


def refresh_user_sales_after_backlog(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored user_sales after merging the backlog, recomputing only touched months."""
    return _mart_after_backlog(spark, store_dir, "user_sales", user_sales(spark, store_dir))


def refresh_product_sales_after_backlog(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored product_sales after merging the backlog, recomputing only touched months."""
    return _mart_after_backlog(spark, store_dir, "product_sales", product_sales(spark, store_dir))


def buyers_by_period(spark: SparkSession, store_dir: str) -> DataFrame:
    """Different buyers per month, quarter and year once the backlog is in, without counting stored orders again."""
    _ready(spark)
    folder = _session.new_work_dir(spark, "buyers")
    orders, users = store.orders(spark, store_dir), store.users(spark, store_dir)
    buyer_counts.add_parts(buyer_counts.buyer_parts(orders, users), folder, "stored")
    merged = backlog.merge_backlog(spark, store_dir)
    # New orders, and stored ones whose buyer was missing until now.
    news = merged.orders.added.unionByName(orders.join(merged.users.added.select("user_id"), "user_id", "left_semi"))
    buyer_counts.add_parts(buyer_counts.buyer_parts(news, merged.users.table), folder, "backlog")
    return buyer_counts.buyers_by_period(buyer_counts.stored_parts(spark, folder))


def lost_messages(spark: SparkSession, store_dir: str) -> DataFrame:
    """Ranges of topic offsets that never arrived or can't be read."""
    _ready(spark)
    return offsets.lost_messages(_backlog(spark, store_dir).unionByName(store.backlog(spark, store_dir, store.REPLAY)))


def backlog_conflicts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Backlog and replayed messages that disagree with stored rows, per table."""
    sent = _backlog(spark, store_dir).unionByName(store.backlog(spark, store_dir, store.REPLAY))
    u, p, c, o, d = _tables(spark, store_dir)
    return replication.stored_conflicts(sent, {
        S.USERS.name: u, S.PRODUCTS.name: p, S.CATEGORIES.name: c, S.ORDERS.name: o, S.ORDER_DETAILS.name: d})


def apply_corrections(spark: SparkSession, store_dir: str) -> DataFrame:
    """Values that change when stored rows are replaced by the latest versions sent for them."""
    sent = _backlog(spark, store_dir).unionByName(store.backlog(spark, store_dir, store.REPLAY))
    return corrections.apply_corrections(spark, sent, store_dir, _session.new_work_dir(spark, "corrected"))


# ------------------------------------------------------------------ reports

def _tables(spark: SparkSession, store_dir: str):
    _ready(spark)
    return (store.users(spark, store_dir), store.products(spark, store_dir),
            store.categories(spark, store_dir), store.orders(spark, store_dir),
            store.order_details(spark, store_dir))


def _by_store_name(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    u, p, c, o, d = _tables(spark, store_dir)
    return {"product_categories": c, "products": p, "shop_users": u, "shop_orders": o,
            "order_details": d}


def user_lifetime_value(spark: SparkSession, store_dir: str) -> DataFrame:
    u, _, _, o, _ = _tables(spark, store_dir)
    return analytics.user_lifetime_value(u, o)


def monthly_revenue_rollup(spark: SparkSession, store_dir: str) -> DataFrame:
    u, _, _, o, _ = _tables(spark, store_dir)
    return analytics.monthly_revenue_rollup(o, u)


def top_products_by_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    _, _, _, o, d = _tables(spark, store_dir)
    return analytics.top_products_by_revenue(d, o)


def cohort_retention(spark: SparkSession, store_dir: str) -> DataFrame:
    u, _, _, o, _ = _tables(spark, store_dir)
    return analytics.cohort_retention(u, o)


def frequent_product_pairs(spark: SparkSession, store_dir: str) -> DataFrame:
    _, _, _, _, d = _tables(spark, store_dir)
    return analytics.frequent_product_pairs(d)


def recommend_products(spark: SparkSession, store_dir: str) -> DataFrame:
    _, p, _, o, d = _tables(spark, store_dir)
    return recommend.recommend_products(o, d, p)


def delivery_time_percentiles(spark: SparkSession, store_dir: str) -> DataFrame:
    _, _, _, o, _ = _tables(spark, store_dir)
    return analytics.delivery_time_percentiles(o)


def stock_coverage(spark: SparkSession, store_dir: str) -> DataFrame:
    _, p, _, o, d = _tables(spark, store_dir)
    return analytics.stock_coverage(p, d, o)


def first_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    u, _, _, o, _ = _tables(spark, store_dir)
    return analytics.first_orders(u, o)


def user_order_gaps(spark: SparkSession, store_dir: str) -> DataFrame:
    _, _, _, o, _ = _tables(spark, store_dir)
    return analytics.user_order_gaps(o)


def order_history_features(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each order's checkout and its buyer's history as known when it was placed."""
    _ready(spark)
    return buyers.order_history_features(store.orders(spark, store_dir), store.checkouts(spark, store_dir))


def active_buyers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Buyers active in the twelve months up to each month, and those gained, won back and lost."""
    u, _, _, o, _ = _tables(spark, store_dir)
    return buyers.active_buyers(o, u)


def allocate_stock(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stock that each line of a pending order gets, oldest orders first."""
    _, p, _, o, d = _tables(spark, store_dir)
    return stock.allocate_stock(d, o, p)


def running_monthly_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    _, _, _, o, _ = _tables(spark, store_dir)
    return analytics.running_monthly_revenue(o)


def rfm_scores(spark: SparkSession, store_dir: str) -> DataFrame:
    _, _, _, o, _ = _tables(spark, store_dir)
    return analytics.rfm_scores(o)


def orders_before_registration(spark: SparkSession, store_dir: str) -> DataFrame:
    u, _, _, o, _ = _tables(spark, store_dir)
    return analytics.orders_before_registration(o, u)


def duplicate_user_emails(spark: SparkSession, store_dir: str) -> DataFrame:
    u, _, _, _, _ = _tables(spark, store_dir)
    return analytics.duplicate_user_emails(u)


def store_constraint_violations(spark: SparkSession, store_dir: str) -> DataFrame:
    return quality.store_constraint_violations(_by_store_name(spark, store_dir))


def orphan_references(spark: SparkSession, store_dir: str) -> DataFrame:
    return quality.orphan_references(*_tables(spark, store_dir))


def order_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    _, _, _, o, d = _tables(spark, store_dir)
    return quality.order_totals(o, d).drop("total_amount")


def order_total_mismatches(spark: SparkSession, store_dir: str) -> DataFrame:
    _, _, _, o, d = _tables(spark, store_dir)
    return quality.order_total_mismatches(o, d)


def price_snapshot_drift(spark: SparkSession, store_dir: str) -> DataFrame:
    _, p, _, _, d = _tables(spark, store_dir)
    return quality.price_snapshot_drift(d, p)


def mart_reconciliation(spark: SparkSession, store_dir: str) -> DataFrame:
    return quality.marts_for_reconciliation(*_tables(spark, store_dir))


def max_keys(spark: SparkSession, store_dir: str) -> DataFrame:
    return quality.max_keys(_by_store_name(spark, store_dir))


def lookup_ordered_products(spark: SparkSession, store_dir: str) -> DataFrame:
    _, p, _, _, d = _tables(spark, store_dir)
    return quality.lookup_ordered_products(p, d)


def category_paths(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    return categories.category_paths(store.categories(spark, store_dir))


def product_sales_by_root_category(spark: SparkSession, store_dir: str) -> DataFrame:
    _, p, c, o, d = _tables(spark, store_dir)
    return categories.product_sales_by_root_category(d, o, p, c)


def approx_unique_buyers(spark: SparkSession, store_dir: str) -> DataFrame:
    _, _, _, o, _ = _tables(spark, store_dir)
    return approx.approx_unique_buyers(o)


def approx_distinct_orders_per_product(spark: SparkSession, store_dir: str) -> DataFrame:
    _, _, _, o, d = _tables(spark, store_dir)
    return approx.approx_distinct_orders_per_product(d, o)


def approx_delivery_quantiles(spark: SparkSession, store_dir: str) -> DataFrame:
    _, _, _, o, _ = _tables(spark, store_dir)
    return approx.approx_delivery_quantiles(o)


def approx_heavy_products(spark: SparkSession, store_dir: str) -> DataFrame:
    _, _, _, _, d = _tables(spark, store_dir)
    return approx.approx_heavy_products(d)


def assign_keys(spark: SparkSession, store_dir: str) -> DataFrame:
    """Number every stored order as if new: ids 1..n by (order_date, order_id)."""
    _ready(spark)
    o = store.orders(spark, store_dir).select("order_id", "order_date")
    return keys.assign_keys(o, ["order_date", "order_id"], after=0, name="new_id")


# ------------------------------------------------------------------ streaming jobs

def _source(store_dir: str) -> topics.TopicSource:
    return topics.TopicSource(path=store.table_path(store_dir, store.BACKLOG))


def stream_user_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    """user_sales kept current over the orders and users topics (stored users as base)."""
    _ready(spark)
    base = {S.USERS.name: store.users(spark, store_dir)}
    return incremental.run_incremental(spark, _source(store_dir), _session.new_work_dir(spark, "live"),
                                       "user_sales", base)


def stream_product_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    """product_sales kept current over the orders, products and categories topics."""
    _ready(spark)
    base = {S.PRODUCTS.name: store.products(spark, store_dir),
            S.CATEGORIES.name: store.categories(spark, store_dir)}
    return incremental.run_incremental(spark, _source(store_dir), _session.new_work_dir(spark, "live"),
                                       "product_sales", base)


def stream_message_rate(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    return monitor.run_message_rate(spark, _source(store_dir), _session.new_work_dir(spark, "rate"))


def stream_dedupe_messages(spark: SparkSession, store_dir: str) -> DataFrame:
    _ready(spark)
    return monitor.run_dedupe(spark, _source(store_dir), _session.new_work_dir(spark, "dedupe"))


# ------------------------------------------------------------------ models

def order_abort_risk(spark: SparkSession, store_dir: str) -> DataFrame:
    """Abort probability of each order arriving in the backlog, learned from the store."""
    u, _, _, o, d = _tables(spark, store_dir)
    classified = backlog.classify_backlog(store.backlog(spark, store_dir))
    new_orders = classified[S.ORDERS.name].accepted.select(*S.ORDERS.names)
    new_lines = classified[S.ORDER_DETAILS.name].accepted.select(*S.ORDER_DETAILS.names)
    users = backlog.merge_backlog(spark, store_dir, classified).users.table
    return models.order_abort_risk(o, users, d, new_orders, new_lines)


def product_demand_forecast(spark: SparkSession, store_dir: str) -> DataFrame:
    _, p, _, o, d = _tables(spark, store_dir)
    return models.product_demand_forecast(d, o, p)
