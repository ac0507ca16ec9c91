"""Applying a topic backlog to the store and keeping the marts current.

``merge_backlog`` validates, de-duplicates and merges every topic of a backlog
into the stored tables (batch); the streaming replication applies the very same
functions per micro-batch.  ``refresh_after_backlog`` then recomputes only the
mart months the merge can change and overwrites just those month partitions.

Touched months are found by looking up the (small) set of added keys:

* user_sales: months of added orders, and months holding an order of an added user;
* product_sales: months of added orders, of orders of added lines, and of lines
  whose product or whose product's category was added.

Orders and lines are not moved to their buyer or product for this, as one of them can
have a large share of the rows, and steps take more partitions the longer the tables are.

Distinct counts do not add across batches, so each touched month is recomputed
whole from the merged tables; other months are left as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions.dates import month_start
from orderlake.operators import dealing, marts
from orderlake.operators import replication as R
from orderlake.plans import refresh
from orderlake.sources import store
from orderlake.streaming.replicate import Warehouse, append_quarantine


@dataclass
class MergedStore:
    users: R.Merged
    products: R.Merged
    categories: R.Merged
    orders: R.Merged
    order_details: R.Merged


def classify_backlog(messages: DataFrame) -> dict[str, R.Classified]:
    """Accepted rows and quarantine per target table."""
    orders_parsed = R.parsed_topic(messages, S.ORDERS.topic)
    return {
        S.USERS.name: R.replicate(messages, S.USERS),
        S.PRODUCTS.name: R.replicate(messages, S.PRODUCTS),
        S.CATEGORIES.name: R.replicate(messages, S.CATEGORIES),
        S.ORDERS.name: R.classify(orders_parsed, S.ORDERS),
        S.ORDER_DETAILS.name: R.classify(orders_parsed, S.ORDER_DETAILS),
    }


def merge_backlog(spark, store_dir: str, backlog: dict[str, R.Classified] | None = None) -> MergedStore:
    """Merge the store folder's topic backlog into its five tables (lazily)."""
    backlog = backlog or classify_backlog(store.backlog(spark, store_dir))
    read = {S.USERS.name: store.users, S.PRODUCTS.name: store.products,
            S.CATEGORIES.name: store.categories, S.ORDERS.name: store.orders,
            S.ORDER_DETAILS.name: store.order_details}
    merged = {name: R.merge_into(read[name](spark, store_dir), backlog[name].accepted,
                                 S.BY_NAME[name])
              for name in read}
    return MergedStore(merged["users"], merged["products"], merged["product_categories"],
                       merged["orders"], merged["order_details"])


def _months_of(orders: DataFrame) -> DataFrame:
    return orders.select(month_start("order_date").alias("order_month"))


def user_sales_touched_months(m: MergedStore) -> DataFrame:
    """Mart months that the merge can change for user_sales."""
    via_users = dealing.look_up("user_id", m.orders.table.select("user_id", "order_date"), m.users.added.select("user_id").distinct())
    return _months_of(m.orders.added).unionByName(_months_of(via_users)).distinct()


def product_sales_touched_months(m: MergedStore) -> DataFrame:
    """Mart months that the merge can change for product_sales."""
    orders, lines, products = m.orders.table, m.order_details.table, m.products.table
    new_products = m.products.added.select("product_id")
    via_category = products.join(m.categories.added.select("category_id"), "category_id",
                                 "left_semi").select("product_id")
    touched_products = new_products.unionByName(via_category)
    touched_orders = (m.order_details.added.select("order_id")
                      .unionByName(dealing.look_up("product_id", lines.select("product_id", "order_id"), touched_products.distinct())
                                   .select("order_id")))
    via_lines = orders.join(touched_orders, "order_id", "left_semi")
    return _months_of(m.orders.added).unionByName(_months_of(via_lines)).distinct()


def only_months(orders: DataFrame, months: DataFrame) -> DataFrame:
    """Orders dated in one of ``months``.

    The month set is bounded by the calendar (twelve rows per year of history),
    whatever the data volume, so it is broadcast.
    """
    months = F.broadcast(months.select("order_month").distinct())
    lo, hi = months.agg(F.min("order_month"), F.max("order_month")).first()
    if lo is None:
        return orders.where(F.lit(False))
    # literal bounds reach the Parquet reader, so a store clustered by order date
    # is read only around the touched months
    in_range = (F.col("order_date") >= F.lit(lo)) & \
        (F.col("order_date") < F.add_months(F.lit(hi), 1).cast("timestamp"))
    return orders.where(in_range).join(
        months, month_start(orders["order_date"]) == months["order_month"], "left_semi")


def user_sales_for_months(m: MergedStore, months: DataFrame) -> DataFrame:
    return marts.user_sales(only_months(m.orders.table, months), m.users.table)


def product_sales_for_months(m: MergedStore, months: DataFrame) -> DataFrame:
    orders = only_months(m.orders.table, months)
    return marts.product_sales(m.order_details.table, orders, m.products.table,
                               m.categories.table)


#: Tables applied together: an order's header and lines come from one message.
APPLIED_TOGETHER = {
    S.USERS.name: (S.USERS,), S.PRODUCTS.name: (S.PRODUCTS,), S.CATEGORIES.name: (S.CATEGORIES,),
    S.ORDERS.name: (S.ORDERS, S.ORDER_DETAILS), S.ORDER_DETAILS.name: (S.ORDERS, S.ORDER_DETAILS),
}


def apply_backlog(spark, store_dir: str, out_root: str, table: str) -> DataFrame:
    """Merge the backlog into ``table`` (and, for orders, headers and lines together).

    The stored tables are the base; rows with new keys are appended to a delta
    table under ``out_root`` and rejected or conflicting rows to its quarantine,
    so running the merge again adds nothing.  Returns the table after the merge.
    """
    read = {S.USERS.name: store.users, S.PRODUCTS.name: store.products,
            S.CATEGORIES.name: store.categories, S.ORDERS.name: store.orders,
            S.ORDER_DETAILS.name: store.order_details}
    specs = APPLIED_TOGETHER[table]
    wh = Warehouse(spark, out_root, {s.name: read[s.name](spark, store_dir) for s in specs})
    messages = store.backlog(spark, store_dir)
    with dealing.sized_shuffles(messages, *[wh.table(s) for s in specs]):
        quarantined, held = [], []
        parsed = R.parsed_topic(messages, specs[0].topic).persist()
        for spec in specs:
            c = R.classify(parsed, spec)
            accepted = c.accepted.persist()
            merged = R.merge_into(wh.table(spec), accepted, spec, prune=True)
            store.keyed_writer(merged.added, spec.key).mode("append").parquet(wh.path(spec.name))
            quarantined += [c.quarantine, merged.quarantine]
            held.append(accepted)  # the quarantine still reads it
        q = quarantined[0]
        for part in quarantined[1:]:
            q = q.unionByName(part)
        append_quarantine(wh, "backlog", q)
        for rows in held:
            rows.unpersist()
        parsed.unpersist()
    return wh.table(S.BY_NAME[table])


#: The tables that each mart is made of.
MART_TABLES = {"user_sales": (S.USERS, S.ORDERS),
               "product_sales": (S.PRODUCTS, S.CATEGORIES, S.ORDERS, S.ORDER_DETAILS)}


def refresh_after_backlog(spark, store_dir: str, out_root: str, marts_root: str,
                          names: tuple[str, ...] = ("user_sales", "product_sales")) -> DataFrame:
    """Merge the backlog, then update the stored marts ``names`` under ``marts_root`` in place.

    New rows go to the delta tables under ``out_root`` (see :func:`apply_backlog`); only
    tables that these marts are made of are merged.  All
    months that these tables touch are recomputed and those that differ replaced.  A
    run that stopped after a merge is thus made good by the next one, and a run
    without news changes nothing.  Returns rows before and after for each table and
    mart, and for marts the number of months that changed.
    """
    every = (S.USERS, S.PRODUCTS, S.CATEGORIES, S.ORDERS, S.ORDER_DETAILS)
    specs = [s for s in every if any(s in MART_TABLES[name] for name in names)]
    wh = Warehouse(spark, out_root, {s.name: store.read_table(spark, store_dir, s) for s in every})
    before = {s.name: wh.table(s).count() for s in specs}
    for spec in specs:
        if spec is not S.ORDER_DETAILS:  # lines come with their orders
            apply_backlog(spark, store_dir, out_root, spec.name)
    report = [(s.name, before[s.name], wh.table(s).count(), None) for s in specs]
    merged = MergedStore(*[R.Merged(wh.table(s), wh.delta(s), wh.quarantine("backlog")) for s in every])
    steps = {"user_sales": (user_sales_touched_months, user_sales_for_months),
             "product_sales": (product_sales_touched_months, product_sales_for_months)}
    with dealing.sized_shuffles(*[wh.table(s) for s in specs]):
        for name in names:
            touched, recompute = steps[name]
            folder, months = f"{marts_root}/{name}", touched(merged).checkpoint(eager=True)
            rows = refresh.read_mart(spark, folder, name).count()
            changed = refresh.update_months(recompute(merged, months), months, folder, name)
            report.append((name, rows, refresh.read_mart(spark, folder, name).count(), changed))
    return spark.createDataFrame(report, "target string, rows_before bigint, rows_after bigint, months_changed bigint")
