"""How tables are stored: what a join has to move and what a lookup has to read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake import schemas as S
from orderlake.operators import marts, replication
from orderlake.sources import store
from orderlake.sources.buckets import OrderBuckets
from tests.oracle import assert_same


def final_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def rows_scanned(df) -> int:
    """Rows that the Parquet scans of a finished query gave out."""
    def scans(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return scans(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return scans(node.plan())
        if kind == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        children = node.children()
        return sum(scans(children.apply(k)) for k in range(children.size()))

    df.collect()
    return scans(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def no_broadcast(spark):
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    yield
    for n, value in before.items():
        spark.conf.unset(n) if value is None else spark.conf.set(n, value)


@pytest.fixture
def buckets(spark, sf001, tmp_path):
    stored = OrderBuckets(spark, str(tmp_path), "kept", 4).attach()
    stored.append(store.orders(spark, sf001), store.order_details(spark, sf001))
    yield stored
    stored.detach()


def test_bucketed_lines_join_their_orders_without_a_shuffle(spark, sf001, buckets, no_broadcast):
    rest = store.products(spark, sf001), store.categories(spark, sf001)
    plain = marts.product_sales(store.order_details(spark, sf001), store.orders(spark, sf001), *rest)
    joined = marts.product_sales(buckets.table(S.ORDER_DETAILS), buckets.table(S.ORDERS), *rest)
    assert "hashpartitioning(order_id" in final_plan(plain)
    assert "hashpartitioning(order_id" not in final_plan(joined)
    assert_same(joined, marts.PRODUCT_SALES_SQL, sf001, ["order_month", "product_category", "product_name"])


def test_repeated_append_adds_new_rows_alone(spark, sf001, buckets):
    orders, lines = store.orders(spark, sf001), store.order_details(spark, sf001)
    more = orders.limit(1).withColumn("order_id", F.lit(-5).cast("long"))
    for _ in range(2):
        buckets.append(orders.unionByName(more), lines)
    assert buckets.table(S.ORDERS).count() == orders.count() + 1
    assert buckets.table(S.ORDER_DETAILS).exceptAll(lines).count() == 0 and buckets.table(S.ORDER_DETAILS).count() == lines.count()


def test_stored_buckets_are_found_by_another_session(spark, buckets):
    count = buckets.table(S.ORDERS).count()
    buckets.detach()
    again = OrderBuckets(spark, buckets.root, "again", buckets.buckets).attach()
    assert again.table(S.ORDERS).count() == count > 0
    again.detach()


def test_job_equals_the_plain_mart(spark, odd):
    assert_same(jobs.bucketed_product_sales(spark, odd), marts.PRODUCT_SALES_SQL, odd, ["order_month", "product_category", "product_name"])


@pytest.mark.parametrize("ordered", [True, False])
def test_lookup_of_an_old_and_a_new_key_skips_what_lies_between(spark, tmp_path, ordered):
    ids = spark.range(0, 400_000, numPartitions=8)
    rows = ids if ordered else ids.repartition(8, "id")
    store.keyed_writer(rows, "id").parquet(f"{tmp_path}/rows")
    stored = spark.read.parquet(f"{tmp_path}/rows")
    old_and_new = spark.createDataFrame([(5,), (399_990,), (5,)], "id long")
    found = stored.where(replication.may_hold(old_and_new, "id"))
    assert found.count() == 2 and rows_scanned(found) <= 120_000
    # Absent keys within the range of all row groups are ruled out by the filters alone.
    holes = stored.where("id % 2 = 0")
    store.keyed_writer(holes, "id").parquet(f"{tmp_path}/even")
    odd_ids = spark.createDataFrame([(k * 2_001,) for k in range(1, 100, 2)], "id long")
    assert rows_scanned(spark.read.parquet(f"{tmp_path}/even").where(replication.may_hold(odd_ids, "id"))) < 200_000


def test_many_keys_are_looked_up_by_their_range(spark):
    keys = spark.range(10, 10 + replication.FEW_KEYS + 1)
    assert spark.range(1000).where(replication.may_hold(keys, "id")).count() == replication.FEW_KEYS + 1
    assert replication.may_hold(keys.limit(0), "id") is None
    assert spark.range(20).where(replication.may_hold(spark.createDataFrame([(None,), (3,)], "id long"), "id")).count() == 1
