"""Hot keys, empty stores and repeated runs.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlake import jobs
from orderlake import schemas as S
from orderlake.operators import analytics, marts, models, quality
from orderlake.plans import backlog, capture, refresh
from orderlake.sources import store

ORDER = "order_id long, user_id long, order_date timestamp, delivery_date timestamp, status string, total_amount decimal(19,2)"


def test_product_last_sold_long_ago_has_a_forecast(spark):
    months = [dt.datetime(2024 + k // 12, k % 12 + 1, 5) for k in range(24)]
    orders = spark.createDataFrame([(k, m) for k, m in enumerate(months)], "order_id long, order_date timestamp")
    lines = [(0, 1, 8)] + [(k, 2, 4) for k in range(24)]
    found = {r.product_id: r.forecast_quantity for r in models.product_demand_forecast(
        spark.createDataFrame(lines, "order_id long, product_id long, quantity int"), orders,
        spark.createDataFrame([(1,), (2,), (3,)], "product_id long")).collect()}
    assert 0 < found[1] < 0.2 and found[2] == pytest.approx(4) and found[3] == 0


@pytest.mark.parametrize("report", ["user_sales", "cohort_retention", "lookup_ordered_products"])
def test_hot_keys_are_aggregated_before_the_join(spark, sf001, report):
    plan = getattr(jobs, report)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("Join "):]


def test_user_sales_equals_the_sum_over_single_orders(spark, sf001):
    orders, users = store.orders(spark, sf001), store.users(spark, sf001)
    direct = marts.user_sales_from_enriched(marts.orders_with_users(orders, users))
    found = marts.user_sales(orders, users)
    assert found.schema.simpleString() == direct.schema.simpleString()
    assert sorted(map(str, found.collect())) == sorted(map(str, direct.collect()))


def test_addresses_match_by_simple_case_mapping(spark):
    users = spark.createDataFrame([(1, "ΟΔΟΣ@x"), (2, "οδοσ@X ")], "user_id long, email string")
    assert analytics.duplicate_user_emails(users).first().users == 2


def test_stored_mart_files_are_in_key_order(spark, sf001, tmp_path):
    result = marts.user_sales(store.orders(spark, sf001), store.users(spark, sf001))
    refresh.replace_mart(result.repartition(3), str(tmp_path), "user_sales")
    folder = store.current_versions(str(tmp_path), spark)[None]
    for path in spark.read.parquet(folder).inputFiles()[:12]:
        tiers = [r.loyalty_status for r in spark.read.parquet(path).collect()]
        assert tiers == sorted(tiers)


def test_second_merge_adds_nothing_to_the_quarantine(spark, odd, tmp_path):
    from orderlake.streaming.replicate import Warehouse

    counts = []
    for _ in range(2):
        table = backlog.apply_backlog(spark, odd, str(tmp_path), S.USERS.name)
        counts.append((table.count(), Warehouse(spark, str(tmp_path), {}).quarantine("backlog").count()))
    assert counts[0] == counts[1] and counts[0][1] > 0


def test_users_registered_in_an_empty_store(spark):
    row = lambda id, first: (id, first, "B", "a@b.example", "1", None, "Gold")
    requests = spark.createDataFrame([row(5, "A"), row(5, "A"), row(3, "x" * 256), row(9, "\U0001f600" * 255)],
                                     "source_user_id long, first_name string, last_name string, email string, "
                                     "phone_number string, registration_date timestamp, loyalty_status string")
    users, rejected = capture.register_users(requests, None)
    assert sorted((r.user_id, r.source_user_id) for r in users.collect()) == [(1, 5), (2, 5), (3, 9)]
    assert [r.source_user_id for r in rejected.collect()] == [3]
