from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.operators import buyer_counts, buyers, stock
from orderlake.operators.ranking import running_totals
from orderlake.plans import backlog
from orderlake.sources import store
from tests.oracle import assert_same

ORDERS = "order_id long, user_id long, order_date timestamp, total_amount decimal(19,2), status string, delivery_date timestamp"
UTC = dt.timezone.utc


def _order(order, user, placed, status="Paid", delivered=None, amount="1.00"):
    return (order, user, placed, Decimal(amount), status, delivered or placed + dt.timedelta(days=3))


def _month(year, month, day=5):
    return dt.datetime(year, month, day, tzinfo=UTC)


def test_running_totals_of_a_hot_group(spark):
    """One group fills most partitions; its totals are those of a plain loop, nulls counting nothing."""
    rows = [(0 if i % 10 else i, (i * 37) % 1000, None if i % 7 == 0 else i) for i in range(1000)]
    df = spark.createDataFrame(rows, "g long, at long, v long")
    got = {(r.g, r.at): r.total for r in running_totals(df, ["at"], {"total": df["v"]}, ["g"], buckets=6).collect()}
    sums, want = {}, {}
    for g, at, v in sorted(rows, key=lambda r: r[:2]):
        sums[g] = sums.get(g, 0) + (v or 0)
        want[g, at] = sums[g]
    assert got == want


def test_history_ignores_the_same_instant_and_what_comes_later(spark):
    day = dt.timedelta(days=1)
    t = _month(2024, 1)
    first = [_order(1, 7, t, "Aborted", amount="5.00"), _order(2, 7, t, amount="2.50"),
             _order(3, 7, t + 3 * day),                        # the first two arrive at this very instant
             _order(4, 7, t + 4 * day, "aborted"),
             _order(5, 7, t + 5 * day, delivered=t - day)]     # delivered before it was placed
    later = [_order(6, 7, t + 6 * day), _order(7, 8, t + 9 * day)]
    checkouts = spark.createDataFrame([(3, "phone", 2, 40), (99, "tablet", 1, 10)],
                                      "order_id long, device string, payment_attempts int, checkout_seconds int")

    def rows(orders):
        found = buyers.order_history_features(spark.createDataFrame(orders, ORDERS), checkouts).collect()
        return {r.order_id: tuple(r)[1:] for r in found}

    none = (None, None, None)
    before, after = rows(first), rows(first + later)
    assert before == {k: v for k, v in after.items() if k <= 5}
    assert after == {
        1: (*none, 0, 0, 0, Decimal("0.00"), True), 2: (*none, 0, 0, 0, Decimal("0.00"), False),
        3: ("phone", 2, 40, 2, 0, 0, Decimal("0.00"), False), 4: (*none, 3, 2, 1, Decimal("2.50"), False),
        5: (*none, 4, 2, 1, Decimal("2.50"), False),
        # Orders 1, 2 and 5 are settled by then; order 3 arrives at this very instant.
        6: (*none, 5, 3, 1, Decimal("3.50"), False),
        7: (*none, 0, 0, 0, Decimal("0.00"), False)}


def test_buyers_come_go_and_return(spark):
    orders = [_order(1, 1, _month(2022, 1)), _order(2, 1, _month(2023, 1)),   # twelve months apart: never away
              _order(3, 2, _month(2022, 1)), _order(4, 2, _month(2023, 2)),   # thirteen: away for one month
              _order(5, 9, _month(2020, 1))]                                  # no such user
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    found = sorted(map(tuple, buyers.active_buyers(spark.createDataFrame(orders, ORDERS), users).collect()))
    assert [r[1:] for r in found] == [(2, 2, 0, 0), *[(2, 0, 0, 0)] * 11, (1, 0, 0, 1), (2, 0, 1, 0)]
    assert buyers.active_buyers(spark.createDataFrame([], ORDERS), users).count() == 0


def test_stock_goes_to_the_oldest_orders(spark):
    orders = spark.createDataFrame([_order(1, 1, _month(2024, 3), "Pending"), _order(2, 1, _month(2024, 2), "Pending"),
                                    _order(3, 1, _month(2024, 1), "pending"), _order(4, 1, _month(2024, 4), "Pending")], ORDERS)
    lines = spark.createDataFrame([(1, 1, 10, 4), (2, 2, 10, 3), (3, 3, 10, 5), (4, 4, 10, 1), (5, 2, 11, 0), (6, 4, 12, -2),
                                   (7, 1, 13, 1)], "order_detail_id long, order_id long, product_id long, quantity int")
    products = spark.createDataFrame([(10, 5), (11, -3), (13, 9)], "product_id long, stock_quantity int")
    found = {r.order_detail_id: (r.allocated, r.order_ready) for r in stock.allocate_stock(lines, orders, products).collect()}
    assert found == {2: (3, True), 5: (0, True), 1: (2, False), 7: (1, False), 4: (0, False), 6: (0, False)}


def test_buyer_counts_stay_exact_as_orders_are_added(spark, odd, tmp_path):
    """Parts of three deliveries, one of them stored twice, against a plain distinct count."""
    orders, users = store.orders(spark, odd), store.users(spark, odd)
    for k in range(3):
        parts = buyer_counts.buyer_parts(orders.where(F.col("order_id") % 3 == k), users)
        for _ in range(1 + (k == 1)):
            buyer_counts.add_parts(parts, str(tmp_path), f"d{k}")
    found = buyer_counts.buyers_by_period(buyer_counts.stored_parts(spark, str(tmp_path)))
    assert_same(found, """
        SELECT period, date_trunc(period, o.order_date) AS period_start, u.loyalty_status, count(*) AS orders_cnt,
               count(DISTINCT o.user_id) AS unique_buyers,
               coalesce(sum(o.total_amount) FILTER (o.status <> 'Aborted'), 0)::DECIMAL(29, 2) AS revenue
        FROM shop_orders o JOIN shop_users u ON u.user_id = o.user_id, (VALUES ('month'), ('quarter'), ('year')) p(period)
        GROUP BY ALL""", odd, ["period", "period_start", "loyalty_status"])


def test_buyers_by_period_takes_in_the_backlog(spark, odd):
    """The same as counting the merged tables, among them buyers whose orders came first."""
    merged = backlog.merge_backlog(spark, odd)
    joined = merged.orders.table.join(merged.users.table, "user_id")
    want = joined.groupBy(F.date_trunc("year", "order_date"), "loyalty_status").agg(F.count(F.lit(1)), F.count_distinct("user_id"))
    found = jobs.buyers_by_period(spark, odd).where("period = 'year'").select("period_start", "loyalty_status", "orders_cnt", "unique_buyers")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
