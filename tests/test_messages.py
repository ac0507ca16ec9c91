from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from orderlake import jobs
from orderlake import schemas as S
from orderlake.operators import messages as M
from orderlake.operators import replication as R
from tests import brute


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(df, cols):
    return {tuple(_norm(r[c]) for c in cols) for r in df.collect()}


def _msgs(spark, rows):
    """Broker rows built by the test: (topic, partition, offset, seconds, key, value)."""
    base = dt.datetime(2026, 12, 1)
    data = [(t, p, o, base + dt.timedelta(seconds=s), 0,
             None if k is None else k.encode(), None if v is None else v.encode("utf-8"))
            for t, p, o, s, k, v in rows]
    return spark.createDataFrame(data, S.MESSAGE_SCHEMA)


# Made-up payloads covering the permissive decoding rules.
USER_CASES = [
    ("users", 0, 1, 1, "1", json.dumps({
        "user_id": 1, "first_name": "Zoé", "last_name": "Ω", "email": "a@b.c",
        "phone_number": "+1 (555) 010", "registration_date": "2024-01-02 03:04:05",
        "loyalty_status": "Gold ", "extra": [1, 2]})),
    ("users", 0, 2, 2, "2", '{"user_id": "2", "first_name": 5, "registration_date": "2024-01-02T03:04:05Z"}'),
    ("users", 0, 3, 3, "3", '{"user_id": 3, "registration_date": "2024-01-02T05:04:05+02:00"}'),
    ("users", 0, 4, 4, "4", '{"user_id": 4, "first_name": "trunc'),
    ("users", 0, 5, 5, None, None),
    ("users", 0, 6, 6, "6", ""),
    ("users", 0, 7, 7, "7", "[1, 2]"),
    ("users", 0, 8, 8, "8", '{"user_id": 99999999999999999999, "registration_date": 12345}'),
]
USER_CASES.append(USER_CASES[0])  # a re-delivered copy of offset 1 counts once


def test_decode_user_cases(spark):
    out = M.decode_topic(_msgs(spark, USER_CASES), S.USERS).orderBy("offset").collect()
    assert [r["offset"] for r in out] == [1, 2, 3, 4, 5, 6, 7, 8]
    first = out[0]
    assert (first.user_id, first.first_name, first.loyalty_status) == (1, "Zoé", "Gold ")
    assert _norm(first.registration_date) == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert out[1].user_id is None and out[1].first_name is None
    assert _norm(out[1].registration_date) == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert _norm(out[2].registration_date) == dt.datetime(2024, 1, 2, 3, 4, 5)
    for r in out[3:7]:
        assert all(r[c] is None for c in S.USERS.names)
    assert out[7].user_id is None and out[7].registration_date is None


def test_decode_money_and_lines(spark):
    rows = [
        ("orders", 1, 1, 1, "10", json.dumps({
            "order_id": 10, "user_id": 1, "order_date": "2024-01-01 00:00:00",
            "total_amount": 7.709999999999999, "status": "Paid",
            "delivery_date": "2024-01-02 00:00:00",
            "order_details": [
                {"order_detail_id": 1, "order_id": 10, "product_id": 5, "quantity": 2,
                 "price_per_unit": "3.10", "total_amount": 6.2},
                json.dumps({"order_detail_id": 2, "order_id": 11, "product_id": 6, "quantity": 1,
                            "price_per_unit": 1.005, "total_amount": 1.005}),
                None, 7]})),
        ("orders", 1, 2, 2, "11", '{"order_id": 11, "total_amount": 1e30, "order_details": []}'),
        ("orders", 1, 3, 3, "12", '{"order_id": 12}'),
    ]
    msgs = _msgs(spark, rows)
    heads = {r.offset: r for r in M.decode_order_headers(msgs).collect()}
    assert heads[1].total_amount == Decimal("7.71") and heads[1].line_count == 4
    assert heads[2].total_amount is None and heads[2].line_count == 0
    assert heads[3].line_count == 0
    lines = {r.line_pos: r for r in M.explode_order_lines(msgs).collect()}
    assert sorted(lines) == [0, 1, 2, 3]
    assert lines[0].price_per_unit == Decimal("3.10") and lines[0].total_amount == Decimal("6.20")
    assert lines[1].order_id == 11 and lines[1].price_per_unit == Decimal("1.01")
    assert all(lines[2][c] is None for c in S.ORDER_DETAILS.names)
    assert all(lines[3][c] is None for c in S.ORDER_DETAILS.names)


def test_first_valid_wins_and_conflicts_quarantined(spark):
    def cat(i, name, parent="null"):
        return f'{{"category_id": {i}, "name": "{name}", "parent_category_id": {parent}}}'
    rows = [
        ("product_categories", 0, 5, 50, "1", cat(1, "Later")),
        ("product_categories", 1, 9, 10, "1", cat(1, "First")),
        ("product_categories", 0, 6, 60, "1", cat(1, "First")),
        ("product_categories", 0, 7, 70, "2", cat(2, "x" * 256)),
        ("product_categories", 0, 8, 80, "3", cat(3, "Child", 1)),
    ]
    c = R.replicate(_msgs(spark, rows), S.CATEGORIES)
    assert _rows(c.accepted, S.CATEGORIES.names) == {(1, "First", None), (3, "Child", 1)}
    q = {(r.reason, r.offset) for r in c.quarantine.collect()}
    assert q == {("conflict", 5), ("invalid", 7)}


def test_merge_is_idempotent(spark):
    stored = spark.createDataFrame([(1, "A", None), (2, "B", 1)], S.CATEGORIES.schema)
    backlog = spark.createDataFrame([(2, "B", 1), (3, "C", None), (1, "A2", None)],
                                    S.CATEGORIES.schema)
    m = R.merge_into(stored, backlog, S.CATEGORIES)
    assert _rows(m.table, S.CATEGORIES.names) == {(1, "A", None), (2, "B", 1), (3, "C", None)}
    assert [r.entity_id for r in m.quarantine.collect()] == [1]
    again = R.merge_into(m.table, backlog, S.CATEGORIES)
    assert again.added.count() == 0


@pytest.mark.parametrize("spec,job", [
    (S.USERS, "replicate_users"), (S.PRODUCTS, "replicate_products"),
    (S.CATEGORIES, "replicate_product_categories"), (S.ORDERS, "replicate_orders"),
    (S.ORDER_DETAILS, "replicate_order_details")], ids=lambda x: getattr(x, "name", x))
def test_replication_matches_plain_python(spark, odd, spec, job):
    messages = brute.load_messages(os.path.join(odd, "topic_messages.parquet"))
    accepted, _ = brute.replicate(messages, spec)
    got = _rows(getattr(jobs, job)(spark, odd), spec.names)
    assert got == set(accepted.values())


def test_quarantine_report_matches_plain_python(spark, odd):
    messages = brute.load_messages(os.path.join(odd, "topic_messages.parquet"))
    want = {}
    for spec in (S.USERS, S.PRODUCTS, S.CATEGORIES, S.ORDERS, S.ORDER_DETAILS):
        _, q = brute.replicate(messages, spec)
        for reason, pos in q:
            want.setdefault((spec.name, reason), set()).add(pos)
    got = {(r.target, r.reason): r.rejected for r in jobs.quarantine_report(spark, odd).collect()}
    assert got == {k: len(v) for k, v in want.items()}


def test_replicate_all_counts(spark, odd):
    out = {r.table_name: (r.rows_written, r.quarantined)
           for r in jobs.replicate_all(spark, odd).collect()}
    assert set(out) == {s.name for s in S.STORE_TABLES}
    messages = brute.load_messages(os.path.join(odd, "topic_messages.parquet"))
    for spec in S.STORE_TABLES:
        accepted, q = brute.replicate(messages, spec)
        assert out[spec.name] == (len(accepted), len(set(q))), spec.name


def test_publish_then_decode_round_trip(spark, sf001):
    published = jobs.publish_users(spark, sf001)
    as_messages = published.selectExpr(
        "topic", "0 AS partition", "monotonically_increasing_id() AS offset",
        "TIMESTAMP '2026-12-01 00:00:00' AS timestamp", "0 AS timestamp_type",
        "CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
    decoded = M.decode_topic(as_messages, S.USERS)
    table = jobs._tables(spark, sf001)[0]
    assert _rows(decoded, S.USERS.names) == _rows(table, S.USERS.names)
    keys = {(r.key, json.loads(r.value)["user_id"]) for r in published.collect()}
    assert all(k == str(v) for k, v in keys)


def test_nest_then_unnest_round_trip(spark, sf001):
    nested = jobs.nest_order_documents(spark, sf001)
    assert nested.where("order_details IS NULL").count() == 0
    flat = nested.selectExpr("inline(order_details)")
    orders = jobs._tables(spark, sf001)[3]
    lines = jobs._tables(spark, sf001)[4].join(orders.select("order_id"), "order_id", "left_semi")
    assert _rows(flat, S.ORDER_DETAILS.names) == _rows(lines, S.ORDER_DETAILS.names)
    assert nested.count() == orders.count()


def test_publish_orders_replicates_back(spark, sf001, tmp_path):
    published = jobs.publish_order_documents(spark, sf001)
    as_messages = published.selectExpr(
        "topic", "0 AS partition", "monotonically_increasing_id() AS offset",
        "TIMESTAMP '2026-12-01 00:00:00' AS timestamp", "0 AS timestamp_type",
        "CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
    heads = R.replicate(as_messages, S.ORDERS).accepted
    lines = R.replicate(as_messages, S.ORDER_DETAILS).accepted
    u, p, c, o, d = jobs._tables(spark, sf001)
    assert _rows(heads, S.ORDERS.names) == _rows(o, S.ORDERS.names)
    assert _rows(lines, S.ORDER_DETAILS.names) == _rows(
        d.join(o.select("order_id"), "order_id", "left_semi"), S.ORDER_DETAILS.names)
