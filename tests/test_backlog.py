"""Backlog diagnostics, merges and approximate reports against plain-Python results."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake import schemas as S
from tests import brute


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(df, cols=None):
    cols = cols or df.columns
    return {tuple(_norm(r[c]) for c in cols) for r in df.collect()}


def _messages(folder):
    return brute.load_messages(os.path.join(folder, "topic_messages.parquet"))


def _table(folder, name, spec):
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    return {tuple(_norm(r[c]) for c in spec.names) for r in rows}


@pytest.mark.parametrize("spec,job", [
    (S.USERS, "decode_user_messages"), (S.PRODUCTS, "decode_product_messages"),
    (S.CATEGORIES, "decode_category_messages")], ids=lambda x: getattr(x, "name", x))
def test_decode_matches_plain_python(spark, odd, spec, job):
    want = {(m["partition"], m["offset"]) + brute.decode(brute.parse_doc(m["value"]), spec)
            for m in _messages(odd) if m["topic"] == spec.topic}
    assert _rows(getattr(jobs, job)(spark, odd), ["partition", "offset", *spec.names]) == want


def test_decode_orders_matches_plain_python(spark, odd):
    want = set()
    for m in _messages(odd):
        if m["topic"] == "orders":
            doc = brute.parse_doc(m["value"])
            want.add((m["partition"], m["offset"]) + brute.decode(doc, S.ORDERS)
                     + (len(brute.line_elements(doc)) if doc else 0,))
    got = _rows(jobs.decode_order_messages(spark, odd),
                ["partition", "offset", *S.ORDERS.names, "line_count"])
    assert got == want


def test_topic_scan_matches_plain_python(spark, odd):
    want = {(m["topic"], m["partition"], m["offset"],
             None if m["key"] is None else m["key"].decode("utf-8", "replace"),
             None if m["value"] is None else m["value"].decode("utf-8", "replace"))
            for m in _messages(odd)}
    got = _rows(jobs.topic_scan(spark, odd), ["topic", "partition", "offset", "key_text", "value_text"])
    assert got == want


def test_key_mismatches_match_plain_python(spark, odd):
    keys = {"users": "user_id", "products": "product_id", "product_categories": "category_id",
            "orders": "order_id"}
    want = set()
    for m in _messages(odd):
        doc = brute.parse_doc(m["value"])
        pid = brute.field(doc, keys[m["topic"]], S.USERS.schema["user_id"].dataType)
        key = None if m["key"] is None else m["key"].decode("utf-8", "replace")
        if key is None or pid is None or key != str(pid):
            want.add((m["topic"], m["partition"], m["offset"], key, pid))
    assert _rows(jobs.message_key_mismatches(spark, odd)) == want


def test_replay_conflicts_match_plain_python(spark, odd):
    versions = {}
    for m in _messages(odd):
        spec = {"users": S.USERS, "products": S.PRODUCTS, "product_categories": S.CATEGORIES,
                "orders": S.ORDERS}[m["topic"]]
        doc = brute.parse_doc(m["value"])
        if doc is None:
            continue
        row = brute.decode(doc, spec)
        if row[0] is None:
            continue
        v = versions.setdefault((m["topic"], row[0]), [0, set(), m["timestamp"], m["timestamp"]])
        v[0] += 1
        v[1].add(row)
        v[2], v[3] = min(v[2], m["timestamp"]), max(v[3], m["timestamp"])
    want = {(t, k, n, len(vs), lo, hi) for (t, k), (n, vs, lo, hi) in versions.items() if len(vs) > 1}
    assert _rows(jobs.replay_conflicts(spark, odd)) == want


def test_late_order_months_match_plain_python(spark, odd):
    msgs = _messages(odd)
    candidates = []
    for m in msgs:
        if m["topic"] != "orders":
            continue
        doc = brute.parse_doc(m["value"])
        if doc is None:
            continue
        row = brute.decode(doc, S.ORDERS)
        if brute.valid(row, S.ORDERS):
            candidates.append(((m["timestamp"], m["partition"], m["offset"]), row))
    first = {}
    for order, row in sorted(candidates, key=lambda c: c[0]):
        first.setdefault(row[0], (row, order[0]))
    months = {}
    for row, broker in first.values():
        od = row[2]
        key = od.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        secs = (broker - od).total_seconds()
        m = months.setdefault(key, [0, 0, None, None])
        m[0] += 1
        m[1] += secs > 86400
        days = math.floor(secs / 86400)
        m[2] = days if m[2] is None else max(m[2], days)
        m[3] = broker if m[3] is None else max(m[3], broker)
    want = {(k, n, late, d, b) for k, (n, late, d, b) in months.items()}
    assert _rows(jobs.late_order_months(spark, odd)) == want


@pytest.mark.parametrize("spec,stored,job", [
    (S.USERS, "shop_users", "merge_users_backlog"), (S.PRODUCTS, "products", "merge_products_backlog"),
    (S.CATEGORIES, "product_categories", "merge_categories_backlog"),
    (S.ORDERS, "shop_orders", "merge_orders_backlog"),
    (S.ORDER_DETAILS, "order_details", "merge_order_details_backlog")],
    ids=lambda x: x if isinstance(x, str) and x.startswith("merge") else "")
def test_merge_matches_plain_python(spark, odd, spec, stored, job):
    table = _table(odd, stored, spec)
    keys = {r[0] for r in table}
    accepted, _ = brute.replicate(_messages(odd), spec)
    want = table | {r for k, r in accepted.items() if k not in keys}
    assert _rows(getattr(jobs, job)(spark, odd), spec.names) == want


def test_approximate_reports_within_bounds(spark, sf01):
    u, _, _, o, d = jobs._tables(spark, sf01)
    month = F.date_trunc("month", "order_date")
    exact = {r[0]: r[1] for r in o.groupBy(month).agg(F.count_distinct("user_id")).collect()}
    for r in jobs.approx_unique_buyers(spark, sf01).collect():
        assert abs(r.approx_buyers - exact[r.order_month]) <= 0.05 * exact[r.order_month]
    exact = {(r[0], r[1]): r[2] for r in d.join(o.select("order_id", month.alias("m")), "order_id")
             .groupBy("m", "product_id").agg(F.count_distinct("order_id")).collect()}
    for r in jobs.approx_distinct_orders_per_product(spark, sf01).collect():
        assert abs(r.approx_orders - exact[(r.order_month, r.product_id)]) \
            <= 0.05 * exact[(r.order_month, r.product_id)]
    n = d.count()
    counts = {r.product_id: r["count"] for r in d.groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_lines for r in jobs.approx_heavy_products(spark, sf01).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_approximate_quantiles_within_rank_bounds(spark, sf01):
    o = jobs._tables(spark, sf01)[3]
    hours = (F.unix_micros("delivery_date") - F.unix_micros("order_date")) / 3.6e9
    by_month = {}
    for r in o.select(F.date_trunc("month", "order_date").alias("m"), hours.alias("h")).collect():
        by_month.setdefault(r.m, []).append(r.h)
    for r in jobs.approx_delivery_quantiles(spark, sf01).collect():
        values = sorted(by_month[r.order_month])
        n = len(values)
        assert r.orders == n
        for p, got in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            lo = values[min(max(math.ceil((p - 0.01) * n), 1), n) - 1]
            hi = values[min(max(math.ceil((p + 0.01) * n), 1), n) - 1]
            exact = values[min(max(math.ceil(p * n), 1), n) - 1]
            assert lo <= got <= hi or abs(got - exact) <= 0.05 * abs(exact)


def test_applying_the_backlog_twice_adds_nothing(spark, odd):
    from orderlake.plans import backlog
    from orderlake.session import new_work_dir
    out = new_work_dir(spark, "merge-twice")
    first = _rows(backlog.apply_backlog(spark, odd, out, "orders"))
    lines = _rows(spark.read.parquet(f"{out}/order_details"))
    second = _rows(backlog.apply_backlog(spark, odd, out, "orders"))
    assert first == second
    assert _rows(spark.read.parquet(f"{out}/order_details")) == lines


def test_marts_updated_in_place_after_a_merge(spark, odd):
    """The stored marts end as a rebuild would leave them; a second run writes nothing."""
    from orderlake.operators import marts
    from orderlake.plans import backlog, refresh
    from orderlake.session import new_work_dir
    root = new_work_dir(spark, "in-place")
    refresh.refresh_marts(spark, odd, f"{root}/marts")
    run = lambda: {r.target: (r.rows_before, r.rows_after, r.months_changed)
                   for r in backlog.refresh_after_backlog(spark, odd, f"{root}/store", f"{root}/marts").collect()}
    files = lambda: sorted(f for name in refresh.MART_KEYS
                           for f in refresh.read_mart(spark, f"{root}/marts/{name}", name).inputFiles())
    first, written = run(), files()
    merged = backlog.merge_backlog(spark, odd)
    want = {"user_sales": marts.user_sales(merged.orders.table, merged.users.table),
            "product_sales": marts.product_sales(merged.order_details.table, merged.orders.table,
                                                 merged.products.table, merged.categories.table)}
    for name, mart in want.items():
        assert _rows(refresh.read_mart(spark, f"{root}/marts/{name}", name)) == _rows(mart)
        assert first[name][2] > 0
    assert first["orders"][1] == merged.orders.table.count() > first["orders"][0]
    second = run()
    assert all(before == after and not months for before, after, months in second.values())
    assert {t: r[0] for t, r in second.items()} == {t: r[1] for t, r in first.items()}
    assert files() == written


def test_conflicts_with_stored_rows_match_plain_python(spark, sf001):
    messages = {(m["topic"], m["partition"], m["offset"]): m for name in ("topic_messages", "topic_replay")
                for m in brute.load_messages(os.path.join(sf001, f"{name}.parquet"))}.values()
    want = set()
    for spec in S.STORE_TABLES:
        stored = {r[0]: r for r in _table(sf001, spec.store_name, spec)}
        sent = []
        for m in messages:
            doc = brute.parse_doc(m["value"]) if m["topic"] == spec.topic else None
            if doc is None:
                continue
            if spec is S.ORDER_DETAILS:
                sent += [brute.decode(e, spec) for e in brute.line_elements(doc)]
            else:
                sent.append(brute.decode(doc, spec))
        known = [r for r in sent if brute.valid(r, spec) and r[0] in stored]
        differ = [r[0] for r in known if r != stored[r[0]]]
        want.add((spec.name, len(differ), len(set(differ)), len(known) - len(differ)))
    assert _rows(jobs.backlog_conflicts(spark, sf001)) == want
    assert sum(w[1] for w in want) > 0


def test_months_are_switched_in_one_step(spark, sf001, monkeypatch):
    """Replacing months that breaks off after their data is written leaves the old mart whole."""
    from orderlake.plans import refresh
    from orderlake.session import new_work_dir
    from orderlake.sources import store
    folder = new_work_dir(spark, "switch") + "/user_sales"
    mart = jobs.user_sales(spark, sf001).cache()
    refresh.replace_mart(mart, folder, "user_sales")
    old, months = _rows(refresh.read_mart(spark, folder, "user_sales")), ["2021-03", "2022-07", "2023-01"]
    changed = mart.where("date_format(order_month, 'yyyy-MM') != '2023-01'").withColumn("orders_cnt", F.col("orders_cnt") + 1)
    log, calls = store._log, []

    def fail_late(path):
        calls.append(path)
        if len(calls) > 1:
            raise RuntimeError("made-up failure for the test")
        return log(path)
    with monkeypatch.context() as broken:
        broken.setattr(store, "_log", fail_late)
        with pytest.raises(RuntimeError):
            refresh.replace_months(changed, folder, "user_sales", months)
    assert _rows(refresh.read_mart(spark, folder, "user_sales")) == old
    refresh.replace_months(changed, folder, "user_sales", months)
    new = _rows(refresh.read_mart(spark, folder, "user_sales"))
    touched = {r for r in old if f"{r[0]:%Y-%m}" in months}
    assert old - new == touched and len(new - old) == len([r for r in touched if f"{r[0]:%Y-%m}" != "2023-01"]) > 0
    refresh.replace_mart(mart, folder, "user_sales")     # a rebuild outdates them
    assert _rows(refresh.read_mart(spark, folder, "user_sales")) == old
