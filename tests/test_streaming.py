from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake import schemas as S
from orderlake.operators import marts
from orderlake.plans import backlog
from orderlake.session import new_work_dir
from orderlake.sources import store
from orderlake.sources.topics import TopicSource
from orderlake.streaming import replicate as RS
from tests import brute


def _rows(df):
    out = set()
    for r in df.collect():
        out.add(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r))
    return out


def test_stream_user_sales_equals_batch(spark, odd):
    live = jobs.stream_user_sales(spark, odd)
    merged = backlog.merge_backlog(spark, odd)
    replicated_orders = jobs.replicate_orders(spark, odd)
    want = marts.user_sales(replicated_orders, merged.users.table)
    assert _rows(live) == _rows(want.select(*live.columns))


def test_stream_product_sales_equals_batch(spark, odd):
    live = jobs.stream_product_sales(spark, odd)
    merged = backlog.merge_backlog(spark, odd)
    want = marts.product_sales(jobs.replicate_order_details(spark, odd),
                               jobs.replicate_orders(spark, odd),
                               merged.products.table, merged.categories.table)
    assert _rows(live) == _rows(want.select(*live.columns))


def test_replication_restart_and_lost_checkpoint(spark, sf001):
    source = TopicSource(path=store.table_path(sf001, store.BACKLOG))
    root = new_work_dir(spark, "restart")
    wh = RS.replicate(spark, source, root)
    first = {s.name: _rows(wh.delta(s)) for s in S.STORE_TABLES}
    counts = {s.name: wh.delta(s).count() for s in S.STORE_TABLES}
    q1 = wh.quarantine().count()
    RS.replicate(spark, source, root)                       # resume: nothing new
    assert {s.name: wh.delta(s).count() for s in S.STORE_TABLES} == counts
    # a lost checkpoint: the same tables, fresh checkpoints, the whole topic again
    RS.await_all(RS.start(spark, source, RS.Replica(spark, root), name_prefix="replay"))
    assert {s.name: _rows(wh.delta(s)) for s in S.STORE_TABLES} == first
    assert wh.quarantine().count() == q1


def test_stream_dedupe_matches_plain_python(spark, odd):
    got = jobs.stream_dedupe_messages(spark, odd)
    messages = brute.load_messages(os.path.join(odd, "topic_messages.parquet"))
    groups = {}
    for m in messages:
        g = (m["topic"], m["key"], m["value"])
        best = groups.get(g)
        order = (m["timestamp"], m["partition"], m["offset"])
        if best is None:
            groups[g] = [order, 1]
        else:
            best[1] += 1
            best[0] = min(best[0], order)
    want = {(t, o[1], o[2], n) for (t, _, _), (o, n) in groups.items()}
    assert {(r.topic, r.partition, r.offset, r.copies) for r in got.collect()} == want


def test_stream_message_rate_matches_plain_python(spark, odd):
    got = jobs.stream_message_rate(spark, odd)
    messages = brute.load_messages(os.path.join(odd, "topic_messages.parquet"))
    want = {}
    for m in messages:
        k = (m["topic"], m["timestamp"].replace(second=0, microsecond=0))
        w = want.setdefault(k, [0, set(), 0, 0])
        w[0] += 1
        if m["key"] is not None:
            w[1].add(m["key"])
        w[2] += len(m["value"] or b"")
        w[3] += 1 if not m["value"] else 0
    want = {(t, ws, n, len(keys), b, z) for (t, ws), (n, keys, b, z) in want.items()}
    assert _rows(got.select("topic", "window_start", "messages", "distinct_keys", "value_bytes",
                            "null_values")) == want


def test_refresh_after_backlog_equals_full_rebuild(spark, odd):
    merged = backlog.merge_backlog(spark, odd)
    inc = jobs.refresh_user_sales_after_backlog(spark, odd)
    full = marts.user_sales(merged.orders.table, merged.users.table)
    assert _rows(inc) == _rows(full.select(*inc.columns))
    inc_p = jobs.refresh_product_sales_after_backlog(spark, odd)
    full_p = marts.product_sales(merged.order_details.table, merged.orders.table,
                                 merged.products.table, merged.categories.table)
    assert _rows(inc_p) == _rows(full_p.select(*inc_p.columns))


def test_refresh_marts_counts(spark, sf001):
    out = {r.mart_name: r.rows_written for r in jobs.refresh_marts(spark, sf001).collect()}
    assert out == {"user_sales": jobs.user_sales(spark, sf001).count(),
                   "product_sales": jobs.product_sales(spark, sf001).count()}


def test_failed_rebuild_keeps_previous_mart(spark, sf001):
    from orderlake.plans import refresh
    folder = new_work_dir(spark, "marts") + "/user_sales"
    refresh.refresh(spark, lambda: jobs.user_sales(spark, sf001), folder, "user_sales")
    before = _rows(refresh.read_mart(spark, folder, "user_sales"))

    def broken():
        return jobs.user_sales(spark, sf001).withColumn(
            "orders_cnt", F.raise_error(F.lit("made-up failure for the test")).cast("bigint"))
    try:
        refresh.refresh(spark, broken, folder, "user_sales")
    except Exception:
        pass
    assert _rows(refresh.read_mart(spark, folder, "user_sales")) == before


def test_refresh_retries_then_gives_up():
    from orderlake.plans import refresh
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("made-up transient failure for the test")
        return 7
    assert refresh.with_retries(flaky, retries=2) == 7 and len(calls) == 3

    def broken():
        raise RuntimeError("made-up permanent failure for the test")
    try:
        refresh.with_retries(broken, retries=2)
    except RuntimeError:
        pass
    else:
        raise AssertionError("expected the last failure to propagate")


def test_product_sales_skipped_when_user_sales_fails(spark, sf001, monkeypatch):
    from orderlake.operators import marts as mart_ops
    from orderlake.plans import refresh
    built = []
    monkeypatch.setattr(mart_ops, "user_sales",
                        lambda *a: (_ for _ in ()).throw(RuntimeError("made-up failure")))
    monkeypatch.setattr(mart_ops, "product_sales", lambda *a: built.append(1))
    try:
        refresh.refresh_marts(spark, sf001, new_work_dir(spark, "marts"), retries=0)
    except RuntimeError:
        pass
    assert built == []


@pytest.mark.parametrize("latest_first", [False, True])
def test_replication_over_several_micro_batches(spark, odd, latest_first):
    """The backlog split by broker time into three files, one per micro-batch and read in
    either order, gives exactly the tables and the quarantine that one batch gives."""
    folder = new_work_dir(spark, "split-backlog")
    msgs = store.backlog(spark, odd)
    ts = F.unix_micros("timestamp")
    q1, q2 = [float(x) for x in msgs.select(ts.alias("t")).approxQuantile("t", [0.33, 0.66], 0.0)]
    parts = [msgs.where(ts <= q1), msgs.where((ts > q1) & (ts <= q2)), msgs.where(ts > q2)]
    for i, part in enumerate(reversed(parts) if latest_first else parts):
        part.coalesce(1).write.parquet(f"{folder}/in/part={i}")
    source = TopicSource(path=f"{folder}/in", max_files_per_trigger=1)
    wh = RS.replicate(spark, source, f"{folder}/out")
    classified = backlog.classify_backlog(msgs)
    for spec in S.STORE_TABLES:
        assert _rows(wh.delta(spec)) == _rows(classified[spec.name].accepted.select(*spec.names)), spec.name
    got = _rows(wh.quarantine())
    assert got == set().union(*[_rows(c.quarantine) for c in classified.values()])
    assert {row[1] for row in got} >= {"conflict", "invalid"}


def test_earlier_message_replaces_a_later_one_but_no_base_row(spark):
    """Made-up categories: the later message arrives first, one id is stored already."""
    folder = new_work_dir(spark, "late-arrival")

    def send(part, offset, time, id, name):
        value = f'{{"category_id": {id}, "name": "{name}", "parent_category_id": null}}'
        return ("product_categories", part, offset, dt.datetime(2024, 1, 1, time), 0, None, value.encode())
    first = [send(0, 5, 9, 1, "late"), send(0, 6, 9, 2, "other")]
    second = [send(1, 1, 8, 1, "early"), send(1, 2, 10, 1, "late")]
    base = {S.CATEGORIES.name: spark.createDataFrame([(2, "stored", None)], S.CATEGORIES.schema)}
    replica = RS.Replica(spark, folder, base).ensure(["product_categories"])
    for rows in (first, second, first):  # the last one is a replay
        RS.apply_batch(spark.createDataFrame(rows, S.MESSAGE_SCHEMA), replica, "product_categories")
        RS.compact(replica, ["product_categories"])
    assert _rows(replica.table(S.CATEGORIES)) == {(1, "early", None), (2, "stored", None)}
    assert replica.received(S.CATEGORIES).count() == 4
    lost = replica.quarantine("product_categories").select("reason", "entity_id", "offset").collect()
    assert sorted(map(tuple, lost)) == [("conflict", 1, 2), ("conflict", 1, 5), ("conflict", 2, 6)]


def test_any_reader_finds_one_row_per_key_after_each_compaction(spark, odd):
    """The later half of the backlog comes first, so accepted rows are replaced; compacting
    after each half, or once after both, gives what one batch over all messages gives."""
    folder = new_work_dir(spark, "compaction")
    msgs = store.backlog(spark, odd)
    middle = F.lit(msgs.select(F.unix_micros("timestamp").alias("t")).approxQuantile("t", [0.5], 0.0)[0])
    halves = {"late": msgs.where(F.unix_micros("timestamp") > middle), "early": msgs.where(F.unix_micros("timestamp") <= middle)}
    replicas = {name: RS.Replica(spark, f"{folder}/{name}") for name in ("often", "once")}
    for name, half in halves.items():
        half.coalesce(1).write.parquet(f"{folder}/in/{name}")
        source = TopicSource(path=f"{folder}/in/{name}")
        RS.replicate(spark, source, f"{folder}/often", name_prefix=name)
        RS.await_all(RS.start(spark, source, replicas["once"], name_prefix=name))
    RS.compact(replicas["once"])
    RS.compact(replicas["once"])                       # nothing new
    classified = backlog.classify_backlog(msgs)
    for replica in replicas.values():
        for spec in S.STORE_TABLES:
            plain = spark.read.parquet(replica.path(spec.name))
            assert plain.columns == spec.names and plain.count() == plain.select(spec.key).distinct().count()
            assert _rows(plain) == _rows(classified[spec.name].accepted.select(*spec.names)), spec.name
        assert _rows(replica.quarantine()) == set().union(*[_rows(c.quarantine) for c in classified.values()])


def test_compaction_resumes_wherever_it_broke_off(spark, odd, monkeypatch):
    folder = new_work_dir(spark, "broken-compaction")
    source = TopicSource(path=store.table_path(odd, store.BACKLOG))
    replica = RS.Replica(spark, folder)
    RS.await_all(RS.start(spark, source, replica, ["users"]))

    def fail(*args):
        raise RuntimeError("made-up failure for the test")
    with monkeypatch.context() as broken:                # after the conflicts, before the table
        broken.setattr(RS.Replica, "apply", fail)
        with pytest.raises(Exception):
            RS.compact(replica, ["users"])
    RS.compact(replica, ["users"])
    want = backlog.classify_backlog(store.backlog(spark, odd))["users"]
    assert _rows(replica.delta(S.USERS)) == _rows(want.accepted.select(*S.USERS.names))
    assert _rows(replica.quarantine("users")) == _rows(want.quarantine)
    # a table whose folder is missing comes back from what was received
    again = RS.Replica(spark, folder)
    monkeypatch.setattr(again, "path", lambda name: f"{folder}/{'elsewhere' if name == 'users' else name}")
    assert _rows(again.ensure(["users"]).delta(S.USERS)) == _rows(replica.delta(S.USERS))


def test_published_topic_is_monitored_and_replicated_as_it_is(spark, sf001):
    from orderlake.operators import messages
    from orderlake.sources.topics import write_messages
    from orderlake.streaming import monitor
    folder = new_work_dir(spark, "published")
    users = store.users(spark, sf001)
    for half in (0, 1):
        write_messages(messages.to_messages(users.where(F.col("user_id") % 2 == half), S.USERS), f"{folder}/topic")
    source = TopicSource(path=f"{folder}/topic")
    total = users.count()
    assert spark.read.parquet(source.path).select("partition", "offset").distinct().count() == total
    assert _rows(RS.replicate(spark, source, f"{folder}/out", ["users"]).delta(S.USERS)) == _rows(users)
    assert monitor.run_message_rate(spark, source, f"{folder}/rate").agg(F.sum("messages")).first()[0] == total


@pytest.mark.parametrize("name", ["user_sales", "product_sales"])
def test_incremental_marts_replay_and_batches(spark, odd, name):
    """Several micro-batches, then a replayed epoch, give the batch mart exactly."""
    from orderlake.streaming import incremental
    folder = new_work_dir(spark, "incremental")
    msgs = store.backlog(spark, odd)
    ts = F.unix_micros("timestamp")
    q1, q2 = [float(x) for x in msgs.select(ts.alias("t")).approxQuantile("t", [0.33, 0.66], 0.0)]
    for i, part in enumerate([msgs.where(ts <= q1), msgs.where((ts > q1) & (ts <= q2)),
                              msgs.where(ts > q2)]):
        part.coalesce(1).write.parquet(f"{folder}/in/part={i}")
    merged = backlog.merge_backlog(spark, odd)
    if name == "user_sales":
        base = {S.USERS.name: store.users(spark, odd)}
        want = marts.user_sales(jobs.replicate_orders(spark, odd), merged.users.table)
    else:
        base = {S.PRODUCTS.name: store.products(spark, odd),
                S.CATEGORIES.name: store.categories(spark, odd)}
        want = marts.product_sales(jobs.replicate_order_details(spark, odd),
                                   jobs.replicate_orders(spark, odd),
                                   merged.products.table, merged.categories.table)
    job = incremental.IncrementalMart(spark, f"{folder}/live", name, base)
    RS.await_all([job.start(TopicSource(path=f"{folder}/in", max_files_per_trigger=1))])
    got = _rows(job.mart())
    assert got == _rows(want.select(*job.mart().columns))
    last = spark.read.parquet(f"{folder}/live/state").agg(F.max("epoch")).first()[0]
    job.apply(msgs.where(ts > q2), last)       # replay of the last epoch
    assert _rows(job.mart()) == got


@pytest.mark.parametrize("name", ["user_sales", "product_sales"])
def test_live_mart_after_a_crash_and_a_lost_checkpoint(spark, odd, name, monkeypatch):
    """A batch cut short before its mart was written, then new messages under a fresh
    checkpoint, end in the mart of an undisturbed run."""
    from orderlake.streaming import incremental
    folder = new_work_dir(spark, "interrupted")
    msgs = store.backlog(spark, odd)
    middle = msgs.approxQuantile("offset", [0.5], 0.0)[0]
    msgs.where(F.col("offset") <= middle).coalesce(1).write.parquet(f"{folder}/in/part=0")
    source = TopicSource(path=f"{folder}/in")
    job = incremental.IncrementalMart(spark, f"{folder}/live", name)

    def fail(*args):
        raise RuntimeError("made-up failure for the test")
    with monkeypatch.context() as broken:
        broken.setattr(incremental.refresh, "replace_mart", fail)
        with pytest.raises(Exception):
            RS.await_all([job.start(source)])
    msgs.where(F.col("offset") > middle).coalesce(1).write.parquet(f"{folder}/in/part=1")
    monkeypatch.setattr(job, "_checkpoint", lambda: f"{folder}/fresh")
    RS.await_all([job.start(source)])
    # the same two parts in two undisturbed batches
    calm = incremental.IncrementalMart(spark, f"{folder}/calm", name)
    RS.await_all([calm.start(TopicSource(path=f"{folder}/in", max_files_per_trigger=1))])
    want = _rows(calm.mart())
    assert want and _rows(job.mart()) == want
