"""Corrections against a plain loop over the messages and the stored rows."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from orderlake import schemas as S
from orderlake.plans.corrections import apply_corrections
from orderlake.sources import store
from tests import brute


def _plain(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _text(value):
    return value if value is None or isinstance(value, str) else f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, dt.datetime) else str(value)


def _latest(messages, spec):
    found = {}
    for m in messages:
        doc = brute.parse_doc(m["value"]) if m["topic"] == spec.topic else None
        if doc is None:
            continue
        for i, part in enumerate(brute.line_elements(doc) if spec is S.ORDER_DETAILS else [doc]):
            row, at = brute.decode(part, spec), (m["timestamp"], m["partition"], m["offset"], i)
            if brute.valid(row, spec) and at > found.get(row[0], (None, (dt.datetime.min,)))[1]:
                found[row[0]] = (row, at)
    return {key: row for key, (row, _) in found.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latest_messages_replace_stored_rows(spark, tmp_path, request, folder):
    source = request.getfixturevalue(folder)
    sent = store.backlog(spark, source).unionByName(store.backlog(spark, source, store.REPLAY))
    messages = [m for name in (store.BACKLOG, store.REPLAY) for m in brute.load_messages(os.path.join(source, f"{name}.parquet"))]
    out = str(tmp_path / "store")
    log = [tuple(r) for r in apply_corrections(spark, sent, source, out).collect()]

    want = []
    for spec in S.STORE_TABLES:
        rows = pq.read_table(os.path.join(source, f"{spec.store_name}.parquet")).to_pylist()
        stored = {r[spec.key]: tuple(_plain(r[c]) for c in spec.names) for r in rows}
        newest = _latest(messages, spec)
        corrected = {key: newest.get(key, row) for key, row in stored.items()}
        for key, row in stored.items():
            want += [(spec.name, key, c, _text(a), _text(b)) for c, a, b in zip(spec.names, row, corrected[key]) if a != b]
        held = pq.read_table(os.path.join(out, spec.store_name)).to_pylist()
        assert len(held) == len(stored)
        assert {r[spec.key]: tuple(_plain(r[c]) for c in spec.names) for r in held} == corrected
    assert want and sorted(want, key=str) == sorted(log, key=str)

    files = {spec.name: sorted(os.listdir(os.path.join(out, spec.store_name))) for spec in S.STORE_TABLES}
    assert apply_corrections(spark, sent, source, out).count() == 0
    assert files == {spec.name: sorted(os.listdir(os.path.join(out, spec.store_name))) for spec in S.STORE_TABLES}
