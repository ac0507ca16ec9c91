"""Lost offset ranges against a plain walk over each partition.  The messages are made up or from the shared tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from orderlake import jobs
from orderlake import schemas as S
from orderlake.operators import offsets
from tests import brute


def _stated(messages):
    logs, out = defaultdict(dict), set()
    for m in messages:
        logs[m["topic"], m["partition"]][m["offset"]] = (m["timestamp"], brute.parse_doc(m["value"]) is None)
    for place, log in logs.items():
        runs, last = [], -1
        for offset in sorted(log):
            if offset > last + 1:
                runs.append([last + 1, offset - 1, "missing"])
            if log[offset][1] and runs and runs[-1][1:] == [offset - 1, "unparseable"]:
                runs[-1][1] = offset
            elif log[offset][1]:
                runs.append([offset, offset, "unparseable"])
            last = offset
        for first, last, reason in runs:
            before, after = [o for o in log if o < first], [o for o in log if o > last]
            out.add((*place, first, last, reason, last - first + 1, log[max(before)][0] if before else None, log[min(after)][0] if after else None))
    return out


def _rows(df):
    rows = [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("block", [3, 7, 1_000_000])
def test_runs_across_blocks(spark, block):
    draw, start = random.Random(1), dt.datetime(2026, 1, 1)
    rows = []
    for part in range(3):
        for offset in range(2 * part, 90):
            if draw.random() < 0.6:
                value = draw.choice([b'{"a": 1}', b"", None, b"[1]", b'{"a"', b"{}"]) if draw.random() < 0.8 else None
                rows += [("users", part, offset, start + dt.timedelta(seconds=draw.randrange(10**6)), 0, None, value)] * draw.choice([1, 1, 2])
    found = offsets.lost_messages(spark.createDataFrame(rows, S.MESSAGE_SCHEMA).repartition(4), block)
    assert _rows(found) == _stated([dict(zip(S.MESSAGE_SCHEMA.names, r)) for r in rows])
    assert found.limit(0).count() == 0 == offsets.lost_messages(spark.createDataFrame([], S.MESSAGE_SCHEMA)).count()


def test_stored_topics(spark, odd):
    messages = [m for name in ("topic_messages", "topic_replay") for m in brute.load_messages(os.path.join(odd, f"{name}.parquet"))]
    assert _rows(jobs.lost_messages(spark, odd)) == _stated(messages)
