"""A plain-Python statement of the message rules, used to check the Spark jobs.

It reads the backlog Parquet file with pyarrow and applies the decoding,
validation, de-duplication and quarantine rules row by row.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from orderlake import schemas as S
from pyspark.sql import types as T

TS_SHAPE = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}")
MAX_MONEY = Decimal(10) ** 17


def load_messages(path: str) -> list[dict]:
    rows = pq.read_table(path).to_pylist()
    seen, out = set(), []
    for r in rows:
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        ts = r["timestamp"]
        if ts.tzinfo is not None:
            ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        r["timestamp"] = ts
        out.append(r)
    return out


def parse_doc(value: bytes | None):
    if value is None:
        return None
    text = value.decode("utf-8", errors="replace")
    try:
        doc = json.loads(text, parse_float=Decimal)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _int(v, bits):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    lim = 2 ** (bits - 1)
    return v if -lim <= v < lim else None


def _money(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
        if not d.is_finite():
            return None
    else:
        return None
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < MAX_MONEY else None


def _ts(v):
    if not isinstance(v, str) or not TS_SHAPE.match(v):
        return None
    s = v.replace("T", " ")
    if s.endswith("Z"):
        s = s[:-1] + "+00:00"
    try:
        t = dt.datetime.fromisoformat(s)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def field(doc, name, dtype):
    if not isinstance(doc, dict) or name not in doc:
        return None
    v = doc[name]
    if isinstance(dtype, T.LongType):
        return _int(v, 64)
    if isinstance(dtype, T.IntegerType):
        return _int(v, 32)
    if isinstance(dtype, T.StringType):
        return v if isinstance(v, str) else None
    if isinstance(dtype, T.DecimalType):
        return _money(v)
    if isinstance(dtype, T.TimestampType):
        return _ts(v)
    raise TypeError(dtype)


def decode(doc, spec: S.TableSpec) -> tuple:
    return tuple(field(doc, c.name, c.dtype) for c in spec.columns)


def valid(row: tuple, spec: S.TableSpec) -> bool:
    for c, v in zip(spec.columns, row):
        if v is None and not c.nullable:
            return False
        if c.max_len and v is not None and len(v) > c.max_len:
            return False
    return True


def line_elements(doc) -> list:
    arr = doc.get("order_details") if isinstance(doc, dict) else None
    if not isinstance(arr, list):
        return []
    out = []
    for e in arr:
        if isinstance(e, str):
            try:
                e = json.loads(e, parse_float=Decimal)
            except ValueError:
                e = None
        out.append(e if isinstance(e, dict) else None)
    return out


def replicate(messages: list[dict], spec: S.TableSpec):
    """Accepted rows by key and the quarantine as (reason, position) pairs."""
    candidates, quarantine = [], []
    topic = S.ORDERS.topic if spec is S.ORDER_DETAILS else spec.topic
    for m in messages:
        if m["topic"] != topic:
            continue
        doc = parse_doc(m["value"])
        order = (m["timestamp"], m["partition"], m["offset"])
        if spec is S.ORDER_DETAILS:
            if doc is None:
                continue
            for i, e in enumerate(line_elements(doc)):
                row = decode(e, spec)
                pos = (m["partition"], m["offset"], i)
                if valid(row, spec):
                    candidates.append((order + (i,), row, pos))
                else:
                    quarantine.append(("invalid", pos))
            continue
        pos = (m["partition"], m["offset"], None)
        if doc is None:
            quarantine.append(("unparseable", pos))
            continue
        row = decode(doc, spec)
        if valid(row, spec):
            candidates.append((order, row, pos))
        else:
            quarantine.append(("invalid", pos))
    candidates.sort(key=lambda c: c[0])
    accepted: dict = {}
    for _, row, pos in candidates:
        k = row[0]
        if k not in accepted:
            accepted[k] = row
        elif accepted[k] != row:
            quarantine.append(("conflict", pos))
    return accepted, quarantine
