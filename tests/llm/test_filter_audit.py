"""The filter audit against a plain run of every filter order.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from orderlake.llm import filter_audit, jobs
from orderlake.llm.sketches import may_hold, raised

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def stated(docs, labels):
    """(part, order, step) -> counts, by running the filters one after the other."""
    first = {}
    for id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", id), id)

    def fails(id, text):
        words = WORD.findall(text)
        return {name for name, failed in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < id}.items() if failed}

    judged = [(source or "", fails(id, text or ""), *labels.get(id, (0, 0))) for id, text, source in docs]
    out = {}
    for part in {x[0] for x in judged}:
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [x for x in judged if x[0] == part]
            gone = []
            for step, name in enumerate(order):
                removed = [x for x in left if name in x[1]]
                redundant = sum(name in x[1] for x in gone)
                left, gone = [x for x in left if name not in x[1]], gone + removed
                shares[name] += len(removed)
                unique = sum(x[0] == part and x[1] == {name} for x in judged)
                out[part, "".join(order), step + 1] = [len(left), len(removed), redundant, unique, sum(x[2] == 1 for x in removed), sum(x[3] == 1 for x in removed)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    out = [None, "", " ", "\n", "$", "UPPER CASE", "a b", "a  b"]
    for k in range(150):
        words = [draw.choice(["alpha", "Beta", "x#", "GAMMA", f"w{draw.randrange(10**6)}", f"v{draw.randrange(10**6)}"][draw.randrange(3) * (k % 2):]) for _ in range(draw.choice([10, 49, 50, 51, 200]))]
        out.append(" ".join(words))
    return out + out[:60] + ["shared " * 60] * 40


@pytest.mark.parametrize("buckets", [4096, 1])
def test_every_order(spark, texts, buckets):
    """With one bucket, many texts are compared in full that are unique."""
    docs = [(k, t, [None, "", "a", "b"][k % 4]) for k, t in enumerate(texts)]
    labels = {k: (k % 2, k % 3 % 2) for k in range(0, len(texts), 2)}
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, mask string, n int").repartition(4)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(table, marks, buckets=buckets).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == stated(docs, labels)
    assert len(found) == 3 * 600


def test_only_possible_repeats_are_compared(spark, texts):
    hashes = spark.createDataFrame([(t or "",) for t in texts], "text string").select(F.xxhash64("text").alias("hash"))
    maybe = may_hold(hashes, raised(hashes, 4096, least=2), 4096).groupBy("hash").agg(F.count("*").alias("n"), F.max("maybe").alias("m"))
    assert maybe.where("n > 1 and not m").isEmpty() and maybe.where("n = 1 and m").count() <= 2


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string"
    rows = [(7, "t", "s"), (7, "t", "s"), (7, "u", "s"), (3, "u", "s"), (None, "u", "s"), (None, "v", None), (None, "v", None)]
    masks = filter_audit.filter_masks(spark.createDataFrame(rows, schema)).collect()
    repeated = sorted((r.doc_id or 0, bool(r.mask & 16)) for r in masks)
    assert repeated == [(0, False), (0, False), (0, True), (3, False), (7, False), (7, False), (7, True)]
    empty = spark.createDataFrame([], schema)
    labels = spark.createDataFrame([(7, None, 1), (7, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(empty, labels).count() == 0
    counts = filter_audit.mask_counts(filter_audit.filter_masks(spark.createDataFrame(rows, schema)), labels).collect()
    assert sum(r.n for r in counts) == 7 and sum(r.good for r in counts) == sum(r.toxic for r in counts) == 3


def test_corpus_columns(spark, sf001):
    found = jobs.filter_orders(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    assert found.count() == 600 * documents.select(F.coalesce("source", F.lit(""))).distinct().count()
    ends = found.where("step = 5").groupBy("part").agg(F.min("kept").alias("least"), F.max("kept").alias("most"))
    assert ends.where("least != most").isEmpty()
