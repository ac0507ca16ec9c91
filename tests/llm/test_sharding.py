"""The uniform shuffle: exact sizes, and counts that follow the law of a uniform permutation."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import jobs, sharding


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "é", "a"] + ["same"] * 60 + [f"text {k}" for k in range(137)]
    rows = [(k if k % 9 else None, t, "x", 5) for k, t in enumerate(texts)] + [(8, "twice", "x", 5)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, n int").repartition(7).cache()


@pytest.mark.parametrize("shards", [1, 24, 500])
def test_each_row_has_its_own_slot(docs, shards):
    placed = sharding.shuffle_into_shards(docs.drop("shard"), shards, carry=("text",)).collect()
    assert Counter((r.doc_id, r.text) for r in placed) == Counter((r.doc_id, r.text) for r in docs.collect())
    assert all(r.size == len((r.text or "").encode()) + 8 and r.text_crc32 == zlib.crc32((r.text or "").encode()) for r in placed)
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(shards)}
    assert all(own == list(range(len(own))) for own in slots.values())
    n, sizes = len(placed), [len(x) for x in slots.values()]
    assert sum(sizes) == n and sizes == [n // shards + (s < n % shards) for s in range(shards)]


def test_same_seed_same_shards_other_seed_others(docs):
    one, again, other = ({tuple(r) for r in sharding.shuffle_into_shards(docs, 4, seed).collect()} for seed in (1, 1, 2))
    assert one == again != other


def test_empty_table(docs):
    assert sharding.shuffle_into_shards(docs.limit(0)).count() == 0


def test_matrix_has_exact_sums(spark):
    """More partitions than one node holds, some without rows or with very many."""
    rows = [(k * 3, n) for k, n in enumerate([1, 0, 5_000_000, 12, 7] * 20)]
    counts = spark.createDataFrame(rows, "node long, n long")
    matrix = {r.node: np.array(r.quota) for r in sharding.communication_matrix(counts, 5).collect()}
    assert {k: q.sum() for k, q in matrix.items()} == dict(rows) and min(q.min() for q in matrix.values()) >= 0
    assert sum(matrix.values()).tolist() == [20_000_080] * 5
    # Each partition sends every shard its share, but for a few standard deviations.
    assert all(abs(q - n / 5).max() <= 6 * (n * 0.16) ** 0.5 + 3 for (k, n) in rows for q in [matrix[k]])


def test_draws_follow_the_hypergeometric_law(spark):
    from math import comb

    pool, good, draws = 30, 11, 8
    chances = spark.range(20_000).select(((F.col("id") + 0.5) / 20_000).alias("u"))
    values = [F.lit(x).cast("long") for x in (pool, good, draws)]
    found = Counter(r[0] for r in chances.select(sharding.hypergeometric(*values, F.col("u"))).collect())
    for k in range(draws + 1):
        assert found[k] / 20_000 == pytest.approx(comb(good, k) * comb(pool - good, draws - k) / comb(pool, draws), abs=2e-4)


def test_no_python_in_the_plan(docs):
    plan = sharding.shuffle_into_shards(docs)._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))


def test_written_shards_keep_their_order(spark, docs, tmp_path):
    sharding.write_shards(sharding.shuffle_into_shards(docs, 3, carry=("n",)), f"{tmp_path}/out", files=5)
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [r.slot for f in files for r in spark.read.parquet(str(f)).collect()]
        assert slots == list(range(len(slots))) and slots


def test_corpus_columns(spark, sf001):
    found = jobs.document_shards(spark, sf001)
    assert found.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    sizes = [r["count"] for r in found.groupBy("shard").count().collect()]
    assert len(sizes) == 24 and max(sizes) - min(sizes) <= 1
