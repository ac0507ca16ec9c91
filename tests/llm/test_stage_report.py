"""The pipeline's report against plain counts.  The short texts are made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import sentencepiece

import corpus_pipeline
from orderlake.llm import stage_report
from tests.test_plans import _plan

ODD = [(None, None, None), (-1, "", "a"), (-1, " \t\n", "a"), (-2, "two  words", None), (-2, "two  words", None), (-3, "Ünïcode ☃ " * 30_000, "b")]


def _counted(rows):
    encoder = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = {}
    for source, lang, text in rows:
        text = text or ""
        words = sum(1 for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w)
        want.setdefault((source, lang), Counter()).update(rows=1, words=words, tokens=len(encoder.encode(text)))
    return {k: (c["rows"], c["words"], c["tokens"]) for k, c in want.items()}


def test_report_counts_odd_rows(spark):
    docs = spark.createDataFrame([(*row, "en", "x") for row in ODD], "doc_id long, text string, source string, lang string, n_words string")
    found = stage_report.by_stage([("all", stage_report.measured(docs)), ("none", stage_report.measured(docs.limit(0)))]).collect()
    assert {r.stage for r in found} == {"all"}
    assert {(r.source, r.lang): tuple(r)[4:] for r in found} == _counted([(s, "en", t) for _, t, s in ODD])


def test_words_and_tokens_are_counted_in_one_pass(spark):
    """Only the six ASCII white-space characters part words."""
    texts = ["a\u00a0b\u2003c\x85d\x1ce", "a\tb\nc\x0bd\x0ce\rf g", "  ", None]
    found = stage_report.measured(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [r[stage_report.WORDS] for r in found.collect()] == [1, 7, 0, 0]
    assert "split(" not in _plan(found) and _plan(found).count("+- ArrowEvalPython") == 1


def test_pipeline_report(spark, sf001):
    """The input is counted whole; each filter keeps no more than it got, and some of every source."""
    found = corpus_pipeline.report(spark, sf001).collect()
    assert [name for _, name in sorted({(r.step, r.stage) for r in found})] == ["input", *(name for name, _ in corpus_pipeline.STAGES[:-1])]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("source", "lang", "text").collect()
    assert {(r.source, r.lang): tuple(r)[4:] for r in found if r.step == 0} == _counted(docs)
    kept = {(r.step, r.source, r.lang): r.n_rows for r in found}
    filters = {k: n for k, n in kept.items() if 0 < k[0] < 4}
    assert all(n <= kept[step - 1, source, lang] for (step, source, lang), n in filters.items())
    exact = corpus_pipeline.drop_exact_duplicates(spark, corpus_pipeline.identify_languages(spark, spark.read.parquet(f"{sf001}/documents.parquet"), sf001), sf001)
    assert exact.count() == sum(n for (step, _, _), n in kept.items() if step == 2)
    assert {source for step, source, _ in kept if step == 4} == {source for step, source, _ in kept if step == 0}
