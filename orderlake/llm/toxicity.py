"""Toxicity: a linear classifier over character n-grams, scaled by naive Bayes ratios.

A feature is whether an n-gram of lower-cased characters occurs in the text.  Its
value is the logarithm of the ratio between its frequencies in toxic and in clean
texts, and a logistic regression weighs the values.  The product of both is one
number for each n-gram, so scoring a text is looking up its n-grams and adding.
N-grams that tell little are left out, which keeps rare words of a long text from
drowning one insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.samples import bounded_sample

SIZES = (3, 4, 5, 6)
BITS = 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Characters that are looked up at a time.
_SLICE = 1 << 18


def ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, a bucket and a mask of valid starts for the joined texts.

    Texts are parted by blanks; :func:`ngrams` expects a blank to stand before the
    first word and after the last, so word starts and ends are features as well.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    rolled = codes * _STEP
    for k in range(1, max(SIZES)):
        rolled = (rolled[:-1] + codes[k:]) * _STEP
        if k + 1 in SIZES:
            yield k + 1, (rolled ^ (rolled >> np.uint64(29))) * _STEP >> np.uint64(64 - BITS)


def _prepared(text: str | None) -> str:
    return f" {(text or '').lower()} "


def _pieces(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in runs of about ``_SLICE`` characters; a longer text comes in overlapping parts."""
    places, run, total = [], [], 0
    for place, text in enumerate(texts):
        for low in range(0, max(1, len(text) - max(SIZES) + 1), _SLICE):
            part = text[low:low + _SLICE + max(SIZES) - 1]
            if run and total + len(part) > _SLICE:
                yield places, run
                places, run, total = [], [], 0
            places.append(place)
            run.append(part)
            total += len(part)
    if run:
        yield places, run


def present(texts: list[str], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The (text, bucket) pairs that occur, each once, of the buckets marked in ``chosen``."""
    found = [np.empty(0, np.int64)]
    for places, run in _pieces(texts):
        ends = np.cumsum([len(x) for x in run])
        for size, buckets in ngrams(run):
            at = np.flatnonzero(chosen[buckets])
            text = np.searchsorted(ends, at, side="right")
            inside = at + size <= ends[text]
            found.append(np.asarray(places)[text[inside]] << BITS | buckets[at[inside]].astype(np.int64))
    pairs = np.unique(np.concatenate(found))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


@dataclass
class ToxicityModel:
    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        chosen, weights = np.zeros(1 << BITS, bool), np.zeros(1 << BITS)
        chosen[self.buckets], weights[self.buckets] = True, self.weights
        text, bucket = present([_prepared(t) for t in texts], chosen)
        total = self.bias + np.bincount(text, weights[bucket], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(texts: list[str | None], toxic: np.ndarray, features: int = 1_000, least: int = 5,
        penalty: float = 1e-3, rounds: int = 150) -> ToxicityModel:
    """Fit on labelled texts in memory.  With one class only, every score is its frequency."""
    toxic = np.asarray(toxic, bool)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    prior = float(np.log(share / (1 - share)))
    everything, counts = np.ones(1 << BITS, bool), np.zeros((2, 1 << BITS))
    prepared = [_prepared(t) for t in texts]
    for low in range(0, len(prepared), 64):
        text, bucket = present(prepared[low:low + 64], everything)
        kind = toxic[low:low + 64][text].astype(int)
        for k in (0, 1):
            counts[k] += np.bincount(bucket[kind == k], minlength=1 << BITS)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), prior)
    n = np.array([(~toxic).sum(), toxic.sum()])
    rates = (counts + 0.5) / (n[:, None] + 1)
    ratio = np.log(rates[1] / rates[0])
    # How surely the two frequencies differ, in standard errors: a rare n-gram's ratio is mostly chance.
    pooled = (counts.sum(0) + 1) / (n.sum() + 2)
    sure = np.abs(rates[1] - rates[0]) / np.sqrt(pooled * (1 - pooled) * (1 / n).sum())
    sure[counts.sum(0) < least] = 0
    buckets = np.sort(np.argsort(-sure, kind="stable")[:features])
    buckets = buckets[sure[buckets] > 4]
    chosen, column = np.zeros(1 << BITS, bool), np.zeros(1 << BITS, np.int64)
    chosen[buckets], column[buckets] = True, np.arange(len(buckets))
    text, bucket = present(prepared, chosen)
    column, value = column[bucket], ratio[bucket]
    weights, bias = np.zeros(len(buckets)), prior
    speed, speed_bias = np.full(len(buckets), 1e-8), 1e-8
    for _ in range(rounds):  # Adagrad on the whole sample
        total = bias + np.bincount(text, value * weights[column], len(toxic))
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic
        slope = np.bincount(column, value * error[text], len(buckets)) / len(toxic) + penalty * weights
        speed += slope**2
        speed_bias += error.mean() ** 2
        weights -= 0.1 * slope / np.sqrt(speed)
        bias -= 0.1 * error.mean() / np.sqrt(speed_bias)
    return ToxicityModel(buckets, weights * ratio[buckets], float(bias))


def train(documents: DataFrame, labels: DataFrame, rows_per_class: int = 1_500, id: str = "doc_id",
          text: str = "text", label: str = "toxic", longest: int = 50_000) -> ToxicityModel:
    """Fit on the texts of at most about ``rows_per_class`` rows of each label.

    Texts over ``longest`` characters are no examples, which bounds the sample's size.
    Null labels are left out, and labels without a document too.
    """
    sample = bounded_sample(labels.select(F.col(id).alias("doc_id"), F.col(label).alias("label")), "label", rows_per_class, "doc_id")
    texts = documents.select(F.col(id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(sample), "doc_id").where(F.char_length("text") <= longest)  # a bounded sample
    examples = sorted((r["doc_id"], r["text"], r["label"]) for r in rows.collect())  # the same order in each run
    return fit([t for _, t, _ in examples], np.array([x for _, _, x in examples], bool))


def score_toxicity(documents: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is toxic.

    Each input row gives one row.  Null and empty texts get the score of a text without
    any telling n-gram.  Other columns are not read.
    """
    rows = documents.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    schema = rows.select("doc_id", F.lit(0.0).alias("score")).schema
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return rows.mapInArrow(score, schema)
