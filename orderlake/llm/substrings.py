"""Removing passages that occur more than once, found by difference-cover anchors.

A difference cover of a period holds residues such that any two places can both be
moved on by the same number of words, less than the period, onto covered places.  Two
equal windows therefore share an anchor: a shorter window at the same covered place in
both.  So only anchors are hashed and compared for the whole corpus, a quarter of all
places.  Where one is repeated, the windows around it are extended to their full
length and compared in turn, and the words of those that occur again are removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.postings import POSTINGS, Marks, postings, repeated
from orderlake.llm.scratch import text_bytes
from orderlake.llm.texts import Words, slices

#: Residues modulo the period whose differences are all residues.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
#: Bytes of text for each group of documents or hashes.
GROUP_BYTES = 12_000_000


def remove_repeated_passages(documents: DataFrame, window: int = 35, id: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """Remove each word in a window of ``window`` words that starts anywhere else too.

    Another start in the same text counts, and windows are judged on the input, so all
    copies of a passage go.  Returns ``doc_id, n_words, n_removed, text`` for each input
    row, the kept words joined by one space.  A null text has no words.  Rows that are
    repeated as a whole are copies like any other.  Windows are compared by 64-bit
    hashes of an anchor and of the whole window.  Other columns are not read.
    """
    if window <= PERIOD:
        raise ValueError(f"a window has more than {PERIOD} words")
    groups = max(1, math.ceil(text_bytes(documents, text) / GROUP_BYTES))
    value = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.xxhash64(F.col(id), value).alias("key"), F.col(id).alias("doc_id"), value.alias("text"))
    anchor = window - PERIOD + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        covered = np.isin(np.arange(PERIOD), COVER)
        for batch in batches:
            found = []
            keys = batch.column("key").to_numpy()
            for low, run in slices(batch.column("text").to_pylist()):
                words = Words(run)
                hashes, owner, place = _placed(words, anchor)
                at = np.flatnonzero(words.within(anchor) & covered[place % PERIOD])
                found.append((hashes[at], keys[low + owner[at]], place[at]))
            if found:
                yield postings(*map(np.concatenate, zip(*found)), groups)

    def windows(documents: pa.Table, marks: pa.Table) -> pa.Table:
        found, shared = [], Marks(marks)
        keys = documents["key"].to_numpy()
        for low, run in slices(documents["text"].to_pylist()):
            words = Words(run)
            hashes, owner, place = _placed(words, window)
            at = shared.of(keys[low:low + len(run)], words.first[:-1])
            near = _covered(at - PERIOD + 1, PERIOD, len(hashes))
            at = np.flatnonzero(near & words.within(window))
            found.append((hashes[at], keys[low + owner[at]], place[at]))
        found = found or [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
        return pa.Table.from_batches([postings(*map(np.concatenate, zip(*found)), groups)])

    def cut(documents: pa.Table, marks: pa.Table) -> pa.Table:
        total, removed, kept, repeats = [], [], [], Marks(marks)
        keys = documents["key"].to_numpy()
        for low, run in slices(documents["text"].to_pylist()):
            words = [x.split() for x in run]
            first = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
            gone = _covered(repeats.of(keys[low:low + len(run)], first[:-1]), window, first[-1])
            for k, own in enumerate(words):
                mask = gone[first[k]:first[k + 1]]
                total.append(len(own))
                removed.append(int(mask.sum()))
                kept.append(b" ".join(compress(own, ~mask) if removed[-1] else own))
        return pa.table([documents["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                         pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    # Both later steps need the texts by the same group, so Spark moves them once.
    grouped = rows.withColumn("bucket", F.pmod("key", F.lit(groups))).groupBy("bucket")
    shared = repeated(rows.mapInArrow(anchors, POSTINGS), groups).groupBy("bucket")
    repeats = repeated(grouped.cogroup(shared).applyInArrow(windows, POSTINGS), groups).groupBy("bucket")
    schema = documents.select(F.col(id).alias("doc_id"), F.lit(0).cast("long").alias("n_words"),
                              F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("text")).schema
    return grouped.cogroup(repeats).applyInArrow(cut, schema)


def _placed(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each window of ``size`` words, its text and its place there."""
    hashes = words.windows(size)
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(len(counts)), counts)[:len(hashes)]
    return hashes, owner, np.arange(len(hashes)) - words.first[owner]


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``length`` from one of the starts."""
    change = np.bincount(np.clip(starts, 0, n), minlength=n + 1) - np.bincount(np.clip(starts + length, 0, n), minlength=n + 1)
    return np.cumsum(change[:n]) > 0
