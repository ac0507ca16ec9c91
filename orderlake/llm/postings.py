"""Finding hashes that occur more than once, with arrays instead of rows.

A posting says that a hash occurs in a document at a word.  Tasks send postings in
arrays, one for each bucket of hashes, so that Spark moves a few large rows and numpy
does the sorting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm.texts import mix

POSTINGS = "bucket long, hashes array<long>, docs array<long>, starts array<int>"
MARKS = "bucket long, docs array<long>, starts array<int>"


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def packed(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with the values of each column that fall into it."""
    order = np.argsort(bucket, kind="stable")
    keys, first = np.unique(bucket[order], return_index=True)
    offsets = pa.array(np.append(first, len(bucket)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), *lists], ["bucket", *columns])


def postings(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The postings of one batch of documents, with those of a repeated hash combined.

    A hash that occurs twice in the batch is known to be repeated.  Only one posting,
    with start -1, then tells other batches of it; its places are sent with hash 0 to
    buckets of their documents, so a hash that is everywhere fills no bucket.
    """
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.append(True, ordered[1:] != ordered[:-1]) if len(order) else np.empty(0, bool)
    counts = np.diff(np.append(np.flatnonzero(new), len(order)))
    twice = np.zeros(len(order), bool)
    twice[order] = np.repeat(counts > 1, counts)
    speaker = order[np.flatnonzero(new)[counts > 1]]
    bucket = np.where(twice, bucket_of(docs, buckets), bucket_of(hashes, buckets))
    return packed(
        np.concatenate([bucket, bucket_of(hashes[speaker], buckets)]),
        hashes=np.concatenate([np.where(twice, np.uint64(0), hashes), hashes[speaker]]).view(np.int64),
        docs=np.concatenate([docs, docs[speaker]]),
        starts=np.concatenate([starts, np.full(len(speaker), -1)]).astype(np.int32))


def flat(table: pa.Table, column: str) -> np.ndarray:
    return pa.concat_arrays([c.flatten() for c in table[column].chunks]).to_numpy(zero_copy_only=False) \
        if table.num_rows else np.empty(0, np.int64)


def repeated(rows: DataFrame, doc_buckets: int) -> DataFrame:
    """The places whose hash occurs anywhere else, in arrays for each bucket of documents."""

    def find(table: pa.Table) -> pa.Table:
        hashes, docs, starts = flat(table, "hashes"), flat(table, "docs"), flat(table, "starts")
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        same = ordered[1:] == ordered[:-1]
        twice = np.zeros(len(order), bool)
        twice[order[1:]] = same
        twice[order[:-1]] |= same
        keep = (twice | (hashes == 0)) & (starts >= 0)
        return pa.Table.from_batches([packed(
            docs[keep] % doc_buckets, docs=docs[keep], starts=starts[keep].astype(np.int32))])

    return rows.groupBy("bucket").applyInArrow(find, MARKS)


class Marks:
    """Places by document."""

    def __init__(self, table: pa.Table):
        docs, starts = flat(table, "docs"), flat(table, "starts")
        order = np.argsort(docs, kind="stable")
        self.docs, self.starts = docs[order], starts[order]

    def of(self, keys: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The marked words of documents ``keys``, whose first words are ``first``."""
        low, high = np.searchsorted(self.docs, keys), np.searchsorted(self.docs, keys, side="right")
        counts = high - low
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return self.starts[at] + np.repeat(first, counts)
