"""How two tokenizers cut the same texts, and which of their tokens belong together.

Both cut a text into runs of bytes.  Where a token of each ends at the same byte, a
group closes; most groups hold one token of each.  While they do, the ends of both
agree at a constant shift between the places, so :func:`align` compares ever longer
slices at that shift and jumps over what agrees.  It steps token by token only through
an irregular group, after which the shift is a new one.

The last tokens of a group are linked.  How often a pair of entries is linked in the
whole corpus tells how well a link is founded.  One entry of such a pair ends with the
other, so the pairs are fewer than the letters of both vocabularies, whatever the corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.scratch import stored

#: How the first vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space over which the fast encoder of the first vocabulary fails.
LONG_BLANK = re.compile(r"\s{20000}")


def align(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """The places in ``a`` and in ``b`` at which a group closes.

    Both hold the ends of tokens in ascending order and have the same last end.
    """
    at_a, at_b, i, shift, n = [], [], 0, 0, len(a)
    while i < n:
        k, width = i, 4
        while k < n and a[k:k + width] == b[k + shift:k + shift + width]:
            k += width
            width *= 2
        while width > 1 and k < n:  # the last slice differs somewhere: halve it
            width //= 2
            if a[k:k + width] == b[k + shift:k + shift + width]:
                k += width
        k = min(k, n)
        at_a += range(i, k)
        at_b += range(i + shift, k + shift)
        if k == n:
            break
        i, j = k, k + shift
        while (x := a[i]) != (y := b[j]):
            if x < y:
                i += 1
            else:
                j += 1
        at_a.append(i)
        at_b.append(j)
        i, shift = i + 1, j - i
    return at_a, at_b


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, as U+0100 and on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    return {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(hidden)}


class Vocabularies:
    """The two encoders, and for each entry its bytes and its number as text."""

    def __init__(self, first: str, second: str):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        with open(first, encoding="utf-8") as file:
            entries = json.load(file)
        letters, special = _byte_letters(), {x["id"] for x in entries["added_tokens"]}
        ranks = {bytes(letters[c] for c in name): k for name, k in entries["model"]["vocab"].items() if k not in special}
        self.fast = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_file(first)
        self.whole.encode_special_tokens = True
        self.bytes_a = [b""] * (max(entries["model"]["vocab"].values()) + 1)
        for name, k in ranks.items():
            self.bytes_a[k] = name
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=second)
        self.bytes_b = []
        for k in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(k)
            self.bytes_b.append(bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(k) else piece.replace("▁", " ").encode())
        self.lengths_a, self.lengths_b = (np.array([*map(len, x)]) for x in (self.bytes_a, self.bytes_b))
        # Each entry's number as it stands within a group, and after these as it stands at its side's end.
        self.names_a, self.names_b = (np.array([f"{k}{mark}" for mark in "," + end for k in range(len(x))], object)
                                      for x, end in ((self.bytes_a, "|"), (self.bytes_b, ";")))

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Entries of both for a space and the text; none if they don't spell exactly that."""
        if not text:
            return [], []
        spaced = " " + text
        if len(text) >= 20_000 and LONG_BLANK.search(spaced):
            a = self.whole.encode(spaced, add_special_tokens=False).ids
        else:
            a = self.fast.encode_ordinary(spaced)
        b, expected = self.pieces.encode(text, num_threads=1), spaced.encode()
        if b"".join(map(self.bytes_a.__getitem__, a)) != expected or b"".join(map(self.bytes_b.__getitem__, b)) != expected:
            return [], []
        return a, b

    def groups(self, a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> str:
        """The groups as ``a1,a2|b1;a3|b2``."""
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[at_a] = last_b[at_b] = 1
        # A token stands after the tokens of its own side and those of the other side's earlier groups.
        before_a = np.concatenate([[0], at_b + 1])[np.cumsum(last_a) - last_a]
        before_b = at_a[np.cumsum(last_b) - last_b] + 1
        shown = np.empty(len(a) + len(b), object)
        shown[np.arange(len(a)) + before_a] = self.names_a[a + last_a * len(self.bytes_a)]
        shown[np.arange(len(b)) + before_b] = self.names_b[b + last_b * len(self.bytes_b)]
        return "".join(shown.tolist())[:-1]


@lru_cache(maxsize=1)
def vocabularies(first: str, second: str) -> Vocabularies:
    return Vocabularies(first, second)


def _aligned(documents: DataFrame, first: str, second: str) -> DataFrame:
    """Each row's counts, digest and ``links``: how often each pair of entries is linked in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(first, second)
        for batch in batches:
            counts, digests, offsets, pairs, times = [], [], [0], [], []
            for text in batch.column("text"):
                a, b = (np.array(x, np.int64) for x in known.encode(text.as_py()))
                ends = known.lengths_a[a].cumsum(), known.lengths_b[b].cumsum()
                at_a, at_b = (np.array(x, np.int64) for x in align(*(x.tolist() for x in ends)))
                digests.append(hashlib.sha256(known.groups(a, b, at_a, at_b).encode()).hexdigest() if len(a) else "")
                pair, n = np.unique(a[at_a] << 32 | b[at_b], return_counts=True)
                pairs.append(pair)
                times.append(n)
                offsets.append(offsets[-1] + len(pair))
                counts.append((len(a), len(b), len(at_a)))
            pair, n = np.concatenate([np.empty(0, np.int64), *pairs]), np.concatenate([np.empty(0, np.int64), *times])
            links = pa.StructArray.from_arrays([pa.array((pair >> 32).astype(np.int32)), pa.array((pair & 0xFFFFFFFF).astype(np.int32)),
                                                pa.array(n.astype(np.int32))], ["a", "b", "times"])
            columns = np.array(counts, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns), pa.array(digests, pa.string()),
                                              pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), links)],
                                             ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(run, f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups_sha256 string, links array<struct<a: int, b: int, times: int>>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, count, best``: how often entries are linked, and whether none is oftener linked to ``b``."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("count"))
    most = counts.groupBy(F.col("b").alias("of")).agg(F.max("count").alias("most"))
    return counts.join(most, F.col("b") == F.col("of")).select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def align_tokenizers(documents: DataFrame, first: str | None = None, second: str | None = None,
                     id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of each text line up between two vocabularies.

    ``first`` is the file of a byte-level vocabulary and encodes a space and the text;
    ``second`` is a SentencePiece model, which adds the space itself.  By default both are
    taken from the folder TOKENIZER_DIR.  Returns for each row ``doc_id, n_a, n_b,
    n_groups, n_links, n_best, count_sum, groups_sha256``: tokens, groups, links, links
    whose pair is the commonest of its second entry, and the corpus-wide counts of the
    links' pairs added up.  A null or empty text, and one that a vocabulary can't spell
    exactly, has no tokens, zeros and an empty digest.  Repeated rows are counted each.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    rows = documents.select(F.col(id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    done = stored(_aligned(rows, first or f"{folder}/byte_bpe_50k.json", second or f"{folder}/piece_bpe_32k.model"), "aligned")
    counts = stored(link_counts(done), "link-counts")
    own = ["_row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    links = done.withColumn("_row", F.monotonically_increasing_id()).select(*own, F.inline_outer("links"))
    # Bounded by the vocabularies: one entry of a pair ends with the other.
    met = links.join(F.broadcast(counts), ["a", "b"], "left")
    return met.groupBy(*own).agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("times"))), F.lit(0)).cast("long").alias("n_best"),
        F.coalesce(F.sum(F.col("times") * F.col("count")), F.lit(0)).cast("long").alias("count_sum")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
