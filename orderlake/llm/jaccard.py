"""Near-duplicate documents by a metric-space join on the Jaccard distance.

A document is the set of its word shingles.  The distance between two sets, one minus
their Jaccard similarity, obeys the triangle inequality.  So a region of documents can
be divided around a few pivots: each document goes to its nearest pivot, and also to
any other that is farther by no more than twice the longest link.  Two linked
documents then meet in the region of either one's nearest pivot.  Regions are divided
again until they are small, and their pairs are compared in full.

Between documents that share nothing the distance is always 1, which says nothing
about others.  The first regions therefore are not drawn around pivots but hold the
documents that agree in two minimal shingle hashes, under one of many pairs of hash
functions; for links below a similarity of 0.5, in a single one.  The lower the
similarity asked for, the more functions there are, so that linked documents miss each
other in all of them less than once in 10^10 cases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import components
from orderlake.llm.scratch import stored
from orderlake.llm.sketches import may_hold, raised
from orderlake.llm.texts import Words, mix, slices

SHINGLE = 5
#: How often, at most, two linked documents share none of the first regions.
MISSED = 3e-11
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Documents below which a region's pairs are compared directly, and pivots of a larger one.
LEAF, PIVOTS = 48, 8
#: 64-bit words up to which a region is kept as bit sets.
DENSE = 1 << 24


def shingles(texts: list[str | None], size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words, A-Z lower-cased.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    for _, run in slices(texts):
        words = Words([x.translate(_LOWER) for x in run])
        windows = words.windows(size)
        for low, high in zip(words.first[:-1], words.first[1:]):
            if high - low >= size:
                yield np.unique(windows[low:high - size + 1])
            elif high > low:
                short = np.zeros(1, np.uint64)
                for word in words.hashes[low:high]:
                    short = mix(short + word + np.uint64(high - low))
                yield short
            else:
                yield np.empty(0, np.uint64)


def first_regions(percent: float) -> tuple[int, int]:
    """In how many first regions each document is, and how many minimal hashes form one."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    hashes = 2 if percent >= 50 else 1
    agree = (percent / 100) ** hashes
    return (math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1), hashes


def _least(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The minimum of the shingles under each hash function."""
    least, step = np.full(len(factors), 2**64 - 1, np.uint64), max(1, 196_608 // len(factors))
    for low in range(0, len(found), step):
        np.minimum(least, (found[low:low + step, None] * factors).min(0), out=least)
    return least


class Region:
    """Documents of one region as bit sets over the shingles that at least two of them share."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = counts > 1
        column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
        self.root, self.bits = np.arange(len(sets)), None
        width = int(shared.sum()) // 64 + 1
        if len(sets) * width <= DENSE:
            self.bits = np.zeros((len(sets), width), np.uint64)
            np.bitwise_or.at(self.bits, (owner, column // 64), np.uint64(1) << (column % 64).astype(np.uint64))
        else:
            self.column, self.owner, self.marked = column, owner, np.zeros(int(shared.sum()), bool)

    def compare(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sizes of the intersection and the union of ``one`` and each of ``others``."""
        if self.bits is not None:
            both = np.bitwise_count(self.bits[others] & self.bits[one]).sum(1, dtype=np.int64)
        else:  # owners are in order, so the shingles of ``one`` are a run
            own = self.column[slice(*np.searchsorted(self.owner, [one, one + 1]))]
            self.marked[own] = True
            both = np.bincount(self.owner[self.marked[self.column]], minlength=len(self.sizes))[others]
            self.marked[own] = False
        return both, self.sizes[others] + self.sizes[one] - both

    def link(self, one: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Join ``one`` with those of ``others`` within reach; the distances to all of them."""
        both, union = self.compare(one, others)
        near = others[100 * both >= percent * union]
        roots = np.unique(np.append(self.root[near], self.root[one]))
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]
        return 1 - both / union

    def join(self, percent: int) -> np.ndarray:
        """Link all pairs within reach; for each document the first one of its component.

        A region whose documents are already connected needs no further comparison.  One
        that its pivots don't divide is compared directly.
        """
        window, waiting = 2 * (1 - percent / 100) + 1e-9, [np.arange(len(self.sizes))]
        while waiting:
            members = waiting.pop()
            if (self.root[members] == self.root[members[0]]).all():
                continue
            if len(members) > LEAF:
                pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
                distances = np.array([self.link(p, members, percent) for p in pivots])
                regions = [members[d <= distances.min(0) + window] for d in distances]
                if max(map(len, regions)) < 0.8 * len(members):
                    waiting += [r for r in regions if len(r) > 1]
                    continue
            for k, one in enumerate(members[:-1]):
                others = members[k + 1:]
                others = others[self.root[others] != self.root[one]]
                if len(others):
                    self.link(one, others, percent)
        return self.root


def near_duplicates(documents: DataFrame, percent: int = 80, id: str = "doc_id", text: str = "text",
                    largest: int = 5_000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row.

    Two documents link when ``percent`` in 100 of all their shingles are in both;
    ``component_id`` is the smallest id that links lead to.  Documents with the same
    shingles count as one throughout.  A document without words has no shingle and no
    link.  ``largest`` bounds the documents that one task compares: larger regions are
    compared in parts, each part with each other.  A row with a null id has no link.
    Repeated rows are linked with each other.  Other columns are not read.
    """
    # Rows that share an id but not their text are different nodes.
    rows = (documents.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .withColumn("node", F.xxhash64("doc_id", "text")))
    count, hashes = first_regions(percent)
    factors = np.random.default_rng(5).integers(1, 2**63, count * hashes).astype(np.uint64) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in batches:
            counts, digests, cells = [], [], []
            for found in shingles(batch.column("text").to_pylist()):
                counts.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                cells.append(_least(found, factors))
            cells = np.array(cells, np.uint64).reshape(-1, count, hashes)
            cells = mix(mix(cells[:, :, 0]) + cells[:, :, 1:].sum(2, dtype=np.uint64) + np.arange(count, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("node"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * count),
                                         pa.array(cells.ravel().view(np.int64)))],
                ["doc_id", "node", "n_shingles", "digest", "cells"])

    sketches = stored(rows.mapInArrow(sketch, "doc_id long, node long, n_shingles long, digest binary, cells array<long>"), "sketches")
    linked = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = linked.groupBy("digest").agg(F.min(F.struct("doc_id", "node")).alias("first"))
    first = linked.join(classes.select("first.node"), "node", "left_semi")
    members = first.select("node", F.explode("cells").alias("region"))
    # Many cells hold the same documents; one of them is enough.
    regions = (members.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who"))
               .where("n > 1").groupBy("n", "who").agg(F.min("region").alias("region")))
    members = stored(members.join(regions.select("region", "n"), "region").distinct(), "regions")
    links = stored(_region_links(members, rows, percent, largest), "region-links")
    joined = components(links)
    named = (classes.join(joined, F.col("first") == F.col("node"), "left")
             .select("digest", F.coalesce("component.doc_id", "first.doc_id").alias("component_id")))
    return (sketches.drop("cells").join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def _shared_texts(rows: DataFrame, members: DataFrame, buckets: int = 4096) -> DataFrame:
    """The rows whose node is in a region.

    A sketch of these nodes drops nearly all other texts before any is moved.  The join
    then compares the nodes themselves, by sorting at every size.
    """
    nodes = members.select("node").distinct()
    sketch = stored(raised(nodes.select(F.col("node").alias("hash")), buckets), "sketch")
    near = may_hold(rows.withColumn("hash", F.col("node")), sketch, buckets).where("maybe").drop("hash", "maybe")
    return near.join(nodes.hint("merge"), "node")


def _region_links(members: DataFrame, rows: DataFrame, percent: int, largest: int) -> DataFrame:
    """Links ``a, b`` that connect what is connected within each region.

    Each end is an id with its node, so that the smallest end has the smallest id.
    """
    parts = F.ceil(F.col("n") / largest)
    own = F.pmod(F.xxhash64("node"), parts)
    # A region of one part is joined once; of several, once for each pair of parts.
    other = F.explode(F.when(parts == 1, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), parts - 1)))
    tasks = (members.select("region", "node", own.alias("own"), other.alias("other"))
             .select("node", F.struct("region", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("task")))
    texts = _shared_texts(rows, members).dropDuplicates(["node"])
    full = tasks.join(texts.hint("merge"), "node").select("task", "node", "doc_id", "text")

    def join(table: pa.Table) -> pa.Table:
        nodes, ids = table["node"].to_numpy(), table["doc_id"].to_numpy()
        order = np.argsort(nodes, kind="stable")
        sets = list(shingles(table["text"].to_pylist()))
        root = Region([sets[k] for k in order]).join(percent)
        moved = root != np.arange(len(root))
        ends = {"a": order[moved], "b": order[root[moved]]}
        return pa.table({k: pa.StructArray.from_arrays([pa.array(ids[at]), pa.array(nodes[at])], ["doc_id", "node"]) for k, at in ends.items()})

    end = "struct<doc_id: long, node: long>"
    return full.groupBy("task").applyInArrow(join, f"a {end}, b {end}")
