"""Mixing sources to target weights by pivotal dependent rounding.

Each source has a target number of words.  A document of it is taken
``target / source size`` times: the whole part surely, the fraction by rounding.
Rounding pairs documents and moves probability from one to the other until one of
them is settled, so the copies taken from a source stay within one of their exact
number, and each document keeps its probability.  Pairs are neighbours by size, so
the words taken stay near the target too.

Sources are cut into blocks that are rounded in parallel.  A block settles all its
documents but one; these remainders meet in the next round, many blocks together,
until each source has one left, which is drawn.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.scratch import stored

SPACE = r"[\x20\x09-\x0D]+"


def word_count(text):
    """Words of a text column; 0 for null."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACE)
    return F.size(F.filter(parts, lambda w: w != "")).cast("bigint")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources, by code point and null last, the weights in turn.

    ``sources`` has one row for each source, so the window sorts names and not rows.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))).cast("double"))


def targets(sources: DataFrame, limit: float = 3.0) -> DataFrame:
    """Add ``target``: shares of all words by weight, none above ``limit`` times its source.

    What a capped source can't take is shared among the others by weight, again and
    again until none is above.  Each round only sums; no source list leaves the cluster.
    """
    total, capped = sources.agg(F.sum("source_size")).first()[0] or 0, -1
    rate, cap = 0.0, F.col("source_size") * limit
    full = F.lit(False)
    while True:
        row = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)).alias("used"), F.sum(F.when(full, 1).otherwise(0)).alias("n"),
                          F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if not row["open"] or row["n"] == capped:
            break
        capped, rate = row["n"], (total - row["used"]) / row["open"]
        full = F.col("weight") * rate >= cap
    return sources.withColumn("target", F.least(F.col("weight") * rate, cap))


def pivot(share: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int]:
    """Round probabilities to 0 or 1, two at a time; the place of the one left over, or -1.

    Of a pair with sum below 1 one loses all, else one gains all; the draw decides
    which, so that neither's expected value changes.
    """
    share, open_ = share.copy(), -1
    for k in np.flatnonzero((share > 0) & (share < 1)):
        if open_ < 0:
            open_ = k
            continue
        a, b = share[open_], share[k]
        if a + b < 1:
            winner, loser = (open_, k) if draws[k] * (a + b) < a else (k, open_)
            share[winner], share[loser] = a + b, 0.0
            open_ = winner
        else:
            winner, loser = (open_, k) if draws[k] * (2 - a - b) < 1 - b else (k, open_)
            share[winner], share[loser] = 1.0, a + b - 1
            open_ = loser
        if share[open_] < 1e-9 or share[open_] > 1 - 1e-9:
            share[open_], open_ = round(share[open_]), -1
    return share, open_


def _rounded(rows: pd.DataFrame) -> pd.DataFrame:
    # From the largest document down, so that the one left over is small.
    rows = rows.sort_values(["size", "key"], ascending=False, kind="stable", ignore_index=True)
    share, left = pivot(rows["share"].to_numpy(), rows["draw"].to_numpy())
    return rows.assign(share=share, settled=np.arange(len(rows)) != left)


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), limit: float = 3.0,
                seed: int = 0, id: str = "doc_id", text: str = "text", source: str = "source",
                block: int = 10_000, fan_in: int = 1_000) -> DataFrame:
    """How often each document is taken so that sources reach their targets.

    Returns ``doc_id, size, source_size, target, copies, taken`` with one row for each
    input row; ``taken`` is ``size * copies``.  The result depends on the rows and the
    seed, not on their order or partitions.  A null text has size 0, a null source is a
    source of its own, and a source without words has target 0 and takes no copies.
    Rows that repeat an id are drawn one by one, apart from rows equal in id, size and
    source, which may swap their draws.
    """
    sized = stored(documents.select(F.col(id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                                    word_count(F.col(text)).alias("size")), "sizes")
    counted = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    plan = stored(targets(cycled_weights(counted, weights), limit), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # One row for each source: the sources of a mix are a configured list.
    rows = (sized.withColumn("key", F.xxhash64("doc_id", "size", "source", F.lit(seed)))
            .join(plan.select(F.col("source").alias("s"), "source_size", "target", "n", rate.alias("rate")),
                  F.col("source").eqNullSafe(F.col("s"))).drop("s")
            .withColumn("whole", F.floor(F.least("rate", F.lit(limit))))
            .withColumn("share", F.least("rate", F.lit(limit)) - F.col("whole"))
            .withColumn("block", F.pmod(F.xxhash64("key", F.lit(2)), F.ceil(F.col("n") / block))))
    keep = rows.select("doc_id", "source", "size", "source_size", "target", "whole", "share", "key", "block")

    def drawn(rows: DataFrame, level: int) -> DataFrame:
        """A draw has decided a pair once it was used, so whoever is left over gets a new one."""
        return rows.withColumn("draw", F.pmod(F.xxhash64("key", F.lit("draw"), F.lit(level)), F.lit(1 << 52)) / float(1 << 52))

    schema = drawn(keep, 0).withColumn("settled", F.lit(True)).schema
    largest = plan.agg(F.max("n")).first()[0] or 0
    blocks, done = math.ceil(largest / block), []
    while True:
        level = stored(drawn(keep, len(done)).groupBy("source", "block").applyInPandas(_rounded, schema), "rounded")
        done.append(level.where("settled"))
        keep = level.where("not settled").drop("settled", "draw").withColumn("block", F.floor(F.col("block") / fan_in))
        if blocks <= 1:
            break
        blocks = math.ceil(blocks / fan_in)
    last = drawn(keep, len(done)).withColumn("share", F.when(F.col("draw") < F.col("share"), 1.0).otherwise(0.0))
    settled = last.withColumn("settled", F.lit(True))
    for part in done:
        settled = settled.unionByName(part)
    return (settled.withColumn("copies", (F.col("whole") + F.round("share")).cast("int"))
            .select("doc_id", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))
