"""What filters cost together: every order in which they can run, from one table of counts.

A document fails some of five filters, which makes a mask of five bits.  How many
documents each source has for each mask says all about any order of the filters, so
the texts are measured once and the 120 orders are worked out from a few counts.

One filter asks whether a text occurs in an earlier document.  A counting Bloom filter
clears most texts of that: each text raises two of many counters, and one whose
counters are not both raised by others too is certainly unique.  Only the rest are
brought together by their full text, and each gives the smallest id that has it.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.rules import SPACE
from orderlake.llm.scratch import stored
from orderlake.llm.sketches import may_hold, raised

#: When a document fails each filter.  The last one is settled across all documents.
FILTERS: dict[str, str] = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "has_symbol",
    "E": "repeated",
}


def measure(text: Column) -> list[Column]:
    """What the first four filters look at; for a text that isn't null."""
    bare = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE))
    return [F.size(words).alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct"),
            F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"), F.char_length(text).alias("n_chars"),
            text.rlike("[#$%&*|]").alias("has_symbol")]


def filter_masks(documents: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                 buckets: int = 4096) -> DataFrame:
    """``doc_id, part, mask``: the filters of :data:`FILTERS` that each row fails, a bit for each.

    A null text counts as empty and a null source as an empty one.  Rows that repeat an
    id and its text are not earlier copies of each other.  A null id comes after any
    other.  ``buckets`` of 4 kB make up the sketch that tells unique texts; beyond
    about 20,000 documents for each bucket most texts are compared in full, so raise it.
    """
    texts = documents.select(F.col(id).alias("doc_id"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("part"),
                             F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    mask = F.lit(0)
    for bit, condition in enumerate([*FILTERS.values()][:-1]):
        mask = mask.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)))
    rows = stored(texts.select("doc_id", "part", "hash", *measure(F.col("text"))).select("doc_id", "part", "hash", mask.alias("mask")), "measured")
    sketch = stored(raised(rows, buckets, least=2), "sketch")
    first = (may_hold(texts.select("doc_id", "hash", "text"), sketch, buckets).where("maybe")
             .groupBy("text", "hash").agg(F.min("doc_id").alias("id")).select("id", F.col("hash").alias("of")))
    judged = may_hold(rows, sketch, buckets).join(first, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("of")), "left")
    repeated = F.col("maybe") & F.col("of").isNull()
    return judged.select("doc_id", "part", F.col("mask").bitwiseOR(F.when(repeated, F.lit(1 << (len(FILTERS) - 1))).otherwise(F.lit(0))).alias("mask"))


def mask_counts(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: documents, and those labelled good and toxic.

    Counts of different parts or runs can be added up.  A document that is labelled twice
    counts as good or toxic if one of its labels says so.
    """
    known = labels.groupBy(F.col("doc_id").alias("of")).agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    return (masks.join(known, F.col("doc_id") == F.col("of"), "left").groupBy("part", "mask")
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each filter removes in each order of the filters, for each part.

    Returns ``part, filter_order, step`` and, in documents, ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail it but were removed before), ``unique_fails``
    (fail no other filter), ``good_lost`` and ``toxic_lost`` of those removed, and
    ``shapley``, what the filter removes summed over all orders.
    """
    names, steps = [*FILTERS], []
    for order in permutations(names):
        for step, name in enumerate(order):
            steps.append((len(steps), "".join(order), step + 1, 1 << names.index(name), sum(1 << names.index(x) for x in order[:step])))
    table = counts.sparkSession.createDataFrame(steps, "at int, filter_order string, step int, bit int, before int")
    met = counts.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1)))).join(F.broadcast(table), "at")

    def total(condition: str, what: str = "n") -> Column:
        return F.sum(F.when(F.expr(condition), F.expr(what)).otherwise(F.lit(0))).cast("long")

    fails, here = "mask & bit != 0", "mask & bit != 0 AND mask & before = 0"
    # Among the filters that a document fails, each comes first in an equal share of the orders.
    share = f"n * {len(steps) // len(names)} div bit_count(mask)"
    return met.groupBy("part", "filter_order", "step").agg(
        total("mask & (bit | before) = 0").alias("kept"), total(here).alias("removed"),
        total(f"{fails} AND mask & before != 0").alias("redundant"), total("mask = bit").alias("unique_fails"),
        total(here, "good").alias("good_lost"), total(here, "toxic").alias("toxic_lost"), total(fails, share).alias("shapley"))


def audit(documents: DataFrame, labels: DataFrame, **columns) -> DataFrame:
    """:func:`audit_orders` for ``documents``, whose ``labels`` hold ``doc_id, quality, toxic``."""
    return audit_orders(stored(mask_counts(filter_masks(documents, **columns), labels), "masks"))
