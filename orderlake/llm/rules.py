"""Quality rules as a ledger: measure once, judge as often as needed.

:func:`ledger` evaluates every rule once per document and stores the measurements
and one bit per failed rule.  A policy is a mask of the rules that count, so a new
version of it, or the question what a rule costs, reads the ledger and not the
texts: :func:`apply_policy` is a bitwise AND, and :func:`ablation` adds up documents
by their masks.  All expressions are Spark's own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"

#: Each rule's name and the condition, over the measurements, under which a document
#: fails it.  A rule's place is its bit; append new rules, never reorder them.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
}
#: The rules each version of the policy applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "duplicate_lines", "short_words", "long_words"),
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words that lie in a window found twice or more in the same text.

    Windows are sorted by hash; equal neighbours are repeats.  The starts of these,
    in text order, then cover ``window`` words each, less what the next one covers.
    """
    def starts(w: Column) -> Column:
        hashed = F.transform(F.sequence(F.lit(0), F.size(w) - window), lambda i: F.struct(
            F.xxhash64(*[F.get(w, i + k) for k in range(window)]).alias("h"), i.alias("i")))
        return let(F.array_sort(hashed), lambda s: F.array_sort(F.transform(
            F.filter(F.transform(s, lambda x, j: F.struct(x["i"].alias("i"), (
                (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"])).alias("twice"))),
                lambda x: x["twice"]), lambda x: x["i"])))

    def covered(s: Column) -> Column:
        gaps = F.transform(s, lambda x, j: F.least(F.lit(window), F.coalesce(F.get(s, j + 1) - x, F.lit(window))))
        return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, x: total + x)

    return F.when(F.size(words) <= window, F.lit(0).cast("bigint")).otherwise(let(starts(words), covered))


def measure(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and what the rules look at; a null text measures as an empty one."""
    rows = documents.select(F.col(id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0)
    measured = let(words_of(F.col("text")), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("bigint"), lambda n, x: n + F.char_length(x)).alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    return (rows.select("doc_id", measured.alias("w"),
                        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
                        let(lines, lambda x: F.struct(
                            F.size(x).cast("bigint").alias("n_lines"),
                            (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"))).alias("l"))
            .select("doc_id", "w.n_words", "w.word_chars", "n_symbols", "l.n_lines", "l.n_dup_lines", "w.n_repeat_words"))


def ledger(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The measurements of each row and ``failed``, a bit for each rule of :data:`RULES`.

    Every input row gives one row, repeated or null ids included; other columns are
    not read.  An empty text fails ``few_words`` alone.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measure(documents, id, text).withColumn("failed", mask.cast("bigint"))


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def apply_policy(rows: DataFrame, policy: str, name: str = "kept") -> DataFrame:
    """Add ``name``: whether a row of the ledger passes every rule of the policy."""
    return rows.withColumn(name, F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: ``rule, failed, only_this_rule``.

    ``only_this_rule`` counts the documents that the policy would keep without the
    rule.  Documents are first counted by their mask, so the texts' number no longer
    matters after one partial aggregation.
    """
    mask, names = policy_mask(policy), list(RULES)
    masks = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("m")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit"))
                                for r in POLICIES[policy]]))
    one = masks.select("m", "n", rules.alias("r"))
    return one.groupBy("r.rule").agg(
        F.sum(F.when(F.col("m").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("m") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this_rule"))
