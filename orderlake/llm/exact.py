"""Exact duplicates, found without bringing a large group of copies together.

Texts are equal when they agree after all white space is removed.  Copies are
combined three times: within each task (Spark's partial aggregation), within
salted parts of each digest, and over the salts.  Every stage groups by the text
itself beside its digest, so equal digests alone never merge two texts, and a
text with a billion copies reaches the last stage as one row for each salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space that doesn't count when texts are compared.
SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text",
                     salts: int = 16) -> DataFrame:
    """For each row, the copy that stays.

    Of equal texts the one with the most characters before normalisation stays, then
    the one with the smallest id (a null id loses against any other).  A null text
    counts as empty, and all empty texts are copies of one another.  Other columns
    of ``documents`` are not read.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Rows that repeat an
    id are kept together, so ``kept`` is true for each of them.
    """
    rows = (documents.select(F.col(id).alias("doc_id"),
                             F.coalesce(F.col(text), F.lit("")).alias("text"))
            .select("doc_id", F.char_length("text").alias("n_chars"),
                    F.regexp_replace("text", SPACE, "").alias("content"))
            .withColumn("text_sha256", F.sha2("content", 256)))
    rank = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"))
    salted = (rows.groupBy("text_sha256", "content",
                           F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
              .agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("copies")))
    groups = (salted.groupBy("text_sha256", "content")
              .agg(F.min("best").alias("best"), F.sum("copies").alias("group_size"))
              .select("text_sha256", F.xxhash64("content").alias("second_hash"),
                      F.col("best.doc_id").alias("keep_id"), "group_size"))
    keyed = rows.select("doc_id", "text_sha256", F.xxhash64("content").alias("second_hash"))
    return (keyed.join(groups, ["text_sha256", "second_hash"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
