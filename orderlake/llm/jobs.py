"""The operators applied to the tables of a corpus folder, with production settings.

``documents`` holds ``doc_id, text, lang, source``, ``labels`` says for some documents
whether they are toxic, and ``pages`` holds raw web pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import alignment, exact, extraction, filter_audit, jaccard, language, mixing, pieces, rules, sharding, substrings, toxicity


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def _held_out(id: str = "doc_id") -> Column:
    """A quarter of the documents, from which no model learns."""
    return F.pmod(F.crc32(F.col(id).cast("string")), F.lit(4)) == 2


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is toxic, learnt from the labels."""
    documents = _read(spark, sf_dir, "documents")
    model = toxicity.train(documents, _read(spark, sf_dir, "labels").where(~_held_out()))
    scores = toxicity.score_toxicity(documents, model)
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learnt from those that state one."""
    documents = _read(spark, sf_dir, "documents")
    found = language.identify_language(documents, language.train(documents.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of each web page."""
    pages = _read(spark, sf_dir, "pages")
    return extraction.extract_main_text(pages.select("page_id", "url", "html"), carry=("url",)).select("page_id", "url", "text", "n_chars")


def passage_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages that occur elsewhere too."""
    cut = substrings.remove_repeated_passages(_read(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return jaccard.near_duplicates(_read(spark, sf_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one to keep."""
    return exact.exact_duplicates(_read(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measurements of each document and the verdict of the current policy."""
    judged = rules.apply_policy(rules.ledger(_read(spark, sf_dir, "documents")), "v1")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (F.col("failed").bitwiseAND(F.lit(rules.policy_mask("base"))) != 0).alias("base_failed"), "kept", "failed")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document is taken to mix the sources by weight."""
    return mixing.mix_sources(_read(spark, sf_dir, "documents"))


def sampled_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two different encodings of each document, drawn by probability, and the digest of what each decodes to."""
    return pieces.sample_encodings(_read(spark, sf_dir, "documents"), pieces.Vocabulary.load(), digest=True)


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document."""
    return alignment.align_tokenizers(_read(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A uniform shuffle of the documents into 24 shards of equal numbers of rows."""
    placed = sharding.shuffle_into_shards(_read(spark, sf_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def filter_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove in each of their orders, by source."""
    return filter_audit.audit(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "labels"))
