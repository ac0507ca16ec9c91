"""From raw documents to training tokens: filter, deduplicate, mix, encode.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before kept.
:func:`run` applies them to the documents of a folder and writes what each returns to
the shared checkpoint folder, from where the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import exact, jaccard, language, mixing, pieces, stage_report
from orderlake.llm.scratch import stored

#: Below this cosine with every language a text is no prose of any of them.  With fewer letters
#: it has too few trigrams to tell: prose of 10 letters is often below, of 30 hardly ever.
LEAST_LIKENESS, ENOUGH_LETTERS = 0.1, 40


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``ids``, a null id included; a row that is repeated comes once.

    Rows are already together by id after the join, so dropping repeated ones moves no text.
    """
    id, keys = F.col("doc_id"), ["_join_id", "_join_null"]
    keyed = [F.coalesce(id, F.lit(0)).alias(keys[0]), id.isNull().alias(keys[1])]
    found = docs.select("*", *keyed).join(ids.select(*keyed).hint("merge"), keys, "left_semi")
    return found.dropDuplicates([*keys, "text"]).select(*docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those unlike any language unless they are too short to tell."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    found = language.identify_language(rows, language.train(docs), carry=("_row",))
    short = F.regexp_count("_row.text", F.lit(r"\p{L}")) < ENOUGH_LETTERS
    return found.where((F.col("lang_pred") != language.UNKNOWN) & ((F.col("score") >= LEAST_LIKENESS) | short)).select("_row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that differs in white space alone."""
    return _only(docs, exact.exact_duplicates(docs).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its shingles."""
    groups = jaccard.near_duplicates(docs)
    return _only(docs, groups.where(F.col("component_id").eqNullSafe(F.col("doc_id"))))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for; copies are repeated rows."""
    mix = mixing.mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    taken = docs.join(mix.hint("merge"), docs["doc_id"].eqNullSafe(mix["_id"]))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled encodings of each document, and the digest of what each decodes to."""
    return pieces.sample_encodings(docs, pieces.Vocabulary.load(), digest=True)


STAGES = [
    ("language", identify_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)


def report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, words and tokens after each stage, by source and language; stage 0 is the input.

    Encoding keeps every document, so the source mix is the last stage listed.  Texts are
    measured once; the stages carry the counts along.
    """
    docs = stored(stage_report.measured(spark.read.parquet(f"{sf_dir}/documents.parquet")), "corpus")
    kept = [("input", docs)]
    *filters, (last, mix) = STAGES[:-1]
    for name, stage in filters:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
        kept.append((name, docs))
    # Only counted, so that none of its texts is moved or written.
    return stage_report.by_stage([*kept, (last, mix(spark, docs, sf_dir))])
