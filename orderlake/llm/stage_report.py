"""What each stage of a corpus pipeline keeps, in rows, words and tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS, TOKENS = "_report_words", "_report_tokens"


@lru_cache(maxsize=1)
def _encoder(model: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model)


def sizes(text: Column, model: str) -> Column:
    """``words, tokens`` of each text, by the SentencePiece file ``model``; 0 for a null or empty text."""
    @F.pandas_udf("words long, tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model)
        for texts in batches:
            texts = texts.fillna("")
            # In bytes, white space is the six characters that part words, and no others.
            yield pd.DataFrame({"words": [len(text.encode().split()) for text in texts],
                                "tokens": [len(encoder.encode(text)) if text else 0 for text in texts]}, dtype="int64")

    return count(text)


def measured(documents: DataFrame, model: str | None = None, text: str = "text") -> DataFrame:
    """The documents with their numbers of words and tokens, for :func:`by_stage`.

    ``model`` is a SentencePiece file, by default that of the folder TOKENIZER_DIR.
    """
    model = model or f"{os.environ.get('TOKENIZER_DIR', '')}/piece_bpe_32k.model"
    sized = documents.withColumn("_sizes", sizes(F.col(text), model))
    return sized.withColumns({WORDS: F.col("_sizes.words"), TOKENS: F.col("_sizes.tokens")}).drop("_sizes")


def by_stage(kept: list[tuple[str, DataFrame]], source: str = "source", language: str = "lang") -> DataFrame:
    """``step, stage, source, lang, n_rows, n_words, n_tokens`` for each stage's name and measured documents.

    Repeated rows count each.  Null sources and languages have rows of their own.  A stage
    that keeps nothing of a source and language has no row for them.
    """
    counts = [docs.groupBy(F.lit(step).alias("step"), F.lit(name).alias("stage"), F.col(source).alias("source"), F.col(language).alias("lang"))
              .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(WORDS).alias("n_words"), F.sum(TOKENS).alias("n_tokens"))
              for step, (name, docs) in enumerate(kept)]
    return reduce(DataFrame.unionByName, counts)
