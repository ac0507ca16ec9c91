"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector binds those of its
letters: the first shifted by two places, the second by one, the third as it is,
multiplied element by element.  Adding up (bundling) the trigrams of a text gives its
profile, adding up the profiles of known texts a language's prototype, and a text
has the language whose prototype has the highest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.samples import bounded_sample

DIMENSIONS = 1024
#: Letters are told apart by so many symbols: 0 for anything that isn't a letter, 1 to
#: 26 for a to z, the rest shared among all other letters.
SYMBOLS = 64
UNKNOWN = "und"
#: Characters and texts whose profiles are made at a time.
_CHARS, _TEXTS = 1 << 20, 256


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    table = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % 2**32 % (SYMBOLS - 27)
    return table


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    a, b, c = trigrams // SYMBOLS**2, trigrams // SYMBOLS % SYMBOLS, trigrams % SYMBOLS
    letters = _letters()
    return np.roll(letters, 2, 1)[a] * np.roll(letters, 1, 1)[b] * letters[c]


def profiles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bundled vector of each text and whether it has a letter."""
    out, lettered = np.zeros((len(texts), DIMENSIONS), np.float32), np.zeros(len(texts), bool)
    for low, owners, parts in _runs(texts):
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = _symbols()[codes]
        owner = np.repeat(owners, [len(p) for p in parts])
        np.logical_or.at(lettered, np.unique(owner[symbols > 0]), True)
        trigrams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        valid = (owner[:-2] == owner[2:]) & (symbols[1:-1] + symbols[2:] > 0)
        trigrams, owner = trigrams[valid], owner[:-2][valid]
        found = np.flatnonzero(np.bincount(trigrams, minlength=SYMBOLS**3))
        column = np.zeros(SYMBOLS**3, np.int64)
        column[found] = np.arange(len(found))
        n = owners[-1] - low + 1
        counts = np.bincount((owner - low) * len(found) + column[trigrams], minlength=n * len(found))
        out[low:low + n] += counts.reshape(n, len(found)).astype(np.float32) @ trigram_vectors(found).astype(np.float32)
    return out, lettered


def _runs(texts: list[str | None]) -> Iterator[tuple[int, list[int], list[str]]]:
    owners, parts, total = [], [], 0
    for k, text in enumerate(texts):
        text = f" {text or ''} "
        for start in range(0, len(text) - 2, _CHARS):  # parts of a long text overlap by a trigram less one
            part = text[start:start + _CHARS + 2]
            if parts and (total + len(part) > _CHARS or k - owners[0] >= _TEXTS):
                yield owners[0], owners, parts
                owners, parts, total = [], [], 0
            owners.append(k)
            parts.append(part)
            total += len(part)
    if parts:
        yield owners[0], owners, parts


@dataclass
class LanguageModel:
    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        vectors, lettered = profiles(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        cosines = vectors @ self.prototypes.T / np.where(norms > 0, norms, 1)
        best = cosines.argmax(1)
        score = np.clip(cosines[np.arange(len(texts)), best], 0, 1) * lettered
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], score.astype(float)


def fit(texts: list[str | None], languages: list[str]) -> LanguageModel:
    """Bundle the texts of each language, each text with the same weight."""
    names = sorted(set(languages))
    vectors, _ = profiles(texts)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    place = np.array([names.index(x) for x in languages], int)
    prototypes = np.array([vectors[place == k].sum(0) for k in range(len(names))]).reshape(len(names), DIMENSIONS)
    return LanguageModel(names, prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9))


def train(examples: DataFrame, rows_per_language: int = 500, text: str = "text", language: str = "lang",
          key: str = "doc_id", longest: int = 50_000) -> LanguageModel:
    """Fit on a sample of at most about ``rows_per_language`` texts of each language.

    Null languages and texts over ``longest`` characters are left out, which bounds
    the sample's size.
    """
    short = examples.where(F.char_length(text) <= longest).select(key, text, language)
    rows = bounded_sample(short, language, rows_per_language, key).select(text, language).toArrow()
    return fit(rows[text].to_pylist(), rows[language].to_pylist())


def identify_language(documents: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text",
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns of ``carry``, ``lang_pred`` and ``score``, the cosine with that language's prototype.

    Each input row gives one row.  A text that is null or has no letter is ``und`` with
    score 0.  Other columns are not read.
    """
    rows = documents.select(F.col(id).alias("doc_id"), *carry, F.col(text).alias("_text"))
    kept = rows.drop("_text")
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    shared = documents.sparkSession.sparkContext.broadcast(model)
    columns = kept.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = shared.value.predict(batch.column("_text").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(languages, pa.string()),
                                              pa.array(scores, pa.float64())], schema.names)

    return rows.mapInArrow(predict, schema)
