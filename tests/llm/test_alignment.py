"""Token alignment against a plain statement of it.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from orderlake.llm import alignment, jobs

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
TEXTS = [None, "", " ", "a", "  two  blanks\n\n", "Ünïcode ☃ 漢字 🙂", "plain text that both vocabularies know quite well",
         "a <|endoftext|> inside", "</s><unk><0x41>", "▁ is a letter here", "tab\tand\r\nlines", "x" * 3000, "word " * 500,
         "internationalisation of tokenizers", "same text", "same text", " \n" * 30_000]


def stated(texts):
    """The result of the operator for each text, by its definition."""
    first, second = Tokenizer.from_file(FIRST), sentencepiece.SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    vocab = {k: name for name, k in json.load(open(FIRST, encoding="utf-8"))["model"]["vocab"].items()}
    letters = alignment._byte_letters()
    results, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in vocab[k]) for k in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k in b for p in [second.id_to_piece(k)]]
        whole = (" " + text).encode() if text else b""
        if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            a, b = [], []
        groups, i, j, at = [], 0, 0, 0
        while i < len(a):
            own = [[a[i]], [b[j]]]
            x, y = at + len(bytes_a[i]), at + len(bytes_b[j])
            while x != y:
                if x < y:
                    i += 1
                    own[0].append(a[i])
                    x += len(bytes_a[i])
                else:
                    j += 1
                    own[1].append(b[j])
                    y += len(bytes_b[j])
            groups.append(own)
            i, j, at = i + 1, j + 1, x
        counts.update((g[0][-1], g[1][-1]) for g in groups)
        results.append((len(a), len(b), groups))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    out = []
    for n_a, n_b, groups in results:
        linked = [(g[0][-1], g[1][-1]) for g in groups]
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((n_a, n_b, len(groups), len(groups), sum(counts[x] == most[x[1]] for x in linked), sum(counts[x] for x in linked),
                    hashlib.sha256(shown.encode()).hexdigest() if groups else ""))
    return out


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_every_group_and_count(spark, sf001):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(60).collect()]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, links string, a int").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs).select("doc_id", *COLUMNS).collect()}
    assert found == dict(enumerate(stated(texts)))
    assert found[0] == found[1] == (0, 0, 0, 0, 0, 0, "") and found[9][0] == 0 < found[7][0]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "two words"), (7, "two words"), (None, "two words"), (None, None)], "doc_id long, text string")
    rows = alignment.align_tokenizers(docs).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in rows) == [(0, 0, 0), (0, 2, 6), (7, 2, 6), (7, 2, 6)]
    assert alignment.align_tokenizers(docs.limit(0)).count() == 0


def test_very_long_runs_of_one_character():
    known = alignment.vocabularies(FIRST, SECOND)
    for text in (" " * 1_000_000, "\n" * 100_000, "a" * 200_000):
        a, b = known.encode(text)
        assert sum(known.lengths_a[k] for k in a) == sum(known.lengths_b[k] for k in b) == len(text) + 1


@pytest.mark.parametrize("common", [0.0, 0.3, 0.9, 1.0])
def test_groups_close_where_both_end(common):
    draw = random.Random(3)
    for size in (1, 2, 3, 17, 400):
        a = sorted({size * 10} | {draw.randrange(1, size * 10) for _ in range(size)})
        b = sorted({size * 10} | {x if draw.random() < common else draw.randrange(1, size * 10) for x in a})
        at_a, at_b = alignment.align(a, b)
        assert [a[i] for i in at_a] == [b[j] for j in at_b] == sorted(set(a) & set(b))
    assert alignment.align([], []) == ([], [])


def test_corpus_columns(spark, sf001):
    found = jobs.tokenizer_alignment(spark, sf001)
    assert {*COLUMNS, "doc_id"} <= {*found.columns}
    assert found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert found.where((F.col("n_best") > F.col("n_links")) | (F.col("count_sum") < F.col("n_links"))).isEmpty()


def test_encoders_agree():
    """The fast encoder gives what the vocabulary's own library gives."""
    known = alignment.vocabularies(FIRST, SECOND)
    known.whole.decoder = decoders.ByteLevel()
    for text in filter(None, TEXTS[:14]):
        assert known.fast.encode_ordinary(" " + text) == known.whole.encode(" " + text, add_special_tokens=False).ids
