"""The text operators against plain-Python statements, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import exact, extraction, jaccard, jobs, language, mixing, pieces, rules, substrings, tokens, toxicity
from orderlake.llm.texts import Words
from tests.llm import brute

SCHEMA = "doc_id long, text string, source string, digest string, key string, n int, size string, bucket string"


def rows_of(texts, sources=None):
    """Documents with further columns whose names the operators use themselves."""
    return [(i, t, (sources or ["a"])[i % len(sources or ["a"])], "x", "y", 1, "z", "b") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)

    def prose(n, words=400):
        return [f"w{draw.randrange(words)}" for _ in range(n)]

    base, passage = prose(300), prose(60)
    out = [None, "", " \n\t ", "one", "One", "a b c d e", "A b  c d e", "Ünïcode ☃ x", "same " * 90]
    out += [" ".join(base)] * 3 + ["  ".join(base)]
    for k in range(12):  # near copies, ever less alike
        changed = list(base)
        for _ in range(k):
            changed[draw.randrange(300)] = f"new{draw.randrange(10**6)}"
        out.append(" ".join(changed))
    out += [" ".join(prose(50) + passage + prose(70)) for _ in range(6)]
    out += [" ".join(prose(draw.randrange(1, 200), 10**6)) + "\n" for _ in range(30)]
    out.append(" ".join(prose(30_000, 10**6)))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_of(texts, ["a", "b", None]), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def repeated(spark):
    """A row given twice, and two rows without an id."""
    text = " ".join(f"r{k}" for k in range(50))
    return spark.createDataFrame([r for i in (7, 7, None, None) for r in [(i, text, None, "", "", 0, "", "")]], SCHEMA)


def by_id(df, *columns):
    found = df.select("doc_id", *columns).collect()
    assert len({r[0] for r in found}) == len(found)
    return {r[0]: tuple(r)[1:] for r in found}


def test_windows_have_equal_hashes_for_equal_words():
    words = Words([b"a b c d", b"", b"  b\tc\nd e ", b"x"])
    hashes, within = words.windows(3), words.within(3)
    assert words.first.tolist() == [0, 4, 4, 8, 9]
    assert within.tolist() == [True, True, False, False, True, True, False]
    assert hashes[1] == hashes[4] and len(set(hashes[within].tolist())) == 3


def test_difference_cover_reaches_all_differences():
    assert {(a - b) % substrings.PERIOD for a in substrings.COVER for b in substrings.COVER} == set(range(substrings.PERIOD))


def test_passages(docs, texts, empty, repeated):
    expected = brute.passages(list(enumerate(texts)))
    assert by_id(substrings.remove_repeated_passages(docs), "n_words", "n_removed", "text") == dict(enumerate(expected))
    assert substrings.remove_repeated_passages(empty).count() == 0
    assert [r.n_removed for r in substrings.remove_repeated_passages(repeated).collect()] == [50] * 4


@pytest.mark.parametrize("largest", [5_000, 4])
def test_near_duplicates(docs, texts, empty, repeated, largest):
    found = by_id(jaccard.near_duplicates(docs, largest=largest), "n_shingles", "component_id")
    assert found == brute.near_groups(list(enumerate(texts)))
    assert jaccard.near_duplicates(empty).count() == 0
    assert sorted(jaccard.near_duplicates(repeated).collect(), key=str) == sorted([(7, 46, 7)] * 2 + [(None, 46, None)] * 2, key=str)


def test_only_texts_in_a_region_are_compared(spark):
    rows = spark.range(5_000).select(F.col("id").alias("node"), F.lit("text").alias("text"))
    members = rows.where("node % 50 = 0").select("node", F.lit(1).alias("region"))
    moved = jaccard._shared_texts(rows, members)
    assert sorted(r.node for r in moved.collect()) == list(range(0, 5_000, 50))
    # What reaches the join has passed the sketch: hardly more than the members.
    sketch = jaccard.raised(members.select(F.col("node").alias("hash")), 4096)
    assert jaccard.may_hold(rows.withColumn("hash", F.col("node")), sketch, 4096).where("maybe").count() <= 105


def test_texts_that_share_an_id_keep_their_own_links(spark):
    one, two = (" ".join(f"{name}{k}" for k in range(100)) for name in "ab")
    docs = spark.createDataFrame([(7, one), (7, two), (3, one + " end"), (5, two + " end"), (9, two + " stop")], "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert found == {(7, 3), (3, 3), (7, 5), (5, 5), (9, 5)}


@pytest.mark.parametrize("percent", [30, 55])
def test_near_duplicates_at_lower_similarity(spark, percent):
    shared = {30: 50, 55: 75}[percent]
    texts = [" ".join(f"p{k // 2}w{n}" if n < shared else f"d{k}w{n}" for n in range(100)) for k in range(400)]
    found = by_id(jaccard.near_duplicates(spark.createDataFrame(rows_of(texts), SCHEMA), percent), "n_shingles", "component_id")
    assert found == brute.near_groups(list(enumerate(texts)), percent) == {k: (96, k - k % 2) for k in range(400)}


def test_first_regions_follow_the_similarity():
    assert jaccard.first_regions(80) == (24, 2) and jaccard.first_regions(100) == (1, 2)
    for percent in (0, 101):
        with pytest.raises(ValueError):
            jaccard.first_regions(percent)


def test_regions_divided_by_pivots_link_as_direct_comparison(monkeypatch):
    draw = np.random.default_rng(3)
    centres = [draw.integers(0, 2**60, 80).astype(np.uint64) for _ in range(12)]
    sets = [np.unique(np.append(draw.choice(centres[k % 12], 80 - k % 17, replace=False), draw.integers(0, 2**60, k % 9).astype(np.uint64)))
            for k in range(600)]
    divided = jaccard.Region(sets).join(80)
    monkeypatch.setattr(jaccard, "LEAF", 10**6)
    assert divided.tolist() == jaccard.Region(sets).join(80).tolist()
    monkeypatch.setattr(jaccard, "DENSE", 0)
    assert divided.tolist() == jaccard.Region(sets).join(80).tolist()


def test_exact_duplicates(docs, texts, empty, repeated):
    assert by_id(exact.exact_duplicates(docs), "keep_id", "group_size", "text_sha256") == brute.copies(list(enumerate(texts)))
    assert exact.exact_duplicates(empty).count() == 0
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(repeated).collect()} == {(7, 7, 4, True), (None, 7, 4, False)}


def test_quality_measures_and_policies(docs, texts, empty, repeated):
    ledger = rules.ledger(docs).cache()
    assert by_id(ledger, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == {i: brute.quality(t) for i, t in enumerate(texts)}
    kept = rules.apply_policy(ledger, "base").where("kept").count()
    assert kept == sum(n >= 50 and r * 100 <= n * 50 for n, *_, r in map(brute.quality, texts))
    costs = {r.rule: (r.failed, r.only_this_rule) for r in rules.ablation(ledger, "base").collect()}
    assert kept + costs["few_words"][1] == ledger.where(~F.expr(rules.RULES["repeated_words"])).count()
    assert rules.ledger(empty).count() == 0 and rules.ledger(repeated).count() == 4


def test_quality_rules_run_without_python(docs):
    plan = rules.ledger(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan.split("InMemoryTableScan")[0]


def test_mix_reaches_its_targets(spark, empty, repeated):
    draw = random.Random(2)
    texts = ["w " * draw.randrange(200) for _ in range(900)]
    sources = ["a"] * 6 + ["b", "c", None]
    docs = spark.createDataFrame(rows_of(texts, sources), SCHEMA)
    mix = mixing.mix_sources(docs, block=40, fan_in=3).collect()
    again = mixing.mix_sources(docs.repartition(7), block=40, fan_in=3).collect()
    assert sorted(mix) == sorted(again) and len(mix) == 900
    sizes = {s: sum(len(brute.words(t)) for i, t in enumerate(texts) if sources[i % 9] == s) for s in set(sources)}
    targets = brute.mix_targets(sizes)
    for source, target in targets.items():
        own = [r for r in mix if sources[r.doc_id % 9] == source]
        assert own[0].target == pytest.approx(target)
        assert sum(r.taken for r in own) == pytest.approx(target, rel=0.05)
        assert max(r.copies for r in own) <= 3 and all(r.taken == r.size * r.copies for r in own)
    assert mixing.mix_sources(empty).count() == 0 and mixing.mix_sources(repeated).count() == 4


def test_each_document_is_drawn_by_its_share(spark):
    """2,000 sources of two documents each; the weights give every document the same share."""
    docs = spark.createDataFrame([(k, "w " * 10, f"s{k // 2:04}") for k in range(4_000)], "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, weights=(3, 7), block=1, fan_in=2).collect()
    for weight in (0, 1):  # sources take 0.6 and 1.4 of their words
        for place in (0, 1):
            copies = [r.copies for r in mix if r.doc_id // 2 % 2 == weight and r.doc_id % 2 == place]
            assert np.mean(copies) == pytest.approx([0.6, 1.4][weight], abs=0.06)


def test_pivot_keeps_sum_and_expectation():
    draw, share = np.random.default_rng(0), np.array([0.2, 0.7, 0.5, 0.9, 0.7])
    rounded = np.array([mixing.pivot(share, draw.random(5))[0].round() for _ in range(4000)])
    assert (rounded.sum(1) == 3).all() and np.abs(rounded.mean(0) - share).max() < 0.04


def test_toxic_words_are_found_in_unseen_texts(spark, empty, repeated):
    draw = random.Random(1)

    def text(toxic):
        words = [f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{draw.choice('lmnr')}{draw.choice('aeiou')}" for _ in range(draw.randrange(20, 300))]
        return " ".join(words[:9] + ["nitwit"] * toxic + words[9:])  # a mild stand-in for an insult

    labels = [k % 4 == 0 for k in range(400)]
    model = toxicity.fit([text(x) for x in labels], np.array(labels))
    docs = spark.createDataFrame(rows_of([text(x) for x in labels] + ["", None]), SCHEMA)
    scores = by_id(toxicity.score_toxicity(docs, model), "score")
    assert np.mean([(scores[i][0] >= 0.5) == x for i, x in enumerate(labels)]) > 0.98
    assert scores[400] == scores[401] and 0 <= scores[400][0] < 0.5
    assert toxicity.score_toxicity(empty, model).count() == 0 and toxicity.score_toxicity(repeated, model).count() == 4
    assert toxicity.fit(["a", None], np.array([False, False])).score(["nitwit"])[0] < 0.5


def test_languages_of_unseen_texts(spark, sf01, empty, repeated):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language.train(docs.where("doc_id % 2 = 0"), rows_per_language=40)
    found = language.identify_language(docs.where("doc_id % 2 = 1"), model).join(docs, "doc_id").where("n_chars > 200")
    assert found.where("lang_pred = lang").count() > 0.97 * found.count()
    odd = spark.createDataFrame(rows_of([None, "", "12 34 --", "x"]), SCHEMA)
    assert [by_id(language.identify_language(odd, model), "lang_pred", "score")[i] for i in range(3)] == [("und", 0.0)] * 3
    assert language.identify_language(empty, model).count() == 0 and language.identify_language(repeated, model).count() == 4


def test_language_filter_judges_each_row_by_its_own_text(spark, sf01):
    known = spark.read.parquet(f"{sf01}/documents.parquet").where("n_chars > 500").limit(300)
    prose = [r.text for r in known.limit(2).collect()]
    added = [(None, ""), (None, prose[0]), (-5, "12 34"), (-5, prose[1])]
    docs = known.unionByName(spark.createDataFrame(added, "doc_id long, text string"), allowMissingColumns=True)
    kept = corpus_pipeline.identify_languages(spark, docs, sf01)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.where("doc_id is null or doc_id < 0").collect()} == {added[1], added[3]}


def test_language_filter_keeps_short_texts(spark, sf01):
    known = spark.read.parquet(f"{sf01}/documents.parquet").where("n_chars > 500").limit(300)
    short = ["Avec.", "A.", "Edrere.", "Ok", "Zz qx"]
    noise = ["7 - 7", "".join(random.Random(8).choice("qxzjkvwy") for _ in range(400))]
    docs = known.unionByName(spark.createDataFrame([(-1 - k, t) for k, t in enumerate(short + noise)], "doc_id long, text string"),
                             allowMissingColumns=True)
    kept = corpus_pipeline.identify_languages(spark, docs, sf01).where("doc_id < 0").collect()
    assert sorted(r.text for r in kept) == sorted(short)


def test_articles_of_pages_with_unseen_layout(spark):
    pages = [
        "<html><head><title>T</title><script>x='<p>'</script></head><body><nav><a href=/>Home</a></nav><main><h1>News &amp; more</h1>"
        "<p>A long  first<br>sentence.<p>Second.</main><div class='user-comments'><p>I disagree with all of this.</p></div><footer>© 2020</footer>",
        None, "", "<p", "plain text of a page without any tag, which is an article.", "<div class=sidebar>Links</div>"]
    df = spark.createDataFrame([(i, p, "u") for i, p in enumerate(pages)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extraction.extract_main_text(df).collect()}
    assert found[0] == "News & more\n\nA long first sentence.\n\nSecond."
    assert found[1] == found[2] == found[5] == "" and found[4] == pages[4]
    assert extraction.extract_main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("tag", [
    "<svg/>", "<svg class='icon' data-to='a>b' />", "<SVG\n/>", "<button type='button'/>", "<button-group>", "<select-box size=2></select-box>",
    "<title-bar/>", "<svg><path d='M0'/>hidden</svg>", "<button title='a/'>hidden</button>", "<script>'hidden'</script async>", "<style>hidden</style/>"])
def test_hidden_elements_end_where_they_are_closed(tag):
    page = f"<main><p>First.</p>{tag}<p>Second {tag}half.</p></main><p>Last.</p>"
    assert [b.text for b in extraction.leaf_blocks(page)] == ["First.", "Second half.", "Last."]


def test_page_model_on_held_out_pages():
    model, held_out = extraction.default_model(), extraction.labelled_pages(200, seed=11)
    right = [a == b for blocks, labels in held_out for a, b in zip(model.label(blocks), labels)]
    assert np.mean(right) > 0.98


def test_sampled_encodings_decode_to_their_text(docs, texts, empty, repeated):
    vocabulary = pieces.Vocabulary.load()
    coded = pieces.sample_encodings(docs, vocabulary, k=3).cache()
    back = pieces.decode_ids(coded, vocabulary).collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in back)
    assert len({(r.doc_id, tuple(r.ids)) for r in back}) == len(back) and {r.doc_id for r in back} == set(range(len(texts)))
    assert pieces.sample_encodings(empty, vocabulary).count() == 0
    same = pieces.sample_encodings(repeated, vocabulary, 1).where("doc_id = 7").collect()
    assert len(same) == 2 and same[0] == same[1]


def test_each_encoding_of_a_corpus_gives_back_its_text(spark, sf01, docs):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    for rows, coded in ((documents, jobs.sampled_encodings(spark, sf01)), (docs, corpus_pipeline.encode(spark, docs, sf01))):
        digests = rows.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("own"))
        found = coded.join(digests, "doc_id").select((F.col("text_sha256") == F.col("own")).alias("whole")).groupBy("whole").count().collect()
        assert [r.whole for r in found] == [True] and found[0]["count"] >= rows.count()


def test_unknown_and_missing_ids_are_skipped(spark):
    vocabulary = pieces.Vocabulary({"▁": 0, "a": 1, "▁b": 2}, list(range(100, 356)))
    rows = spark.createDataFrame([([2, 1, 0, 1],), ([2, 50, -1, 9999, 1],), ([0, 100 + 0xC3, 100 + 0xA9],), ([],), (None,), ([0],)], "ids array<int>")
    assert [r.text for r in pieces.decode_ids(rows.coalesce(1), vocabulary).collect()] == ["ba a", "ba", "é", "", None, ""]


def test_pieces_are_looked_up_only_where_a_word_is_long_enough(monkeypatch):
    vocabulary = pieces.Vocabulary({"▁": 0, "a": 1, "▁a": 2, "aaaa": 3}, np.arange(100, 356))
    vocabulary.lookup()
    roll, hashed = pieces._roll, []
    monkeypatch.setattr(pieces, "_roll", lambda value, code: hashed.append(len(value)) or roll(value, code))
    codes, left, *_ = pieces._words(["a aaa"])  # words of two and four characters with their blanks
    lattice = pieces.Lattice(codes, left, vocabulary)
    assert hashed == [6, 4, 2, 1] and lattice.edges.sum() == 8


def test_segmentations_are_drawn_by_their_probability():
    vocabulary = pieces.Vocabulary({"▁": 0, "a": 1, "b": 2, "▁a": 3, "ab": 4, "▁ab": 5, "ba": 6}, list(range(100, 356)))
    runs = [pieces.sample(["abab"], np.array([key]), 3, vocabulary)[0] for key in range(3000)]
    chance = {tuple(ids): np.exp(log) for run in runs for ids, log, _ in run}
    assert sum(chance.values()) == pytest.approx(1)
    for ids, p in chance.items():
        assert np.mean([tuple(run[0][0]) == ids for run in runs]) == pytest.approx(p, abs=0.03)
        # Weighted by the inclusion scores, each segmentation counts once on average.
        if p > 0.05:
            assert sum(np.exp(-score) for run in runs for i, _, score in run if tuple(i) == ids) / len(runs) == pytest.approx(1, abs=0.15)


@pytest.mark.parametrize("block_bytes", [2, 10, 1 << 20])
def test_token_counts(spark, tmp_path, block_bytes):
    draw = random.Random(6)
    lengths = {"a.bin": [draw.choice([0, 1, 5, 40]) for _ in range(30)], "b.bin": [7], "c.bin": [], "d.bin": [3, 4]}
    for name, counts in lengths.items():
        data = b"".join(np.array([1] * n + [9], "<u2").tobytes() for n in counts)
        (tmp_path / name).write_bytes(data[:-2] if name == "d.bin" else data + b"\x01" * (name == "a.bin"))
    found = tokens.count_tokens(spark, f"file://{tmp_path}", separator=9, block_bytes=block_bytes).collect()
    assert {(r.file.rsplit("/", 1)[1], r.document): r.n_tokens for r in found} == {(f, k): n for f, c in lengths.items() for k, n in enumerate(c)}
