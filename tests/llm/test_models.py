"""Learned operators: held-out accuracy, exact counts, and defined results for odd rows."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import language_id, lm_scoring, queries, toxicity


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_word_counts_are_exact_and_spelling_beats_them(spark, folder, request):
    tables = request.getfixturevalue(folder)
    texts = {r.doc_id: tokens(r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(t for i, ts in texts.items() if not held_out[i] for t in ts)
    total = sum(counts.values())
    rows = queries.text_likelihoods(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        own = texts[r.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out[r.doc_id], len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    left = [r for r in rows if r.held_out]
    assert sum(r.score for r in left) > 1.005 * sum(r.base_score for r in left)


def test_likelihoods_of_odd_rows(spark):
    rows = [(1, "a b a", True), (2, None, True), (3, "", False), (4, "A c", False), (4, "A c", False), (None, "zz", False)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, training boolean")
    out = lm_scoring.score_texts(docs, "training").collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in out) == Counter(
        [(1, 4, 4, 5), (2, 1, 1, 5), (3, 1, 1, 5), (4, 3, 2, 5), (4, 3, 2, 5), (None, 2, 1, 5)])
    assert all(r.score < 0 and math.isfinite(r.score) for r in out)
    assert lm_scoring.score_texts(docs.where("NOT training"), "training").count() == 4
    assert lm_scoring.score_texts(docs.limit(0), "training").count() == 0


def test_the_filter_remembers_powers_of_two(spark):
    grams = np.arange(1, 20_001, dtype=np.int64) * 7_919
    counts = spark.createDataFrame([(int(g), int(1 + g % 300)) for g in grams], "gram long, count long")
    table = lm_scoring.build_filter(counts)
    read = lm_scoring.read_counts(table, grams.view(np.uint64))
    true = 1 + grams % 300
    assert (np.abs(np.log2(read / true)) <= 1).mean() > 0.98
    assert (lm_scoring.read_counts(table, (grams + 3).view(np.uint64)) == 0).mean() > 0.97


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_languages_of_held_out_documents(spark, folder, request):
    tables = request.getfixturevalue(folder)
    known = {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = queries.languages(spark, tables).collect()
    assert len(rows) == len(known) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", known[r.doc_id].text or "")) for r in rows)
    judged = [r.lang_pred == known[r.doc_id].lang for r in rows if r.held_out and known[r.doc_id].lang and r.lang_pred != "und"]
    assert np.mean(judged) > 0.95


def test_every_position_has_a_language(spark):
    rng = np.random.default_rng(1)
    draw = lambda letters: "".join(rng.choice(list(letters), 300))
    texts = [draw("abcde ") for _ in range(20)] + [draw("vwxyz ") for _ in range(20)]
    model = language_id.fit(texts, ["one"] * 20 + ["two"] * 20)
    codes = np.frombuffer((b"abcdeabcde" * 4 + b"vwxyzvwxyz" * 4), np.uint8).astype(int)[:, None]
    best = language_id.position_probabilities(model, codes)[:, :, 0].argmax(1)
    assert (best[:35] == 0).mean() > 0.9 and (best[45:] == 1).mean() > 0.9
    docs = spark.createDataFrame([(1, "abc " * 100_000), (2, None), (3, "12 !"), (4, ""), (5, "z")], "doc_id int, text string")
    out = {r.doc_id: (r.lang_pred, r.score > 0) for r in language_id.identify(docs, model).collect()}
    assert out == {1: ("one", True), 2: ("und", False), 3: ("und", False), 4: ("und", False), 5: ("two", True)}
    assert language_id.identify(docs, language_id.fit([], [])).where("lang_pred <> 'und'").count() == 0


def test_toxicity_of_unseen_misspellings(spark):
    # Made-up insults in made-up text.
    rng = np.random.default_rng(2)
    plain = lambda n: ["".join(rng.choice(list("abdeilmnorstu"), rng.integers(2, 8))) for _ in range(n)]
    texts, marks = [], []
    for i in range(300):
        body = plain(60)
        if i % 2:
            body[rng.integers(60)] = str(rng.choice(["grobblehead", "snarkwit", "vilefink"]))
        texts.append(" ".join(body))
        marks.append(i % 2)
    model = toxicity.fit(pa.array(texts), np.array(marks))
    rows = [(1, " ".join(plain(3000) + ["GROBBLEHEADS!"] + plain(3000))), (2, " ".join(plain(200))), (3, None), (4, ""), (5, "?!"),
            (6, "a snarkwitt")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert scores[1] > 0.5 and scores[6] > 0.5 > scores[2] and scores[3] == scores[4] == scores[5] == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_toxicity_query_covers_every_document(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rows = queries.toxicity_scores(spark, tables).collect()
    marks = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    judged = [r.predicted == marks[r.doc_id] for r in rows if r.held_out and marks.get(r.doc_id) is not None]
    assert np.mean(judged) > 0.85


def test_spelling_prefers_words_like_the_known_ones(spark):
    known = spark.createDataFrame([("banana", 50), ("bandana", 40), ("cabana", 30)], "word string, count long")
    model = {"filter": lm_scoring.build_filter(lm_scoring.gram_counts(known)), "words": 120, "symbols": 50 * 7 + 40 * 8 + 30 * 7}
    good, bad, short = lm_scoring.word_scores(model, pa.array(["canana", "nxqzvw", "banana"]))
    assert bad < good - 3 and good < short < 0


def test_the_order_of_words_matters(spark):
    rng = np.random.default_rng(3)
    follows = {w: [f"w{i}" for i in rng.integers(0, 200, 3)] for w in (f"w{i}" for i in range(200))}

    def walk():
        text = ["w0"]
        while len(text) < 80:
            text.append(str(rng.choice(follows[text[-1]])))
        return text

    unseen = [walk() for _ in range(20)]
    rows = [(i, " ".join(walk()), True) for i in range(300)]
    rows += [(1000 + i, " ".join(t), False) for i, t in enumerate(unseen)]
    rows += [(2000 + i, " ".join(rng.permutation(t)), False) for i, t in enumerate(unseen)]
    out = {r.doc_id: r for r in lm_scoring.score_texts(
        spark.createDataFrame(rows, "doc_id bigint, text string, training boolean"), "training").collect()}
    for i in range(20):
        assert out[1000 + i].base_score == pytest.approx(out[2000 + i].base_score)
        assert out[1000 + i].score > out[2000 + i].score + 20 and out[1000 + i].score > out[1000 + i].base_score + 20


def test_a_filter_in_several_groups_reads_the_same(spark, monkeypatch):
    grams = np.arange(1, 20_001, dtype=np.int64) * 7_919
    counts = spark.createDataFrame([(int(g), int(1 + g % 300)) for g in grams], "gram long, count long")
    monkeypatch.setattr(lm_scoring, "PART_GRAMS", 1000)
    monkeypatch.setattr(lm_scoring, "GROUP_BYTES", 100_000)
    table = lm_scoring.build_filter(counts)
    assert len(table["groups"]) > 3
    read = lm_scoring.read_counts(table, grams.view(np.uint64))
    assert (np.abs(np.log2(read / (1 + grams % 300))) <= 1).mean() > 0.98
    assert (lm_scoring.read_counts(table, (grams + 3).view(np.uint64)) == 0).mean() > 0.97


def test_junk_scores_far_below_rare_words(spark):
    known = ["ba" + "na" * k + "da" * j for k in range(1, 12) for j in range(6)]
    rows = [(i, " ".join(known[i % 40:] + known[:i % 40]), True) for i in range(60)] + [(100, "banadana", False), (101, "xq7%" * 75, False)]
    out = {r.doc_id: r.score for r in lm_scoring.score_texts(
        spark.createDataFrame(rows, "doc_id bigint, text string, training boolean"), "training").collect()}
    assert out[101] < out[100] - 100


def test_weights_are_fitted_on_all_training_tokens(spark, monkeypatch):
    """Scores follow from exact counts of all training texts, also when these fill several spans."""
    monkeypatch.setattr(lm_scoring, "SPAN_BYTES", 20_000)
    rng = np.random.default_rng(5)
    texts = ["the cat sat on the mat"] * 1500 + [" ".join(f"w{i}" for i in rng.integers(0, 40, 6)) for _ in range(1500)]
    own = [tokens(text) for text in texts]
    counts = Counter(tuple(([None] + t)[max(0, i - k): i + 1]) for t in own for i in range(1, len(t) + 1) for k in range(3) if k <= i)
    counts[(None,)] = len(texts)
    rounded = lambda gram: float(lm_scoring._COUNTS[lm_scoring._levels(np.array([counts[gram]]))[0]])

    def columns(text):
        padded = [None] + text
        for i in range(1, len(padded)):
            grams = [tuple(padded[i - k: i + 1]) if k <= i else () for k in range(3)]
            yield [rounded(g) if g else 0 for g in grams] + [0] + [rounded(g[:-1]) if g else 0 for g in grams[1:]]

    total, distinct = sum(map(len, own)), len({w for t in own for w in t})
    alone = lambda count: (count + 0.5) / (total + 0.5 * (distinct + 1))
    found = np.array([c for text in own for c in columns(text)]).T
    less = np.maximum(found - 1, 0)
    weights = lm_scoring.fit_weights(less, alone(less[0]), np.ones(found.shape[1]))
    chance = (1 - (distinct - 0.5) / (total + distinct)) * alone(found[0])
    for k in (1, 2):
        weight = weights[k][lm_scoring._levels(found[3 + k])]
        chance = weight * np.minimum(found[k] / np.maximum(found[3 + k], 1), 1) + (1 - weight) * chance
    want = np.bincount(np.repeat(np.arange(len(own)), [len(t) for t in own]), np.log10(chance))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "true AS training")
    got = np.array([r.score for r in lm_scoring.score_texts(docs, "training").orderBy("doc_id").collect()])
    assert np.median(np.abs(got - want)) < 1e-6 and np.abs(got - want).mean() < 0.01
