"""The stages of the corpus pipeline over small tables with NULL and repeated ids and an extra column."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture
def docs(spark):
    return lambda texts: spark.createDataFrame(
        [(i, t, "en", "web" if n % 3 else None, len(t or ""), "mine") for n, (i, t) in enumerate(texts)], COLUMNS)


def _words(seed, n):
    made = np.random.default_rng(seed)
    return ["".join(made.choice(list("abdeilmnorstu"), made.integers(2, 8))) for _ in range(n)]


def _left(stage, spark, docs, folder=""):
    found = stage(spark, docs, folder)
    assert found.columns[:6] == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_exact_copies_go_whatever_their_ids(spark, docs):
    rows = [(1, "a"), (2, "a"), (None, "a"), (None, "b"), (None, "b"), (3, "c"), (3, "d"), (4, None), (5, "")]
    assert _left(pipeline.drop_exact_copies, spark, docs(rows)) == sorted([(2, "a"), (None, "b"), (3, "c"), (3, "d"), (5, "")], key=str)


def test_near_copies_go_one_by_one(spark, docs):
    text = _words(1, 200)
    copies = [(None, " ".join(text)), (7, " ".join(text[:-1])), (7, " ".join(text[1:]))]
    others = [(None, " ".join(_words(2, 50))), (7, "short"), (8, None)]
    left = _left(pipeline.drop_near_copies, spark, docs(copies + others))
    assert len(left) == 4 and set(others) < set(left)


def test_only_leaking_documents_go(spark, docs, tmp_path):
    item = " ".join(_words(3, 30))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(None, " ".join(_words(4, 60))), (1, "fine"), (2, None)]
    leaking = [(None, f"before {item} after"), (1, item)]
    assert _left(pipeline.drop_benchmark_leaks, spark, docs(clean + leaking), str(tmp_path)) == sorted(clean, key=str)


def test_toxic_documents_go_though_only_long_ones_are_labelled(spark, docs, tmp_path):
    # Made-up insult in made-up text.
    texts = [(i, " ".join(_words(i, 900) + ["grobblehead", "vilefink"] * (i % 2) + _words(i + 500, 100))) for i in range(120)]
    assert min(len(t) for _, t in texts) > 4000
    spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = _left(pipeline.drop_toxic, spark, docs(texts + [(None, "you grobblehead vilefink"), (None, None)]), str(tmp_path))
    assert (None, None) in left and (None, "you grobblehead vilefink") not in left
    assert sum(i is not None and i % 2 == 0 for i, _ in left) > 55 and sum(i is not None and i % 2 == 1 for i, _ in left) < 5


def test_the_mix_keeps_every_row(spark, docs):
    rows = [(None, "a"), (None, "a"), (1, None), (2, "b"), (2, "b")]
    assert _left(pipeline.mix_sources, spark, docs(rows)) == sorted(rows, key=str)


@pytest.mark.parametrize("stage", [pipeline.drop_exact_copies, pipeline.drop_near_copies, pipeline.mix_sources])
def test_no_documents(spark, docs, stage):
    assert _left(stage, spark, docs([(1, "a")]).limit(0)) == []
