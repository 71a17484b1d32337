"""Fingerprints against the exact weighted Jaccard similarity of word counts."""

from __future__ import annotations

import io
import random
from collections import Counter
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from sluice.llm import fingerprints as fp


def _prints(spark, texts):
    rows = fp.with_fingerprints(spark.createDataFrame(list(enumerate(texts)), "i int, text string")).collect()
    return [r["fingerprint"] for r in sorted(rows)]


def _equal_draws(a, b):
    return sum(a[i:i + fp.MARK] == b[i:i + fp.MARK] for i in range(0, len(a), fp.MARK)) / fp.SAMPLES


def test_equal_draws_estimate_weighted_similarity(spark):
    made = random.Random(3)
    texts, exact = [], []
    for k in range(300):
        words = [f"{k}w{made.randrange(60)}" for _ in range(made.randrange(5, 300))]
        other = made.sample(words, len(words) // 2) + [f"{k}v{made.randrange(60)}" for _ in range(made.randrange(100))]
        a, b = Counter(words), Counter(other)
        texts += [" ".join(words), " ".join(other)]
        exact.append((a & b).total() / (a | b).total())
    found = _prints(spark, texts)
    errors = [_equal_draws(a, b) - e for a, b, e in zip(found[::2], found[1::2], exact, strict=True)]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert sum(e * e for e in errors) / len(errors) < 0.25 / fp.SAMPLES * 1.3


def test_texts_of_few_words_are_compared_without_bias(spark):
    # Two of four words are shared, and "a" three times out of five.
    found = _prints(spark, [t for k in range(400) for t in (f"a{k} b{k} c{k}", f"b{k} c{k} d{k}", f"a{k} " * 3, f"a{k} " * 5)])
    shared = [_equal_draws(a, b) for a, b in zip(found[::2], found[1::2], strict=True)]
    assert abs(sum(shared[::2]) / 400 - 0.5) < 0.015
    assert abs(sum(shared[1::2]) / 400 - 0.6) < 0.015


def test_fingerprints_are_made_by_dataframe_operations_alone(spark):
    plan = io.StringIO()
    with redirect_stdout(plan):
        fp.with_fingerprints(spark.createDataFrame([("a b",)], "text string")).explain()
    assert "Project" in plan.getvalue()
    assert "Python" not in plan.getvalue()


def test_order_case_and_neighbours_do_not_matter(spark):
    one, two, three = _prints(spark, ["a b  b c", "B\tc a b", "a b b c d"])
    assert one == two != three
    assert _prints(spark, ["x " * 100_000, "a b b c"])[1] == one


def test_rows_keep_their_columns_and_odd_texts_have_results(spark):
    rows = [(1, None, "x"), (2, "", None), (None, " \n\t", "x"), (4, "word", "y"), (4, "word", "y"), (5, "wörd " * 50_000, "z")]
    found = fp.with_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, score string")).select(
        "*", fp.likeness(F.col("fingerprint"), F.lit(fp.NO_WORDS)).alias("none"), fp.likeness(F.col("fingerprint"), F.col("fingerprint")).alias("self")).collect()
    assert [tuple(r)[:3] for r in found] == rows
    assert [r["none"] for r in found] == [1, 1, 1, 0, 0, 0] and {r["self"] for r in found} == {1.0}
    assert found[3]["fingerprint"] == found[4]["fingerprint"]


def test_no_rows(spark):
    assert fp.with_fingerprints(spark.createDataFrame([], "text string")).count() == 0
