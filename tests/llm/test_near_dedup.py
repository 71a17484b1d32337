"""Near duplicates against comparisons of all pairs, and the components of chains."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.llm import near_dedup, queries
from sluice.llm.components import components
from sluice.llm.superminhash import signatures
from sluice.session import BATCH_BYTES


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if len(words) >= size else frozenset(
        {tuple(words)} - {()})


def all_pairs(texts, size):
    """Components by comparing every pair of different sets that share a shingle."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders = {}
    for i, s in sets.items():
        for g in s:
            holders.setdefault(g, []).append(i)
    for i, s in sets.items():
        for j, n in Counter(j for g in s for j in holders[g] if j > i).items():
            if 100 * n >= 80 * (len(s) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_components_match_all_pairs(spark, folder, request):
    tables = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicates(spark, tables).collect()}
    assert got == all_pairs(texts, 2)


def test_a_large_group_of_edited_copies_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 50)
    rng = random.Random(3)
    base = [f"w{rng.randrange(5000)}" for _ in range(120)]
    texts = {}
    for i in range(400):
        copy = [f"x{rng.randrange(10**6)}" if rng.random() < rng.choice((0.01, 0.05, 0.08)) else w for w in base]
        texts[i + 10] = " ".join(copy)
    texts |= {1: None, 2: "", 3: "one", 4: "ONE", 5: "one two", 6: " ".join(base * 500)}
    docs = spark.createDataFrame([*texts.items(), (None, "one")], "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, shingle_words=2).collect()}
    assert got.pop(None) == (1, None) and got == all_pairs(texts, 2)
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_end_in_their_smallest_node(spark):
    order = list(range(1, 200))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:], strict=False)) + [(500, 501), (501, 501), (502, 501)], "a long, b long")
    got = dict(map(tuple, components(links).collect()))
    assert got == {**dict.fromkeys(range(2, 200), 1), 501: 500, 502: 500}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(4)
    errors = []
    for size in (20, 300):
        for _ in range(30):
            items = np.unique(rng.integers(0, 2**62, size * 12 // 10).astype(np.uint64))
            a, b = items[: size], items[len(items) - size:]
            s = signatures([a, b, np.zeros(0, np.uint64)], 240)
            errors.append((s[0] == s[1]).mean() - len(np.intersect1d(a, b)) / len(np.union1d(a, b)))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.04


def test_long_texts_reach_python_in_small_batches(spark):
    near_dedup.near_duplicates(spark.createDataFrame([(1, "a b c")], "doc_id long, text string"))
    long = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))

    def size(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["bytes"])

    assert long.mapInArrow(size, "bytes long").agg(F.max("bytes")).first()[0] <= BATCH_BYTES + 10_000
