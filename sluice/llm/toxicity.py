"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams, each with an embedding, so a misspelt
or inflected word shares most of its vectors with the word it comes from.  The
embeddings of a passage are averaged and a linear layer with softmax gives the
probability of the toxic class; embeddings and layer are trained together.

A document is as toxic as its most toxic passage of ``WINDOW`` words.  Otherwise a
few words would vanish in the average of a long text.  Training works the same
way: in every round a document stands for its currently most toxic passage.

The model is fitted on at most ``FIT_ROWS`` labelled documents of each class, short or
long.  All documents are scored over their
whole text.  A text without words (NULL, empty, punctuation) scores 0.  If the
labels know only one class, every text with words gets that class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import labelled_sample
from sluice.llm.wordhash import text_blocks
from sluice.session import bound_batches, ship_package

FIT_ROWS = 800
WINDOW = 16
STEP = 8
BUCKETS = 1 << 18
DIMENSIONS = 8
GRAMS = (3, 4, 5, 6)
ROUNDS = 120
SCORED_BYTES = 500_000  # scoring takes about 60 times as much memory

# Letters, digits and everything beyond ASCII belong to words; the rest separates them.
_CODES = np.full(256, 32, dtype=np.uint8)
_CODES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]
_CODES[65:91] = np.arange(97, 123)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """``(positions, buckets)`` for each n-gram length, the words' starts, and each row's first word.

    An n-gram lies in one word and may take in the separators around it.
    """
    rows = len(offsets) - 1
    text = np.full(len(data) + rows + 1, 32, dtype=np.uint8)
    places = np.arange(len(data)) + np.repeat(np.arange(1, rows + 1), np.diff(offsets))
    text[places] = _CODES[data]
    gap = text == 32
    starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    first = np.searchsorted(starts, offsets + np.arange(rows + 1))
    codes = text.astype(np.uint32)
    hashes, inner = codes.copy(), np.zeros(len(text), dtype=bool)
    found = []
    for n in range(2, GRAMS[-1] + 1):
        size = max(0, len(text) - n + 1)
        hashes = hashes[:size] * np.uint32(0x01000193) + codes[n - 1:]
        inner = inner[:size] | gap[n - 2: n - 2 + size] if n > 2 else np.zeros(size, dtype=bool)
        if n in GRAMS:
            at = np.flatnonzero(~inner)
            mixed = hashes[at] * np.uint32(0x9E3779B1)
            found.append((at, (mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS)))
    return found, starts, first


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's first word, the word after its last, and its row; a row with words has at least one."""
    words = np.diff(first)
    counts = np.where(words > 0, np.maximum(1, -(-(words - WINDOW) // STEP) + 1), 0)
    row = np.repeat(np.arange(len(words)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = first[row] + nth * STEP
    return begin, np.minimum(begin + WINDOW, first[row + 1]), row


def score_block(model: dict, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of the toxic class for every row of a block."""
    grams, starts, first = _grams(data, offsets)
    scores = np.zeros(len(offsets) - 1)
    begin, end, row = _windows(first)
    if not len(row):
        return scores
    edges = np.append(starts - 1, len(data) + len(offsets))
    total, count = np.zeros(len(row)), np.zeros(len(row))
    for at, bucket in grams:
        sums = np.concatenate([[0.0], np.cumsum(model["table"][bucket], dtype=np.float64)])
        low, high = np.searchsorted(at, edges[begin]), np.searchsorted(at, edges[end])
        total += sums[high] - sums[low]
        count += high - low
    logit = total / np.maximum(count, 1) + model["bias"]
    np.maximum.at(scores, row, 1 / (1 + np.exp(-np.clip(logit, -30, 30))))
    return scores


def fit(texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> dict:
    """Train on texts and 0/1 labels; the model's ``table`` holds what each n-gram adds to the logit."""
    if len(set(toxic.tolist())) < 2:
        sure = 30.0 if len(toxic) and toxic[0] else -30.0
        return {"table": np.zeros(BUCKETS, np.float32), "bias": sure}
    parts, sizes, owner = [], [], []  # n-grams of every window block by block, their numbers, and the document of each window
    for start, data, offsets in text_blocks(texts):
        grams, starts, first = _grams(data, offsets)
        begin, end, row = _windows(first)
        edges = np.append(starts - 1, len(data) + len(offsets))
        bounds = [(bucket, np.searchsorted(at, edges[begin]), np.searchsorted(at, edges[end])) for at, bucket in grams]
        bags = [b[lo[i]: hi[i]] for i in range(len(row)) for b, lo, hi in bounds]
        parts.append(np.concatenate(bags) if bags else np.zeros(0, np.uint32))
        sizes.append(sum(hi - lo for _, lo, hi in bounds))
        owner.append(row + start)
    owner, sizes = np.concatenate(owner), np.concatenate(sizes)
    items, ends = np.empty(sizes.sum(), np.uint32), np.cumsum(sizes)
    heads, filled = ends - sizes, 0
    while parts:  # one by one, as all of them twice would take the most memory here
        part = parts.pop(0)
        items[filled: filled + len(part)] = part
        filled += len(part)
    docs, first_window = np.unique(owner, return_index=True)
    target = toxic[docs].astype(np.float64)
    weight = np.where(target == 1, 0.5 / max(target.sum(), 1), 0.5 / max((1 - target).sum(), 1)) * len(docs)

    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    seen, seen_layer, seen_bias = np.full(BUCKETS, 1e-8), np.full((DIMENSIONS, 2), 1e-8), np.full(2, 1e-8)
    for step in range(ROUNDS):
        if step % 8 == 0:
            adds = (embed @ (layer[:, 1] - layer[:, 0])).astype(np.float32)
            logits = np.concatenate([
                np.add.reduceat(adds[items[heads[i]: ends[min(i + 5000, len(ends)) - 1]]], heads[i: i + 5000] - heads[i])
                for i in range(0, len(heads), 5000)]) / sizes
            order = np.lexsort((-logits if step else rng.random(len(owner)), owner))
            chosen = order[first_window]
            picked = np.concatenate([items[heads[i]: ends[i]] for i in chosen])
            bag = np.repeat(np.arange(len(chosen)), sizes[chosen])
            used, inverse = np.unique(picked, return_inverse=True)
        mean = np.stack([np.bincount(bag, embed[picked, d], len(chosen)) for d in range(DIMENSIONS)], 1) / sizes[chosen, None]
        out = mean @ layer + bias
        out = np.exp(out - out.max(1, keepdims=True))
        error = (out / out.sum(1, keepdims=True) - np.stack([1 - target, target], 1)) * weight[:, None] / len(docs)
        back = error @ layer.T / sizes[chosen, None]
        grad = np.stack([np.bincount(inverse, back[bag, d], len(used)) for d in range(DIMENSIONS)], 1)
        for value, slope, past in ((layer, mean.T @ error, seen_layer), (bias, error.sum(0), seen_bias)):
            past += slope ** 2
            value -= 0.1 * slope / np.sqrt(past)
        seen[used] += (grad ** 2).mean(1)
        # Frequent n-grams of real signal keep a large step; one-off n-grams move little.
        embed[used] -= 0.5 * grad / (np.sqrt(seen[used]) + 1e-4)[:, None]
    return {"table": (embed @ (layer[:, 1] - layer[:, 0])).astype(np.float32), "bias": float(bias[1] - bias[0])}


def fit_labelled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> dict:
    """Fit on a bounded sample of the documents that ``labels`` marks 0 or 1.

    The sample is drawn from ids and labels alone, and only its own texts are read.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(
        F.max(label_col).cast("int").alias("toxic"))
    drawn = labelled_sample(docs.select(F.col(id_col).alias("id")).join(marks, "id"), "toxic", "id", FIT_ROWS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
    sample = texts.groupBy("id", "toxic").agg(F.min("text").alias("text")).orderBy("id").toPandas()
    return fit(pa.array(sample["text"], pa.string()), sample["toxic"].to_numpy(dtype=np.int64))


def score_documents(docs: DataFrame, model: dict, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the probability ``out`` that the text is toxic."""
    spark = docs.sparkSession
    ship_package(spark)
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd
        column = pa.array(texts, pa.string(), from_pandas=True)
        parts = [score_block(shared.value, data, offsets) for _, data, offsets in text_blocks(column, SCORED_BYTES)]
        return pd.Series(np.concatenate(parts) if parts else [])

    return docs.withColumn(out, score(F.col(text_col)))
