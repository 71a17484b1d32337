"""Language identification with a bidirectional gated recurrent network over bytes.

One recurrent layer reads a text's UTF-8 bytes forwards and one backwards; at every
position their states give a probability for each language.  A document's
probabilities are the average over its positions, so mixed texts get mixed scores.
Texts are read in pieces of ``PIECE`` bytes, side by side and over their whole
length, so the longest document needs no more steps than a short one.

The network is trained here with numpy, by backpropagation through time, on one
excerpt of up to ``FIT_CHARS`` characters from at most ``FIT_ROWS`` documents of each
language.

A text that is NULL or has no letter is ``und`` with score 0, as is every text when
no labelled text was given to learn from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import labelled_sample
from sluice.llm.wordhash import text_blocks
from sluice.session import ship_package

UNKNOWN = "und"
FIT_ROWS = 256
FIT_CHARS = 400
FIT_STEPS = 300
FIT_BATCH = 256
FIT_LENGTH = 48
STATES = 8
PIECE = 128
PIECES_AT_ONCE = 2048
BLOCK_BYTES = 1_000_000
PAD = 256


def _squash(x: np.ndarray) -> np.ndarray:
    """Softsign in place: a cheap S-curve from -1 to 1, with the slope ``(1 - |y|) ** 2`` at the value ``y``."""
    x /= np.abs(x) + 1
    return x


def _new_layer(rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Weights for the update gate, the reset gate and the candidate, one below the other; the input is a table over bytes."""
    return {"inputs": rng.normal(0, 0.5, (3 * STATES, PAD + 1)).astype(np.float32),
            "states": rng.normal(0, 0.5, (3 * STATES, STATES)).astype(np.float32)}


def _run(layer: dict, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States (positions x states x texts) for ``codes`` (positions x texts), and what backpropagation needs."""
    h = np.zeros((STATES, codes.shape[1]), np.float32)
    states, trace = np.empty((len(codes), STATES, codes.shape[1]), np.float32), []
    for t, code in enumerate(codes):
        x, past = layer["inputs"].take(code, 1, mode="clip"), layer["states"] @ h
        gates = _squash(x[:2 * STATES] + past[:2 * STATES])
        gates += 1
        gates *= 0.5
        update, reset = gates[:STATES], gates[STATES:]
        new = _squash(x[2 * STATES:] + reset * past[2 * STATES:])
        if keep:
            trace.append((h, update, reset, new, past[2 * STATES:]))
        h = np.add(h, update * (new - h), out=states[t])
    return states, trace


def _back(layer: dict, codes: np.ndarray, trace: list, into_states: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of a layer's weights, from the loss's gradient at each of its states."""
    carried, inputs = np.zeros_like(into_states[0]), np.empty((3 * STATES, *codes.shape), np.float32)
    states = np.zeros_like(layer["states"])
    gate_slope = lambda g: 0.5 * (1 - np.abs(2 * g - 1)) ** 2
    for t in range(len(codes) - 1, -1, -1):
        h, update, reset, new, past = trace[t]
        up = into_states[t] + carried
        d_new = up * update * (1 - np.abs(new)) ** 2
        d_gates = np.concatenate([up * (new - h) * gate_slope(update), d_new * past * gate_slope(reset)])
        d_past = np.concatenate([d_gates, d_new * reset])
        states += d_past @ h.T
        inputs[:, t] = np.concatenate([d_gates, d_new])
        carried = up * (1 - update) + layer["states"].T @ d_past
    flat = codes.ravel()
    return {"states": states, "inputs": np.stack([np.bincount(flat, row.ravel(), PAD + 1) for row in inputs])}


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the middle axis (positions x languages x texts)."""
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(texts: list[str], languages: list[str], seed: int = 5) -> dict:
    """Train on excerpts and their languages; the model names its languages in sorted order."""
    names = sorted(set(languages))
    model = {"languages": names}
    encoded = [(t.encode(), names.index(n)) for t, n in zip(texts, languages, strict=True) if t]
    if not encoded:
        return {"languages": []}
    rng = np.random.default_rng(seed)
    by_name = [[b for b, n in encoded if n == k] for k in range(len(names))]
    model |= {"forward": _new_layer(rng), "backward": _new_layer(rng),
              "out": {"weights": rng.normal(0, 0.3, (len(names), 2 * STATES)).astype(np.float32),
                      "bias": np.zeros((len(names), 1), np.float32)}}
    present = [k for k, own in enumerate(by_name) if own]
    moments: dict = {}
    for step in range(1, FIT_STEPS + 1):
        target = rng.choice(present, FIT_BATCH)
        codes = np.full((FIT_LENGTH, FIT_BATCH), PAD)
        for i, k in enumerate(target):
            body = by_name[k][rng.integers(len(by_name[k]))]
            at = rng.integers(max(1, len(body) - FIT_LENGTH + 1))
            piece = np.frombuffer(body[at: at + FIT_LENGTH], np.uint8)
            codes[: len(piece), i] = piece
        ahead, ahead_trace = _run(model["forward"], codes, keep=True)
        behind, behind_trace = _run(model["backward"], codes[::-1], keep=True)
        both = np.concatenate([ahead, behind[::-1]], 1)
        error = _softmax(model["out"]["weights"] @ both + model["out"]["bias"])
        error[:, target, np.arange(FIT_BATCH)] -= 1
        error *= (codes != PAD)[:, None] / np.float32(codes.size)
        into = model["out"]["weights"].T @ error
        slopes = {"out": {"weights": np.tensordot(error, both, ((0, 2), (0, 2))), "bias": error.sum((0, 2))[:, None]},
                  "forward": _back(model["forward"], codes, ahead_trace, into[:, :STATES]),
                  "backward": _back(model["backward"], codes[::-1], behind_trace, into[::-1, STATES:])}
        for part, own in slopes.items():
            for name, slope in own.items():  # Adam
                mean, square = moments.get((part, name), (0.0, 0.0))
                mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
                moments[part, name] = mean, square
                model[part][name] -= (0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return model


def position_probabilities(model: dict, codes: np.ndarray) -> np.ndarray:
    """Probabilities (positions x languages x pieces) at every position of ``codes`` (positions x pieces)."""
    ahead, _ = _run(model["forward"], codes)
    behind, _ = _run(model["backward"], codes[::-1])
    weights = model["out"]["weights"]
    return _softmax(weights[:, :STATES] @ ahead + weights[:, STATES:] @ behind[::-1] + model["out"]["bias"])


def block_probabilities(model: dict, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Average probabilities of every row of a block; a row without bytes has zeros."""
    lengths = np.diff(offsets)
    totals = np.zeros((len(lengths), len(model["languages"])))
    counts = -(-lengths // PIECE)
    row = np.repeat(np.arange(len(lengths)), counts)
    begin = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * PIECE
    size = np.minimum(PIECE, offsets[row + 1] - begin)
    order = np.argsort(-size, kind="stable")
    for part in np.array_split(order, max(1, -(-len(order) // PIECES_AT_ONCE))) if len(order) else []:
        steps = np.arange(size[part].max())[:, None]
        inside = steps < size[part]
        codes = np.where(inside, data[np.minimum(begin[part] + steps, len(data) - 1)], PAD)
        chances = position_probabilities(model, codes)
        chances *= inside[:, None]
        np.add.at(totals, row[part], chances.sum(0).T)
    return totals / np.maximum(lengths, 1)[:, None]


def fit_labelled(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> dict:
    """Fit on excerpts from a bounded sample of the documents with a language."""
    length = F.char_length(text_col)
    begin = F.pmod(F.xxhash64(F.col(id_col), F.lit(1)), F.greatest(F.lit(1), length - FIT_CHARS)) + 1
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.substring(text_col, begin.cast("int"), F.lit(FIT_CHARS)).alias("text"))
    sample = labelled_sample(rows, "lang", "id", FIT_ROWS).orderBy("id", "text").toPandas()
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def identify(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the average probability of that language."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd
        model = shared.value
        column = pa.array(texts, pa.string(), from_pandas=True)
        chances = np.concatenate([np.zeros((0, len(model["languages"])))] + [
            block_probabilities(model, data, offsets) for _, data, offsets in text_blocks(column, BLOCK_BYTES)])
        best = chances.argmax(1)
        return pd.DataFrame({"lang_pred": np.array(model["languages"], dtype=object)[best], "score": chances.max(1)})

    if not model["languages"]:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", predict(F.col(text_col)))
    return found.withColumns({
        "lang_pred": F.when(has_letter, F.col("_found.lang_pred")).otherwise(F.lit(UNKNOWN)),
        "score": F.when(has_letter, F.least(F.col("_found.score"), F.lit(1.0))).otherwise(F.lit(0.0))}).drop("_found")
