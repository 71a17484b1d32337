"""Score texts with word n-gram counts that live in a log-frequency Bloom filter.

All runs of one to ``WORDS`` words in the training texts are counted.  A word's
probability mixes its share of the tokens with its shares after the one and the two
words before it.  How much each share counts depends on how often its context occurred,
and is fitted on all tokens of the training texts, whose own occurrences are taken off the counts.

Words that training never saw are told apart by a spelling model.  It reads them as
letters (UTF-8 bytes): the probability of each letter, and of the word's end, depends on
up to ``ORDER - 1`` letters before it in the word.  All new words together have one share of
the probability, the share of new words in training, and the spelling model divides it among
them.  So the probabilities of all words add up to 1, and junk scores far below rare words.

Counts of both kinds of n-grams are rounded down to levels, ``STEPS`` for each doubling.
An n-gram of level ``q`` is entered ``q`` times, once with each level up to its own, and
a count is read back by probing level after level until one is absent.  Every n-gram belongs
to one part of the filter, and each part is as large as its entries need.  Texts are dealt into
spans, and a span sends each of its n-grams once to the part that it belongs to.  The task of a
part fills it with the counts of all spans and answers each with the levels it reads.  So
time grows with the corpus in proportion, while the memory of a worker and the rate
of false hits stay as they are.  The spelling model's parts are broadcast in groups of bounded size.

For comparison, ``base_score`` is the log10 probability under smoothed exact word counts.

Words are runs of characters other than space and ``\\x09-\\x0D``, with ``A-Z`` in lower
case; each text ends with one further token.  NULL is an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import written
from sluice.llm.wordhash import mix, text_blocks, words
from sluice.session import fresh_dir, ship_package

ORDER = 5
WORD_BLOCK_BYTES = 400_000
WORDS = 3
SPAN_BYTES = 5_000_000  # text that is looked up at once; the filter has as many parts as there are spans
READ_GRAMS = 500_000
PART_GRAMS = 2_000_000
GROUP_BYTES = 32_000_000
BITS_PER_ENTRY = 12
PROBES = 4
STEPS = 2
SMOOTHING = 2.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", "abcdefghijklmnopqrstuvwxyz     "
_SEED = np.uint64(0x9E3779B97F4A7C15)
_BOUNDARY = np.uint64(0x5851F42D4C957F2D)  # stands before and after every text
_MARK_BYTES = 6
_LOWER_HALF = np.uint64(0xFFFFFFFF)
_LOW, _HIGH = (np.ceil(2.0 ** (np.arange(k, 128 + k) / STEPS)) for k in (-1, 0))
_COUNTS = np.where(_HIGH > _LOW, (_LOW + _HIGH - 1) / 2, _HIGH - 1).astype(np.float32)  # the middle of each level
_COUNTS[:2] = 0, 1
_BIT = np.uint8(128) >> np.arange(8, dtype=np.uint8)


def vocabulary(docs: DataFrame, text_col: str) -> DataFrame:
    """Every ``word`` of ``docs`` with its ``count``."""
    tokens = F.split(F.translate(F.coalesce(F.col(text_col), F.lit("")), _UPPER, _LOWER), " ")
    return docs.select(F.explode(tokens).alias("word")).where("word <> ''").groupBy("word").agg(F.count("*").alias("count"))


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of words: ``(first word, n-grams, symbols before, word)``, one column per letter or end of a word.

    Row ``k`` has the n-grams that end there and take in ``k`` symbols before; they
    exist up to the word's beginning, which counts as one symbol.
    """
    for row, data, offsets in text_blocks(texts, WORD_BLOCK_BYTES):
        count = len(offsets) - 1
        word = np.repeat(np.arange(count), np.diff(offsets) + 1)
        begin = offsets[:-1] + np.arange(count)
        place = np.arange(1, len(word) + 1)
        codes = np.full(len(word) + 1, 32, dtype=np.uint64)
        codes[np.arange(len(data)) + np.repeat(np.arange(1, count + 1), np.diff(offsets))] = data
        grams = np.zeros((ORDER, len(word)), np.uint64)
        for k in range(ORDER):
            grams[k] = codes[np.maximum(place - k, 0)] + np.uint64(1) + (grams[k - 1] * np.uint64(257) if k else np.uint64(0))
        yield row, mix(grams), place - begin[word], word


def gram_counts(counted: DataFrame) -> DataFrame:
    """``gram`` and ``count`` over all training words, from their distinct words and counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = batch.column(1).to_numpy()
            for row, grams, before, word in _grams(batch.column(0)):
                valid = np.arange(ORDER)[:, None] <= before
                weight = np.broadcast_to(times[row + word], grams.shape)[valid]
                found, inverse = np.unique(grams[valid], return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.view(np.int64)), pa.array(np.bincount(inverse, weight).astype(np.int64))], ["gram", "count"])

    return counted.select("word", "count").mapInArrow(count, "gram long, count long").groupBy("gram").agg(
        F.sum("count").alias("count"))


def _levels(counts: np.ndarray) -> np.ndarray:
    """The level of every count; 0 for none."""
    return np.where(counts < 1, 0, np.floor(np.log2(np.maximum(counts, 1)) * STEPS + 1e-9) + 1).astype(np.int64)


def _marks(grams: np.ndarray) -> np.ndarray:
    return mix(grams) >> np.uint64(64 - 8 * _MARK_BYTES)


def _parts(marks: np.ndarray, parts: int) -> np.ndarray:
    """The part of the filter that holds each mark; it never decreases along the marks."""
    return ((marks >> np.uint64(8 * _MARK_BYTES - 32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _first_marks(part: np.ndarray, parts: int) -> np.ndarray:
    """The lowest mark that each part may hold."""
    return (-(-(part << 32) // parts)).astype(np.uint64) << np.uint64(8 * _MARK_BYTES - 32)


def _sorted(marks: np.ndarray) -> np.ndarray:
    """The order that puts marks of a part, and nearly all equal ones, side by side.

    Each mark's place is packed below its leading bits, as numbers sort several times faster than their places.
    """
    width = len(marks).bit_length()
    packed = marks >> np.uint64(max(0, 8 * _MARK_BYTES + width - 64)) << np.uint64(width)
    packed |= np.arange(len(marks), dtype=np.uint64)
    packed.sort()
    packed &= np.uint64((1 << width) - 1)
    return packed.astype(np.uint32) if width <= 32 else packed


def _drawn(marks: np.ndarray, level: int) -> np.ndarray:
    """Where an entry's first place is in its part: the upper 32 bits are a fraction of the part's size."""
    return mix(marks + np.uint64(1) + np.full(1, level, np.uint64) * _SEED)


def _next(drawn: np.ndarray) -> np.ndarray:
    """An entry's next place: the lower 32 bits stay the same and say how far it is away."""
    return drawn + (drawn << np.uint64(32) | np.uint64(1 << 32))


def _place(drawn: np.ndarray, bits: int) -> np.ndarray:
    """The bit that is meant in a part of so many bits (fewer than 2 ** 32)."""
    return ((drawn >> np.uint64(32)) * np.uint64(bits) >> np.uint64(32)).view(np.int64)


def _summed(marks: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct marks in order, and the sums of their counts."""
    order = np.argsort(marks)
    marks = marks[order]
    first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1])[: len(marks)])
    return marks[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _squeezed(data: np.ndarray) -> bytes:
    """The numbers' bytes, first all lowest ones and so on, compressed."""
    planes = data.reshape(len(data), -1).view(np.uint8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _restored(row: bytes, size: int) -> np.ndarray:
    """One line of ``size`` bytes for each number."""
    data = pa.decompress(row[8:], int.from_bytes(row[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T)


def _packed(marks: np.ndarray, counts: np.ndarray, size: int = _MARK_BYTES) -> bytes:
    """The steps between sorted marks of ``size`` bytes, and their counts."""
    steps = np.diff(marks, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)[:, :size]
    return _squeezed(np.hstack([steps, counts.astype(np.int64).view(np.uint8).reshape(-1, 8)]))


def _unpacked(row: bytes, size: int = _MARK_BYTES) -> tuple[np.ndarray, np.ndarray]:
    data = _restored(row, size + 8)
    steps = np.zeros((len(data), 8), np.uint8)
    steps[:, :size] = data[:, :size]
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64), np.ascontiguousarray(data[:, size:]).view(np.int64).ravel()


def _filled(marks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of a part with these distinct marks and their counts."""
    levels = _levels(counts)
    bits = np.zeros(-(-int(levels.sum()) * BITS_PER_ENTRY // 64) * 64, dtype=bool)
    for q in range(1, int(levels.max(initial=0)) + 1):
        marks, levels = marks[levels >= q], levels[levels >= q]
        drawn = _drawn(marks, q)
        for _ in range(PROBES):
            bits[_place(drawn, len(bits))] = True
            drawn = _next(drawn)
    return np.packbits(bits)


def _word_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-grams that end at each token, one row per length; each token's text; and where the words begin and end.

    The first column is the boundary before the first text, and every text ends with
    one.  An n-gram that would begin before its text's boundary is 0.
    """
    hashes, sizes, starts, ends, before = [np.zeros(0, np.uint64)], [], [], [], 0
    for _, data, offsets in text_blocks(texts):
        found = words(data, offsets)
        hashes.append(found.hashes)
        sizes.append(np.diff(found.rows))
        starts.append(found.starts + before)
        ends.append(found.ends + before)
        before += len(data)
    none = np.zeros(0, np.int64)
    sizes, starts, ends = (np.concatenate([none, *each]) for each in (sizes, starts, ends))
    boundaries = np.append(0, np.cumsum(sizes + 1))
    inside = np.ones(boundaries[-1] + 1, dtype=bool)
    inside[boundaries] = False
    grams = np.zeros((WORDS, len(inside)), np.uint64)
    grams[0] = _BOUNDARY
    grams[0, inside] = np.concatenate(hashes)
    for k in range(1, WORDS):
        exists = (grams[k - 1, :-1] != 0) & (inside[:-1] | (k == 1))
        grams[k, 1:] = np.where(exists, mix(grams[k - 1, :-1] * np.uint64(3) + np.uint64(k)) + grams[0, 1:], np.uint64(0))
    return grams, np.repeat(np.arange(len(sizes)), sizes + 1), starts, ends


def build_filter(counts: DataFrame) -> dict:
    """The filter of all ``gram`` and ``count``, broadcast in groups of parts."""
    spark = counts.sparkSession
    parts = max(1, -(-counts.count() // PART_GRAMS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, times = _summed(_marks(batch.column(0).to_numpy().view(np.uint64)), batch.column(1).to_numpy())
            of = _parts(marks, parts)
            cuts = np.flatnonzero(np.diff(of, prepend=-1, append=parts))
            rows = [_packed(marks[a:b], times[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(of[cuts[:-1]]), pa.array(rows, pa.binary())], ["part", "grams"])

    def fill(group: pa.Table) -> pa.Table:
        marks, times = map(np.concatenate, zip(*(_unpacked(row.as_py()) for row in group["grams"]), strict=True))
        return pa.table({"part": [group["part"][0].as_py()], "bits": [_filled(*_summed(marks, times)).tobytes()]})

    packed = counts.select("gram", "count").mapInArrow(pack, "part long, grams binary")
    filled = written(packed.groupBy("part").applyInArrow(fill, "part long, bits binary"), "ngram-filter")
    sizes = np.zeros(parts, np.int64)
    for row in filled.select("part", F.octet_length("bits").alias("bytes")).collect():
        sizes[row["part"]] = row["bytes"]
    groups, first = [], 0
    while first < parts:
        starts = np.append(0, np.cumsum(sizes[first:]))
        last = first + max(1, int(np.searchsorted(starts, GROUP_BYTES, side="right")) - 1)
        bits = np.zeros(starts[last - first], np.uint8)
        for row in filled.where(F.col("part").between(first, last - 1)).toLocalIterator():
            start = starts[row["part"] - first]
            bits[start: start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
        groups.append((first, last, spark.sparkContext.broadcast((starts[: last - first], sizes[first:last], bits))))
        first = last
    return {"parts": parts, "groups": groups}


def _read_levels(marks: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Levels of distinct marks, all of the part with these bits."""
    levels, open_ = np.zeros(len(marks), np.int8), np.arange(len(marks))
    for level in range(1, len(_COUNTS) if len(bits) else 0):
        drawn, at = _drawn(marks, level), None
        for _ in range(PROBES):
            place = _place(drawn, 8 * len(bits))
            hit = np.flatnonzero(bits[place >> 3] & _BIT[place & 7])
            drawn, at = _next(drawn[hit]), hit if at is None else at[hit]
        if not len(at):
            break
        marks, open_ = marks[at], open_[at]
        levels[open_] = level
    return levels


def read_counts(table: dict, grams: np.ndarray) -> np.ndarray:
    """Counts of n-grams as the filter remembers them: the middle of their level."""
    marks, found = _marks(grams), np.zeros(len(grams), np.int8)
    order = _sorted(marks)
    marks = marks[order]  # those of one part are now side by side
    for first, last, shared in table["groups"]:
        cuts = np.searchsorted(marks, _first_marks(np.arange(first, last + 1), table["parts"])).tolist()
        for begin, end, start, size in zip(cuts[:-1], cuts[1:], *(x.tolist() for x in shared.value[:2]), strict=True):
            bits = shared.value[2][start: start + size]
            for a in range(begin, end, READ_GRAMS):
                b = min(end, a + READ_GRAMS)
                new = np.append(True, marks[a + 1: b] != marks[a: b - 1])
                found[order[a:b]] = _read_levels(marks[a:b][new], bits)[np.cumsum(new) - 1]
        if len(table["groups"]) > 1:
            bits = None
            vars(shared).pop("_value", None)  # a worker holds one group at a time
    return _COUNTS[found]


def word_scores(model: dict, texts: pa.Array) -> np.ndarray:
    """Log10 probability of every word of ``texts``, its end included."""
    scores = np.zeros(len(texts))
    for row, grams, before, word in _grams(texts):
        valid = np.arange(ORDER)[:, None] <= before
        distinct, inverse = np.unique(grams[valid], return_inverse=True)
        counts = np.zeros(grams.shape)
        counts[valid] = read_counts(model["filter"], distinct)[inverse]
        chance = np.full(len(word), 1 / 256)
        for k in range(ORDER):
            # What precedes is the n-gram that ended one symbol earlier, or the word's beginning.
            context = np.roll(counts[k - 1], 1) if k else np.full(len(word), float(model["symbols"]))
            if k == 1:
                context[before == 1] = model["words"]
            known = valid[k] & (context > 0)
            mixed = (np.minimum(counts[k], context) + SMOOTHING * chance) / (context + SMOOTHING)
            chance = np.where(known, mixed, chance)
        scores[row: row + word[-1] + 1] = np.bincount(word, np.log10(chance))
    return scores


def _keys(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part of each longer n-gram, and below it the 32 bits that tell it from others there."""
    grams = grams[grams != 0]
    return (grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32) << np.uint64(32) | grams & _LOWER_HALF


def _cuts(marks: np.ndarray, parts: int, whole: bool) -> np.ndarray:
    """Where each part begins among sorted keys, or among sorted hashes of words, which are kept ``whole``."""
    starts = np.arange(parts + 1, dtype=np.uint64) << np.uint64(32)
    if whole:
        starts = -(-starts.astype(object) // parts) * (1 << 32)
        return np.append(np.searchsorted(marks, starts[:-1].astype(np.uint64)), len(marks))
    return np.searchsorted(marks, starts)


def _column(values: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(values.chunks)


def _levelled(spans: DataFrame, parts: int) -> DataFrame:
    """What the filter knows of every ``span``'s n-grams: ``words`` and ``longer`` are levels, ``counts`` those of words.

    Each row answers for one ``part``, in the order of the marks that the span has there.
    """
    def pack(group: pa.Table) -> pa.Table:
        grams, of, _, _ = _word_grams(_column(group["text"]))
        grams, trained = grams[:, 1:], group["training"].to_numpy()[of]
        words_, times = _summed(grams[0], trained.astype(np.int64))
        # The lowest bit says whether the text is a training text, as sorting numbers alone is fastest.
        longer = _keys(grams[1:], parts) << np.uint64(1) | np.broadcast_to(trained, (WORDS - 1, len(trained)))[grams[1:] != 0]
        longer.sort()
        first = np.flatnonzero(np.append(True, longer[1:] >> np.uint64(1) != longer[:-1] >> np.uint64(1))[: len(longer)])
        often = np.add.reduceat(longer & np.uint64(1), first) if len(first) else longer
        longer = longer[first] >> np.uint64(1)
        cuts, ends = _cuts(words_, parts, True), _cuts(longer, parts, False)
        longer &= _LOWER_HALF
        used = np.flatnonzero((np.diff(cuts) > 0) | (np.diff(ends) > 0))
        cut = lambda marks, counts, cuts, size: pa.array(
            [_packed(marks[cuts[p]: cuts[p + 1]], counts[cuts[p]: cuts[p + 1]], size) for p in used.tolist()], pa.binary())
        return pa.table({"part": used, "span": np.full(len(used), group["span"][0].as_py()),
                         "words": cut(words_, times, cuts.tolist(), 8), "longer": cut(longer, often, ends.tolist(), 4)})

    def answer(group: pa.Table) -> pa.Table:
        answers = {"span": _column(group["span"]), "part": _column(group["part"])}
        for name, size in (("words", 8), ("longer", 4)):
            rows = [_unpacked(row.as_py(), size) for row in group[name]]
            ends = np.cumsum([len(marks) for marks, _ in rows])[:-1]
            marks, places = np.unique(np.concatenate([marks for marks, _ in rows]), return_inverse=True)
            counts = np.bincount(places, np.concatenate([times for _, times in rows]), len(marks)).astype(np.int64)
            levels = _read_levels(marks, _filled(marks[counts > 0], counts[counts > 0]))
            answers[name] = pa.array([_squeezed(each) for each in np.split(levels[places], ends)], pa.binary())
            if name == "words":
                answers["counts"] = pa.array([_squeezed(each) for each in np.split(counts[places], ends)], pa.binary())
        return pa.table(answers)

    packed = spans.groupBy("span").applyInArrow(pack, "part long, span long, words binary, longer binary")
    return packed.groupBy("part").applyInArrow(answer, "span long, part long, words binary, longer binary, counts binary")


def _counts(levels: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: ``(first text, each token's text, levels)``.

    Levels have one column per token: those of its n-grams, then those of their contexts.  A
    context is the n-gram one word shorter that ends one token earlier; a text's end stands before its first word.
    """
    for row, data, offsets in text_blocks(levels, SPAN_BYTES):
        own, ends = data.reshape(-1, WORDS).T, offsets // WORDS
        contexts = np.zeros_like(own)
        contexts[1:, 1:] = own[:-1, :-1]
        contexts[1:, ends[:-1]] = 0
        contexts[1, ends[:-1]] = own[0, ends[1:] - 1]
        yield row, np.repeat(np.arange(len(ends) - 1), np.diff(ends)), np.vstack([own, contexts])


def _alone(counts: np.ndarray, totals: dict) -> np.ndarray:
    """The probability of words that occurred so often, without regard to what precedes."""
    return (counts.astype(np.float64) + 0.5) / (totals["tokens"] + 0.5 * (totals["distinct"] + 1))


def _mixed(counts: np.ndarray, k: int, weights: np.ndarray, chance: np.ndarray) -> np.ndarray:
    weight = weights[_levels(counts[WORDS + k])]
    return weight * np.minimum(counts[k] / np.maximum(counts[WORDS + k], 1), 1) + (1 - weight) * chance


def fit_weights(counts: np.ndarray, chance: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The weight of each longer n-gram's share, by its length and the level of its context's count.

    ``counts`` has a column for each kind of token: the counts of its n-grams, then of their
    contexts.  ``chance`` is the probability of its word alone, and ``times`` how many such tokens there
    are.  The weights make the tokens most likely (expectation maximisation).
    """
    weights = np.zeros((WORDS, len(_COUNTS)))
    for k in range(1, WORDS):
        level = _levels(counts[WORDS + k])
        share = np.minimum(counts[k] / np.maximum(counts[WORDS + k], 1), 1)
        total = np.maximum(np.bincount(level, times, len(_COUNTS)), 1)
        weights[k, 1:] = 0.5
        for _ in range(50):
            part = weights[k][level] * share
            weights[k] = np.bincount(level, times * part / (part + (1 - weights[k][level]) * chance), len(_COUNTS)) / total
            weights[k] = np.minimum(weights[k], 0.999)
        chance = _mixed(counts, k, weights[k], chance)
    return weights


def _fitted(levels: DataFrame, totals: dict) -> np.ndarray:
    """Weights from all tokens of the training texts, as if each had not been counted itself.

    Tokens with the same levels are alike, so only the number of each kind is brought together.  There are
    as many kinds as levels can be combined, however large the corpus is.
    """
    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, found in _counts(batch.column(0)):
                kind = np.zeros(found.shape[1], np.int64)
                for each in found:
                    kind = kind << 8 | each
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(kind, return_counts=True)], ["kind", "times"])

    def fit(found: pa.Table) -> pa.Table:
        kind = found["kind"].to_numpy()
        counts = np.stack([_COUNTS[kind >> 8 * k & 255] for k in reversed(range(2 * WORDS))])
        counts = np.maximum(counts - 1, 0)
        return pa.table({"weights": [fit_weights(counts, _alone(counts[0], totals), found["times"].to_numpy()).ravel()]})

    found = levels.mapInArrow(kinds, "kind long, times long").groupBy("kind").agg(F.sum("times").alias("times"))
    fitted = found.groupBy().applyInArrow(fit, "weights array<double>").first()
    return np.reshape(fitted["weights"] if fitted else np.zeros(WORDS * len(_COUNTS)), (WORDS, -1))


def score_texts(docs: DataFrame, training: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all rows with what the rows where ``training`` is true teach.

    Returns the id, ``training``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` and ``score``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    training = F.col(training)
    known = written(vocabulary(docs.where(training), text_col), "vocabulary")
    seen = known.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("words"), F.count("*").alias("distinct"),
        F.coalesce(F.sum(F.col("count") * (F.octet_length("word") + 1)), F.lit(0)).alias("symbols")).first()
    size = docs.agg(F.count_if(training).alias("texts"), F.count("*").alias("rows"), F.sum(F.octet_length(text_col)).alias("bytes")).first()
    texts = size["texts"]
    tokens = seen["words"] + texts
    # As many of the training tokens were new words when they came as there are distinct words.
    totals = {"tokens": tokens, "distinct": seen["distinct"] + (texts > 0), "new": (seen["distinct"] + 0.5) / (tokens + seen["distinct"] + 1)}
    letters = build_filter(written(gram_counts(known), "letter-ngrams"))
    model = {"filter": letters, "words": seen["words"], "symbols": seen["symbols"]}
    parts = max(1, -(-((size["bytes"] or 0) + size["rows"]) // SPAN_BYTES))
    spans = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_col).alias("text"),
                        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)).alias("span"))

    def look_up(rows: pa.Table, found: pa.Table) -> pa.Table:
        column, found = _column(rows["text"]), found.sort_by("part")
        grams, of, starts, ends = _word_grams(column)
        grams = grams[:, 1:]
        distinct, places = np.unique(grams[0], return_inverse=True)
        longer, at = np.unique(_keys(grams[1:], parts), return_inverse=True)
        read = {name: np.concatenate([_restored(row, size) for row in found[name].to_pylist()])
                for name, size in (("words", 1), ("longer", 1), ("counts", 8))}
        if (len(read["words"]), len(read["longer"])) != (len(distinct), len(longer)):
            raise RuntimeError("the texts changed while they were scored")
        counts = read["counts"].view(np.int64).ravel()[places]
        levels = np.zeros(grams.shape, np.uint8)
        levels[0] = read["words"].ravel()[places]
        levels[1:][grams[1:] != 0] = read["longer"].ravel()[at]
        levels[:, counts == 0] = 0
        # New words, priced by their spelling; without any training text, a text's end is new too.
        new, word = np.zeros(len(of)), grams[0] != _BOUNDARY
        new[~word & (counts == 0)] = np.log10((1 - totals["new"]) * _alone(np.zeros(1), totals))
        unseen = np.flatnonzero(word & (counts == 0))
        if len(unseen):
            _, first, inverse = np.unique(grams[0][unseen], return_index=True, return_inverse=True)
            spans_of = (np.cumsum(word) - 1)[unseen[first]]
            _, data, _ = next(text_blocks(column, 1 << 60))
            spelled = [data[a:b].tobytes().lower() for a, b in zip(starts[spans_of].tolist(), ends[spans_of].tolist(), strict=True)]
            new[unseen] = np.log10(totals["new"]) + np.maximum(word_scores(model, pa.array(spelled, pa.binary())), -290)[inverse]
        n = np.bincount(of, minlength=len(column))
        offsets = np.append(0, np.cumsum(n * WORDS)).astype(np.int32)
        return pa.table({
            "id": _column(rows["id"]), "training": _column(rows["training"]), "n_tokens": n,
            "n_known": np.bincount(of, counts > 0, len(column)).astype(np.int64),
            "base_score": np.bincount(of, np.log10(_alone(counts, totals)), len(column)), "new": np.bincount(of, new, len(column)),
            "levels": pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(offsets), pa.py_buffer(levels.T.tobytes())])})

    of_id = dict(spans.dtypes)["id"]
    folder = fresh_dir(spark, "levels")
    spans.groupBy("span").cogroup(_levelled(spans, parts).groupBy("span")).applyInArrow(
        look_up, f"id {of_id}, training boolean, n_tokens long, n_known long, base_score double, new double, levels binary").write.option("compression", "zstd").parquet(folder)
    looked_up = spark.read.parquet(folder)
    weights = _fitted(looked_up.where("training").select("levels"), totals)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = batch.column(5).to_numpy().copy()
            for row, of, levels in _counts(batch.column(6)):
                counts = _COUNTS[levels]
                chance = np.where(levels[0] > 0, (1 - totals["new"]) * _alone(counts[0], totals), 1)
                for k in range(1, WORDS):
                    chance = _mixed(counts, k, weights[k], chance)
                scores[row: row + of[-1] + 1] += np.bincount(of, np.log10(chance))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(scores)], [*batch.schema.names[:5], "score"])

    return looked_up.mapInArrow(score, f"id {of_id}, training boolean, n_tokens long, n_known long, base_score double, score double").select(
        F.col("id").alias(id_col), "training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
