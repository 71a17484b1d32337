"""Align the tokens of two tokenizers over the same texts, and count how well they agree.

Tokenizer A is a byte-level BPE vocabulary (a ``tokenizers`` JSON file), B a ``sentencepiece``
model with byte fallback.  Both read a space and the text; each token then covers a range of
bytes.  All ranges of A and B are sorted by their start, with a running maximum of their ends:
where a start reaches it, both tokenizers have ended a token, and a new group begins.  In a
group every A token is linked with every B token whose range it overlaps.

Texts are aligned whole, in blocks of ``BLOCK_BYTES`` or of one longer text, and rows are
independent of each other.  Only the counts of linked pairs need the whole table.

A text has no tokens if it is NULL or empty, or if the tokens of B don't spell it out.
That is the case for a model that normalises the text or writes a character of it as its space mark.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import written
from sluice.llm.wordhash import text_blocks
from sluice.session import ship_package

BLOCK_BYTES = 250_000
FREQUENT_PAIRS = 500_000  # pairs whose counts go to every worker; the counts of the others come by a join
ID_BITS = 20  # of a token id in a pair

# The pattern by which byte-level BPE vocabularies of this kind divide a text before they merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_char() -> dict[str, int]:
    """Which byte each character of a byte-level vocabulary stands for: itself if it is printable, else the next free one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(others)}}


class ByteLevelTokens:
    """Token ids of texts by a byte-level BPE vocabulary, and the bytes of each token."""

    def __init__(self, vocabulary: str):
        import tiktoken

        listed = json.loads(vocabulary)
        special = {t["content"] for t in listed["added_tokens"]}
        of = _byte_of_char()
        ranks = {bytes(of[c] for c in token): i for token, i in listed["model"]["vocab"].items() if token not in special}
        self.bytes = {i: token for token, i in ranks.items()}
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary has no tokens for the bytes {missing}, so it can't spell every text")
        self._encoding = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """The same for a ``sentencepiece`` model, which puts the space before a text itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.bytes = {i: bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def _expanded(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``low`` up to below its ``high``, and whose they are."""
    sizes = high - low
    of = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[of], of


def groups_and_links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The group of every A and B token, and the links as places in A and in B, from where the tokens end."""
    a_starts, b_starts = np.append(0, a_ends)[:-1], np.append(0, b_ends)[:-1]
    starts, ends = np.append(a_starts, b_starts), np.append(a_ends, b_ends)
    order = np.lexsort((np.arange(len(starts)), starts))
    reach = np.maximum.accumulate(ends[order])
    begins = np.append(True, starts[order][1:] >= reach[:-1])[: len(order)]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(begins) - 1
    b, a = _expanded(np.searchsorted(b_ends, a_starts, side="right"), np.searchsorted(b_starts, a_ends, side="left"))
    return group[: len(a_ends)], group[len(a_ends):], a, b


class TextAligner:
    """Aligns texts by their tokens in two vocabularies."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens):
        self._sides = a, b
        self._lengths = [np.array([len(t.bytes.get(i, b"")) for i in range(max(t.bytes) + 1)], np.int32) for t in self._sides]
        if max(map(len, self._lengths)) > 1 << ID_BITS:
            raise ValueError(f"token ids from {1 << ID_BITS} on are not supported")
        # The decimal digits of every id, with room for the mark that follows it.
        self._digits = np.array([str(i) for i in range(max(map(len, self._lengths)))], dtype="S8").view(np.uint64)
        self._sizes = np.array([len(str(i)) for i in range(len(self._digits))])

    def _tokens(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and for B the ids of all tokens in a row, and each one's text."""
        whole = [t or "" for t in texts]
        ids, pieces = [side.encode(whole) for side in self._sides], self._sides[1].bytes
        for row, text in enumerate(whole):  # A spells out every text
            if not text or b"".join(map(pieces.__getitem__, ids[1][row])) != b" " + text.encode():
                ids[0][row] = ids[1][row] = []
        return [(np.array([i for t in found for i in t], np.int64), np.repeat(np.arange(len(texts)), [len(t) for t in found]))
                for found in ids]

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """Counts, groups and links of every text."""
        (a_ids, a_row), (b_ids, b_row) = self._tokens(texts)
        a_ends, b_ends = np.cumsum(self._lengths[0][a_ids]), np.cumsum(self._lengths[1][b_ids])
        a_group, b_group, a_link, b_link = groups_and_links(a_ends, b_ends)
        count = lambda rows: pa.array(np.bincount(rows, minlength=len(texts)).astype(np.int64))
        keys = np.sort((a_row << 2 * ID_BITS | a_ids << ID_BITS)[a_link] | b_ids[b_link])
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        times, keys = np.diff(np.append(first, len(keys))), keys[first]
        links = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(keys >> 2 * ID_BITS, np.arange(len(texts) + 1)).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(keys & (1 << 2 * ID_BITS) - 1), pa.array(times.astype(np.int32))], ["pair", "times"]))
        return pa.RecordBatch.from_arrays(
            [count(a_row), count(b_row), count(a_row[np.flatnonzero(np.diff(a_group, prepend=-1))]), count(a_row[a_link]),
             self._written((a_ids, a_group, a_row), (b_ids, b_group, b_row), len(texts)), links],
            ["n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    def _written(self, a: tuple, b: tuple, rows: int) -> pa.Array:
        """The groups of every text, written as in ``a1,a2|b1;a3|b2``."""
        # A token's place is after all tokens of earlier groups, and a B token's also after its group's A tokens.
        (_, a_group, _), (_, b_group, _) = a, b
        groups = int(a_group[-1]) + 1 if len(a_group) else 0
        a_first, b_first = (np.cumsum(np.append(0, np.bincount(g, minlength=groups))) for g in (a_group, b_group))
        a_place = np.arange(len(a_group)) + b_first[a_group]
        b_place = np.arange(len(b_group)) + a_first[b_group + 1]
        ids, row = np.empty(len(a_group) + len(b_group), np.int64), np.empty(len(a_group) + len(b_group), np.int64)
        for place, (side_ids, _, side_row) in ((a_place, a), (b_place, b)):
            ids[place], row[place] = side_ids, side_row
        mark = np.full(len(ids), ord(","), np.uint64)
        mark[a_place[a_first[1:] - 1]] = ord("|")
        mark[b_place[b_first[1:] - 1]] = ord(";")
        mark[np.diff(row, append=-1) != 0] = 0
        written = (self._digits[ids] | mark << (8 * self._sizes[ids]).astype(np.uint64)).view(np.uint8)
        sizes = np.bincount(row, self._sizes[ids] + (mark > 0), rows).astype(np.int64)
        return pa.LargeStringArray.from_buffers(
            rows, pa.py_buffer(np.append(0, np.cumsum(sizes))), pa.py_buffer(written[written != 0])).cast(pa.string())


def align(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row with ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links``.

    ``groups`` lists the token ids of A and B in order, as in ``a1,a2|b1;a3|b2,b3``.  ``links``
    has each linked ``pair`` (``a << 20 | b``) once, with the ``times`` it occurs.  The two
    files are read here and sent to the workers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_vocabulary, encoding="utf-8") as a, open(piece_model, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TextAligner(ByteLevelTokens(files.value[0]), PieceTokens(files.value[1]))
        for batch in batches:
            for row, _, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                part = batch.slice(row, len(offsets) - 1)
                found = aligner.align(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *found.columns], [id_col, *found.schema.names])

    return docs.select(F.col(id_col).alias(id_col), F.col(text_col).cast("string").alias("_text")).mapInArrow(
        aligned, f"`{id_col}` {dict(docs.dtypes)[id_col]}, n_a long, n_b long, n_groups long, n_links long, groups string,"
                 " links array<struct<pair: long, times: int>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many rows hold each linked ``pair``, and whether it is the ``best`` of its A token: none has more."""
    counts = written(aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("held")), "token-pairs")
    token = F.shiftright("pair", ID_BITS)
    most = counts.groupBy(token.alias("a")).agg(F.max("held").alias("most"))
    return counts.join(most, token == F.col("a")).select("pair", "held", (F.col("held") == F.col("most")).alias("best"))


def with_agreement(aligned: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` without its links but with ``n_best`` and ``count_sum``.

    ``n_best`` is how many of the links join a token of A with its best partner in the whole
    table, and ``count_sum`` adds up, over the links, how many rows hold the pair.
    """
    rows = written(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = written(pair_counts(rows), "token-pairs")
    # The least power of two so that at most ``frequent`` pairs are held by that many rows.
    sizes = counts.groupBy(F.floor(F.log2("held")).alias("level")).agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect()
    total, least = 0, None
    for size in sizes:
        total += size["n"]
        if total > frequent:
            break
        least = size["level"]
    often = counts.where(F.floor(F.log2("held")) >= least) if least is not None else counts.where("false")
    links = rows.select("_row", F.explode("links").alias("link")).select("_row", "link.*")
    summed = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("held")).alias("count_sum")]
    sums = links.join(F.broadcast(often), "pair").groupBy("_row").agg(*summed)
    if total > frequent:
        rest = links.join(F.broadcast(often.select("pair")), "pair", "left_anti").join(counts, "pair")
        sums = sums.unionByName(rest.groupBy("_row").agg(*summed)).groupBy("_row").agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(sums, "_row", "left").select(
        *[c for c in aligned.columns if c != "links"], F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"))
