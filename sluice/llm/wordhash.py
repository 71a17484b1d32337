"""Vectorised word and shingle hashes over Arrow string columns.

A word is a run of bytes other than space and ``\\x09-\\x0D``, with ``A-Z`` read
as ``a-z``.  Work goes over the UTF-8 bytes of a few megabytes of rows at a time,
so a task's memory does not depend on how many rows a partition holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, row offsets)`` for runs of rows; NULL counts as empty.

    A run holds at most ``block_bytes`` bytes, or one longer text by itself.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + block_bytes, side="right")) - 1)
        yield row, raw[ends[row]: ends[stop]], ends[row: stop + 1] - ends[row]
        row = stop


_POWERS: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, up to ``n - 1``."""
    if len(_POWERS["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", int(_ODD)), ("down", pow(int(_ODD), -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


@dataclass
class Words:
    """Words of a block of rows: their hashes, byte spans, and where each row's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of a block from ``text_blocks``."""
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    up, down = _powers(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + _ODD)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingle_sets(found: Words, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each row's runs of ``size`` words.

    A row with fewer words has its whole sequence as one shingle; a row without
    words has an empty set.
    """
    h = found.hashes
    runs = h.copy()
    for k in range(1, min(size, len(h))):
        runs[: len(h) - k] = mix(runs[: len(h) - k] * np.uint64(3) + h[k:])
    sets = []
    for a, b in zip(found.rows[:-1].tolist(), found.rows[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(runs[a: b - size + 1]))
        elif b > a:
            whole = h[a: a + 1].copy()
            for k in range(a + 1, b):
                whole = mix(whole * np.uint64(3) + h[k: k + 1])
            sets.append(mix(whole + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
