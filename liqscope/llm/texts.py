"""Arrow text columns as NumPy arrays: blocks of whole texts, word spans and word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
#: Space and the five controls from tab to carriage return; every other byte belongs to a word.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def blocks(texts: pa.Array, max_rows: int = 1 << 30) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, offsets) for runs of whole texts.

    A run holds about two megabytes, or one text if that is longer; a null text counts as empty.
    """
    column = texts.cast(pa.large_string()).fill_null("")
    _, places, held = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else [0]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        full = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        stop = min(max(full, row + 1), row + max_rows, len(column))
        yield row, stop, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray,
               between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of words before it (one more entry).

    `between` tells for each of the 256 bytes whether it separates words.
    """
    solid = ~between[data]
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = solid[1:] & solid[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(solid & ~joined[:-1])
    ends = np.flatnonzero(solid & ~joined[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(int(_BASE)), powers(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, wherever it stands."""
    size = 1 << max(12, int(len(data)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `length` words inside each text, and the run count before each text.

    A text with fewer words has one run of all its words; one without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    before = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(before[-1]) + np.repeat(first[:-1] - before[:-1], runs)
    last = np.repeat(first[1:], runs)
    total = np.zeros(len(at), np.uint64)
    for i in range(length):
        there = at + i < last
        total = total * _BASE + np.where(there, words[np.minimum(at + i, len(words) - 1)] if len(words) else 0,
                                         np.uint64(0))
    return mix(total), before
