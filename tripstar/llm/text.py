"""Vectorised helpers over whole Arrow text columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Words and runs of words are told apart by 64-bit
hashes that depend on nothing but their bytes, so every task and rerun agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = 1 << 18
SLICE_ROWS = 1 << 12
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power(sign: int, n: int) -> np.ndarray:
    """The first ``n`` powers of the base (sign 1) or of its inverse (sign -1)."""
    if len(_powers[sign]) < n:
        base = _BASE if sign == 1 else pow(_BASE, -1, 2**64)
        factors = np.full(max(n, _STEP), base, np.uint64)
        factors[0] = 1
        _powers[sign] = np.multiply.accumulate(factors)
    return _powers[sign][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[starts[i]:ends[i]]``; starts ascend."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, first + _STEP)))
        last = int(ends[i:j].max())
        total = np.zeros(last - first + 1, np.uint64)
        np.cumsum(values[first:last] * _power(1, last - first), out=total[1:])
        out[i:j] = (total[ends[i:j] - first] - total[starts[i:j] - first]) * _power(-1, last - first + 1)[starts[i:j] - first]
        i = j
    return mix(out)


def slices(column: pa.Array, most: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for consecutive rows of about ``most`` bytes, ``SLICE_ROWS`` at most; null is empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    at = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        end = min(end, row + SLICE_ROWS)
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased and all others unchanged."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each text (with the total at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the first word of each text (with the total at the end)."""
    starts, ends, first = word_bounds(data, offsets)
    return hash_bytes(data, starts, ends), first


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges; a range's length is part of what is hashed."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _STEP)))
        first, last = int(starts[i]), int(ends[i:j].max())
        out[i:j] = runs(_BYTE[data[first:last]], starts[i:j] - first, ends[i:j] - first)
        i = j
    return out


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, and the first run of each text.

    A text with fewer words, but at least one, has its whole sequence as its only run.
    """
    count = np.diff(first)
    n = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    at = np.concatenate(([0], np.cumsum(n)))
    starts = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], n)
    ends = np.minimum(starts + width, np.repeat(first[1:], n))
    return runs(hashes, starts, ends), at
