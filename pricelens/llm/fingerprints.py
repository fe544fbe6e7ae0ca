"""Vectorised fingerprints of words, byte strings and windows in Arrow text columns.

A batch of texts is one block of UTF-8 bytes with row offsets.  All functions
work on such a block at once with numpy, so no Python code runs per word.

Fingerprints are polynomials modulo 2^64.  With prefix sums of
``value[i] * BASE^i`` the fingerprint of any span is one subtraction and one
product with the inverse power of its start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_rng = np.random.default_rng(20240229)
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
#: The same codes with A-Z read as a-z.
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[0x41:0x5B] = BYTE_CODES[0x61:0x7B]

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = 1 << max(20, int(n - 1).bit_length())
        for name, base in (("up", BASE), ("down", INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of polynomial fingerprints over all 64 bits."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_codes`` reads the fingerprint of any span of ``values``."""
    up, _ = _power_table(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return sums


def span_codes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Fingerprints of the spans [start, stop)."""
    _, down = _power_table(len(sums))
    return mix((sums[stops] - sums[starts]) * down[starts])


def window_codes(sums: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every run of ``size`` values, by start."""
    count = max(0, len(sums) - size)
    _, down = _power_table(len(sums))
    return mix((sums[size:size + count] - sums[:count]) * down[:count])


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for blocks of whole texts; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        low, high = offsets[first], offsets[end]
        yield first, end, data[low:high], offsets[first:end + 1] - low
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in a block, and each text's first word index.

    Words are runs of bytes other than space and U+0009 to U+000D.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[1:-1]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    finish = np.zeros(len(data) + 1, dtype=bool)
    finish[1:] = inside[:-1] & ~inside[1:]
    cuts = borders[borders > 0]
    finish[cuts] = inside[cuts - 1]
    return starts, np.flatnonzero(finish), np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = BYTE_CODES
               ) -> tuple[np.ndarray, np.ndarray]:
    """One fingerprint per word of a block, and each text's first word index."""
    starts, stops, firsts = word_spans(data, offsets)
    return span_codes(prefix_sums(codes[data]), starts, stops), firsts


def within_rows(firsts: np.ndarray, size: int) -> np.ndarray:
    """Mask over starts: does a window of ``size`` values end within its own text?"""
    total = int(firsts[-1])
    fits = np.ones(max(0, total - size + 1), dtype=bool)
    if size > 1:
        marks = np.zeros(total + 2, dtype=np.int32)
        lows = np.maximum(firsts[1:] - size + 1, firsts[:-1])
        np.add.at(marks, lows, 1)
        np.add.at(marks, firsts[1:], -1)
        fits &= np.cumsum(marks)[:len(fits)] == 0
    return fits


def elected(codes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` codes, the position of its least code, leftmost on ties.

    Equal runs elect the same relative position, wherever they stand.
    """
    count = len(codes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64)
    bits = np.uint64(int(len(codes)).bit_length())
    mask = (np.uint64(1) << bits) - np.uint64(1)
    padded = -(-len(codes) // width) * width
    packed = np.full(padded, np.iinfo(np.uint64).max, dtype=np.uint64)
    packed[:len(codes)] = (codes & ~mask) | np.arange(len(codes), dtype=np.uint64)
    rows = packed.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:count], ahead[width - 1:width - 1 + count])
    return (least & mask).astype(np.int64)
