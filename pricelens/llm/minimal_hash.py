"""Number distinct 64-bit codes from 0 without gaps and without storing them.

Codes are thrown into a row of twice as many bits.  Those that fall alone set
their bit, and the others go on to a further, shorter row.  A code's number is
the count of set bits before its own.  This takes about five bits a code.
"""

from __future__ import annotations

import numpy as np

from pricelens.llm.fingerprints import mix


def _slots(codes: np.ndarray, level: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (mix(codes + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(size)).astype(np.int64)


def build(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, sizes) for distinct ``codes``: all rows of bits in 64-bit words, and the bits of each row."""
    rows, sizes = [np.zeros(0, dtype=np.uint64)], []
    while len(codes):
        sizes.append(-(-2 * len(codes) // 64) * 64)
        slots = _slots(codes, len(sizes), sizes[-1])
        alone = np.bincount(slots, minlength=sizes[-1]) == 1
        rows.append(np.packbits(alone, bitorder="little").view(np.uint64))
        codes = codes[~alone[slots]]
    return np.concatenate(rows), np.array(sizes, dtype=np.int64)


def numbers(codes: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The number of each code.  Other codes get any number, or -1."""
    found = np.full(len(codes), -1, dtype=np.int64)
    before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
    left, start = np.arange(len(codes)), 0
    for level, size in enumerate(sizes.tolist(), 1):
        slots = _slots(codes[left], level, size) + start
        word, bit = words[slots >> 6], (slots & 63).astype(np.uint64)
        hit = (word >> bit) & np.uint64(1) == 1
        ahead = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        found[left[hit]] = (before[slots >> 6] + ahead)[hit]
        left, start = left[~hit], start + size
    return found
