"""SuperMinHash signatures of word-shingle sets, for whole blocks of texts at once.

Each element visits all slots of a signature in its own random order.  Its
value in the slot it visits at rank j lies between j and j + 1, so a slot
filled at one rank never changes at a later one, and a text is done as soon
as all of its slots are filled.
"""

from __future__ import annotations

import numpy as np

from pricelens.llm.fingerprints import (LOWER_CODES, mix, prefix_sums, span_codes, within_rows,
                                        word_codes)

_STEP = 0xA0761D6478BD642F
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes of each text, sorted within it, and each text's first index.

    Words are lower-cased from A to Z.  A text of fewer than ``size`` words has its
    whole word sequence as its one shingle; a text without words has none.
    """
    words, firsts = word_codes(data, offsets, LOWER_CODES)
    sums = prefix_sums(words)
    counts = np.diff(firsts)
    starts = np.flatnonzero(within_rows(firsts, size))
    rows = np.searchsorted(firsts, starts, side="right") - 1
    short = np.flatnonzero((counts > 0) & (counts < size))
    codes = np.concatenate([span_codes(sums, starts, starts + size),
                            span_codes(sums, firsts[short], firsts[short + 1])])
    rows = np.concatenate([rows, short])
    order = np.lexsort((codes, rows))
    codes, rows = codes[order], rows[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])
    codes, rows = codes[new], rows[new]
    return codes, np.searchsorted(rows, np.arange(len(counts) + 1))


def signatures(codes: np.ndarray, firsts: np.ndarray, slots: int) -> np.ndarray:
    """One row of ``slots`` uint64 values per set; sets are stored one after another.

    The share of equal slots estimates the Jaccard similarity of two sets.
    """
    empty = np.iinfo(np.uint64).max
    table = np.full((len(firsts) - 1, slots), empty, dtype=np.uint64)
    flat = table.ravel()
    rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    orders = None
    for rank in range(slots):
        drawn = mix(codes + np.uint64(rank * _STEP % (1 << 64)))
        pick = (rank + (((drawn & _LOW) * np.uint64(slots - rank)) >> _HALF)).astype(np.int64)
        if orders is None:
            visited = pick
        else:
            lines = np.arange(len(codes))
            visited = orders[lines, pick].astype(np.int64)
            orders[lines, pick] = orders[:, rank]
        np.minimum.at(flat, rows * slots + visited,
                      (np.uint64(rank) << _HALF) | (drawn >> _HALF))
        left = (table == empty).any(axis=1)[rows]
        if not left.any():
            break
        if orders is None:
            orders = np.tile(np.arange(slots, dtype=np.uint16), (int(left.sum()), 1))
            orders[np.arange(len(orders)), pick[left]] = 0
        else:
            orders = orders[left]
        codes, rows = codes[left], rows[left]
    return table
