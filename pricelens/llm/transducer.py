"""A minimal acyclic transducer: a set of byte strings that gives each its place in sorted order.

Strings share their beginnings and their ends, so a vocabulary takes little
memory.  Each arc carries the number of strings that sort before those behind
it, and the numbers along a string's path add up to its place.

The arcs that leave a state are a row of 256 bits.  An arc's number is the
count of set bits before its own, so all words of a text take one step
together, without a search.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np

FIELDS = {"arcs": np.uint64, "first": np.int64, "target": np.int64, "before": np.int64, "final": np.bool_}


def build(strings: Iterable[bytes]) -> dict[str, np.ndarray]:
    """The transducer of distinct ``strings`` in sorted order.  The last state is the start."""
    states: dict[tuple, int] = {}
    path: list[tuple[list[int], list[tuple[int, int]]]] = [([0], [])]
    last = b""

    def close(depth: int) -> None:
        """Turn the path below ``depth`` into states; equal ones are shared."""
        while len(path) > depth + 1:
            final, arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], states.setdefault((final[0], *arcs), len(states))))

    for string in strings:
        shared = len(os.path.commonprefix([last, string]))
        close(shared)
        path += [([0], []) for _ in string[shared:]]
        path[-1][0][0] = 1
        last = string
    close(0)
    states[(-1, *path[0][1])] = len(states)

    arcs = np.zeros((len(states), 256), dtype=np.bool_)
    behind, target, before = np.zeros(len(states), dtype=np.int64), [], []
    final = np.array([key[0] == 1 for key in states])
    final[-1] = path[0][0][0] == 1
    for state, (_, *leaving) in enumerate(states):
        behind[state] = final[state]
        for byte, to in leaving:
            arcs[state, byte] = True
            target.append(to)
            before.append(behind[state])
            behind[state] += behind[to]
    words = np.packbits(arcs, axis=1, bitorder="little").view(np.uint64)
    counts = np.bitwise_count(words).astype(np.int64).ravel()
    return {"arcs": words, "first": (np.cumsum(counts) - counts).reshape(-1, 4), "final": final,
            "target": np.array(target, dtype=np.int64), "before": np.array(before, dtype=np.int64)}


def pack(machine: dict[str, np.ndarray]) -> dict[str, bytes]:
    """The arrays of a transducer as bytes."""
    return {name: machine[name].tobytes() for name in FIELDS}


def unpack(stored: dict[str, bytes]) -> dict[str, np.ndarray]:
    """The transducer that ``pack`` stored."""
    machine = {name: np.frombuffer(stored[name], dtype=kind) for name, kind in FIELDS.items()}
    return machine | {name: machine[name].reshape(-1, 4) for name in ("arcs", "first")}


def start(machine: dict[str, np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
    """State and place of ``count`` strings of which nothing has been read."""
    return np.full(count, len(machine["final"]) - 1), np.zeros(count, dtype=np.int64)


def follow(machine: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray, stops: np.ndarray,
           states: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Read ``data[start:stop]`` for each string; its state is -1 where no arc goes on."""
    states, places = states.copy(), places.copy()
    rows = np.flatnonzero(states >= 0)
    at = starts.copy()
    while len(rows := rows[at[rows] < stops[rows]]):
        byte = data[at[rows]]
        word, bit = byte >> 6, (byte & 63).astype(np.uint64)
        arcs = machine["arcs"][states[rows], word]
        open_ = (arcs >> bit) & np.uint64(1) == 1
        arc = (machine["first"][states[rows], word]
               + np.bitwise_count(arcs & ((np.uint64(1) << bit) - np.uint64(1))))[open_]
        states[rows[~open_]] = -1
        rows = rows[open_]
        states[rows] = machine["target"][arc]
        places[rows] += machine["before"][arc]
        at[rows] += 1
    return states, places
