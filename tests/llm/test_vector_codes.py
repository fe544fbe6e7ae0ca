"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from pricelens.llm.vector_codes import nearest_entries, vector_codes

SCHEMA = "vec_id bigint, label string, values array<bigint>, entries int, error string, of int"


def plain_codes(rows, parts, entries, rounds):
    """(id, label, entries, error, errors of the label) per vector, and the codebooks' digest."""
    width = max(len(v) for _, _, v in rows)
    width += -width % parts
    size = width // parts
    cut = [[(v + [0] * width)[p * size:(p + 1) * size] for p in range(parts)] for _, _, v in rows]
    first = sorted(range(len(rows)), key=lambda i: rows[i][0])[:entries]
    books = [[cut[i][p] for i in first] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for vector in cut:
                held[nearest(vector[p], book)[1]].append(vector[p])
            books[p] = [[sum(c) // len(h) for c in zip(*h)] if h else e for h, e in zip(held, book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(d for d, _ in f) for f in found]
    totals = {}
    for (_, label, _), error in zip(rows, errors):
        totals[label] = totals.get(label, 0) + error
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return ([(i, label, [e for _, e in f], error, totals[label])
             for (i, label, _), f, error in zip(rows, found, errors)], hashlib.sha256(text.encode()).hexdigest())


def compare(spark, rows, extra=(), **sizes):
    table = spark.createDataFrame([(*r, 1, "x", 2) for r in [*rows, *extra]], SCHEMA).repartition(5)
    got = vector_codes(table, **sizes).collect()
    expected, digest = plain_codes(rows, *sizes.values())
    key = repr
    assert sorted(((r.vec_id, r.label, r.entries, r.error, r.label_error) for r in got), key=key) == \
        sorted(expected, key=key)
    assert {r.codebooks_sha256 for r in got} == {digest}


def test_codes(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", None]), [rng.randint(-40, 40) for _ in range(12)]) for i in range(400)]
    rows += [(1000 + i, "hot", rows[5][2]) for i in range(200)]
    compare(spark, rows, [(-5, "a", None)], parts=4, entries=6, rounds=5)


def test_uneven_and_few_vectors(spark):
    compare(spark, [(2, None, [5, -3, 7]), (1, "a", []), (9, "a", [1])], parts=2, entries=16, rounds=2)


def test_extreme_values_and_no_vectors(spark):
    rows = [(1, "a", [2 ** 62] * 64), (2, "a", [-2 ** 62] * 64), (2, "a", [0] * 64)]
    table = spark.createDataFrame(rows, "vec_id bigint, label string, values array<bigint>")
    assert [r.entries for r in vector_codes(table, rounds=1).orderBy("vec_id", "error").collect()][0] == [0] * 8
    assert vector_codes(table.limit(0)).count() == 0


def test_search_takes_the_lower_of_equal_entries():
    rng = np.random.default_rng(1)
    entries = rng.integers(-3, 4, (16, 3))
    parts = rng.integers(-4, 5, (2000, 3))
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    index, best = nearest_entries(parts, entries)
    assert (index == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()
