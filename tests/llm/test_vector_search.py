"""Nearest vectors against all products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pricelens.llm.vector_search import nearest_vectors, scaled_vectors


def test_all_products(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=9).round(1)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(20)]
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")]), (403, [float("inf")])]
    rows += [(404, []), (405, [3.0, -1.0]), (450, [2.0 ** 30] * 9)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = nearest_vectors(scaled_vectors(df), F.col("vec_id") % 50 == 0, k=5, block=64, query_block=4)
    vectors = {i: [int(np.floor(x * 256)) for x in v] for i, v in rows}
    expected = []
    for query in (i for i in vectors if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        expected += [(query, n + 1, i, -score) for n, (score, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, embedding array<float>")
    ask = F.col("vec_id") % 50 == 0
    assert [tuple(r) for r in nearest_vectors(scaled_vectors(df), ask).collect()] == [(0, 1, 1, 131072)]
    assert nearest_vectors(scaled_vectors(df.limit(0)), ask).count() == 0


def test_repeated_ids_and_further_columns(spark):
    rows = [(0, [1.0], 1), (0, [1.0], 1), (1, [2.0], 1), (1, [2.0], 1), (2, [1.0], 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, block int")
    got = nearest_vectors(scaled_vectors(df), F.col("vec_id") % 50 == 0, k=3).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 131072), (0, 2, 1, 131072), (0, 3, 2, 65536)]
