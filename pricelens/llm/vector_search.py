"""Exact nearest vectors by inner product, with segment statistics as a filter.

A vector is cut into segments.  From the means and deviations of the segments
alone follows an upper bound of an inner product, which is a lower bound of
the distance.  Bounds are taken from few segments first and then from more;
exact products are computed for the candidates that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.tables import read_table

FOUND_DDL = "query_id bigint, vec_id bigint, score bigint"
SEGMENTS = (4, 16)


def _packed(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, values, block) as one row per block: block, ids, dims, matrix."""
    def pack(table: pa.Table) -> pa.Table:
        values = table["values"].combine_chunks()
        dims = np.diff(np.asarray(values.offsets))
        matrix = np.zeros((len(dims), int(dims.max(initial=0))), dtype=np.int64)
        matrix[np.arange(matrix.shape[1]) < dims[:, None]] = values.flatten().to_numpy()
        return pa.table({"block": table["block"][:1], "ids": [table["vec_id"].to_numpy().tobytes()],
                         "dims": [matrix.shape[1]], "matrix": [matrix.tobytes()]})

    return vectors.groupBy("block").applyInArrow(pack, "block bigint, ids binary, dims bigint, matrix binary")


def _unpacked(ids: bytes, dims: int, matrix: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, dtype=np.int64)
    values = np.zeros((len(names), width), dtype=np.int64)
    values[:, :dims] = np.frombuffer(matrix, dtype=np.int64).reshape(len(names), dims)
    return names, values


def segment_features(values: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, scaled so that their inner product bounds that of the vectors."""
    parts = np.array_split(values.astype(np.float64), min(segments, max(1, values.shape[1])), axis=1)
    return np.concatenate([np.stack([p.mean(1), p.std(1)], 1) * np.sqrt(p.shape[1])
                           for p in parts if p.shape[1]] or [np.zeros((len(values), 1))], axis=1)


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point where that is exact, since it is much faster."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    if most < 2 ** 53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, vector index, score) of the k best of a block for each query.

    ``floor`` holds the k-th best score of each query in earlier blocks.  It is
    raised here; candidates that cannot reach it are left out.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    own = query_ids[:, None] == ids
    levels = [(segment_features(queries, s), segment_features(vectors, s)) for s in SEGMENTS]
    bound = levels[0][0] @ levels[0][1].T
    bound[own] = -np.inf
    if len(ids) > 4 * k:
        # The most promising candidates give each query a first exact floor.
        likely = np.argpartition(bound, -2 * k, axis=1)[:, -2 * k:]
        scores = np.einsum("qcd,qd->qc", vectors[likely], queries).astype(np.float64)
        scores[np.take_along_axis(own, likely, 1)] = -np.inf
        np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k], out=floor)
    # Bounds are rounded, so they get some room.
    room = floor - 1 - 1e-9 * np.abs(np.where(np.isfinite(floor), floor, 0))
    left = np.flatnonzero((bound >= room[:, None]).any(axis=0))
    for mine, theirs in levels[1:]:
        left = left[(mine @ theirs[left].T >= room[:, None]).any(axis=0)]
    scores = _exact(queries, vectors[left])
    alive = ~own[:, left] & (scores >= floor[:, None])
    found = []
    for row in np.flatnonzero(alive.any(axis=1)):
        columns = np.flatnonzero(alive[row])
        best = columns[np.argsort(-scores[row, columns], kind="stable")[:k]]
        if len(best) == k:
            floor[row] = max(floor[row], scores[row, best[-1]])
        found.append((np.full(len(best), row), order[left[best]], scores[row, best]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 3


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, block: int = 4096,
                    query_block: int = 512) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query row.

    ``vectors`` has vec_id and values, an array of bigint without nulls; rows
    with a null in either take no part.  Shorter vectors count as padded with
    zeros.  A query is compared with all rows of another vec_id; ties go to
    the smaller vec_id.  Each row of a repeated vec_id is a candidate, but the id
    asks once, with its least vector.  An empty table gives no rows, and further
    columns are ignored.  Queries and vectors meet in blocks, so no task holds
    more than one block of each.  Products must fit in 64 bits.

    Returns query_id, rank (from 1), vec_id and score.
    """
    vectors = vectors.select("vec_id", "values", is_query.alias("asks")).dropna(subset=["vec_id", "values"])
    rows, asked = vectors.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = max(1, -(-rows // block)), max(1, -(-asked // query_block))
    theirs = _packed(vectors.select("vec_id", "values", (F.monotonically_increasing_id() % blocks).alias("block")))
    queries = vectors.filter("asks").groupBy("vec_id").agg(F.min("values").alias("values"))
    mine = _packed(queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(parts))))
    # Few queries would leave most executors idle, so their vectors are then searched in several lots.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    lots = max(1, min(blocks, -(-cores // parts)))

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<bigint>"))

    deal = (parts * lots, "asked", "lot")
    pairs = (theirs.select("*", (F.col("block") % lots).alias("lot"), each(parts).alias("asked")).repartition(*deal)
             .join(mine.select(F.col("block").alias("asked"), each(lots).alias("lot"), F.col("ids").alias("q_ids"),
                               F.col("dims").alias("q_dims"), F.col("matrix").alias("q_matrix")).repartition(*deal),
                   ["asked", "lot"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch[name][row].as_py() for name in batch.schema.names}
                width = max(one["dims"], one["q_dims"])
                ids, values = _unpacked(one["ids"], one["dims"], one["matrix"], width)
                q_ids, queries = _unpacked(one["q_ids"], one["q_dims"], one["q_matrix"], width)
                floor = floors.setdefault(one["asked"], np.full(len(q_ids), -np.inf))
                who, what, score = best_in_block(q_ids, queries, ids, values, k, floor)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[who]), pa.array(ids[what]), pa.array(score.astype(np.int64))],
                    ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.drop("block", "lot").mapInArrow(search, FOUND_DDL).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and floor(scale * x) of each component; vectors with a null or non-finite one are left out."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
            .filter(~bad).select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("values")))


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return nearest_vectors(scaled_vectors(read_table(spark, folder, "embeddings")), F.col("vec_id") % 50 == 0)
