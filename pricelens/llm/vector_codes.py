"""Compress vectors to short codes, in whole numbers throughout.

A vector is cut into equal parts, and every part position has a codebook of a
few entries.  A vector's code names the nearest entry of each of its parts.
The codebooks are learned in rounds: each part is assigned to its nearest
entry, and each entry moves to the mean of its parts.

The nearest entry is found by equal-average search.  Entries are sorted by the
sum of their components, and a search starts at the sum of the part and moves
outward.  The squared gap between the sums, over the number of components, is
never more than the squared distance, so a search ends where it exceeds the
best distance found.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.tables import read_table
from pricelens.session import ensure_checkpoint_dir

#: Up to this many labels, their errors are sent to every task.
FEW_LABELS = 100_000
_LARGEST = 2 ** 63 - 1


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each part; ties go to the lower index."""
    size, dims = entries.shape
    order = np.argsort(entries.sum(axis=1), kind="stable")
    entries = entries[order]
    sums, own = entries.sum(axis=1), parts.sum(axis=1)
    above = np.searchsorted(sums, own)
    below = above - 1
    best = np.full(len(parts), _LARGEST // dims)
    index = np.full(len(parts), size)
    rows = np.arange(len(parts))
    for _ in range(size):
        high, low, mine = above[rows], below[rows], own[rows]
        up = (low < 0) | ((high < size) & (sums[np.minimum(high, size - 1)] - mine < mine - sums[low]))
        at = np.where(up, high, low)
        reached = (sums[at] - mine) ** 2 <= best[rows] * dims
        rows, at, up = rows[reached], at[reached], up[reached]
        if not len(rows):
            break
        distance = ((parts[rows] - entries[at]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < index[rows]))
        best[rows[better]], index[rows[better]] = distance[better], order[at[better]]
        above[rows[up]] += 1
        below[rows[~up]] -= 1
    return index, best


def _matrix(column: pa.Array, parts: int, width: int, reach: int) -> np.ndarray:
    """Rows of an array column as (row, part, component); short rows end in zeros."""
    sizes = np.diff(np.asarray(column.offsets))
    matrix = np.zeros((len(column), width), dtype=np.int64)
    matrix[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return np.clip(matrix, -reach, reach).reshape(len(column), parts, width // parts)


def _first_entries(vectors: DataFrame, parts: int, entries: int, width: int, reach: int) -> np.ndarray:
    """The vectors with the smallest ids, cut into parts: (part, entry, component)."""
    rows = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "values").limit(entries).select("values").collect()
    values = pa.array([row["values"] for row in rows], pa.list_(pa.int64()))
    return _matrix(values, parts, width, reach).transpose(1, 0, 2).copy()


def _moved(vectors: DataFrame, books: np.ndarray, reach: int) -> np.ndarray:
    """The codebooks after one round.  Only sums per entry leave the tasks."""
    parts, entries, dims = books.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, dims + 1), dtype=np.int64)
        for batch in batches:
            matrix = _matrix(batch["values"], parts, parts * dims, reach)
            for part in range(parts):
                index, _ = nearest_entries(matrix[:, part], books[part])
                mine = (index == np.arange(entries)[:, None]).astype(np.int64)
                sums[part, :, :dims] += mine @ matrix[:, part]
                sums[part, :, dims] += mine.sum(axis=1)
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.ravel()[slots])], ["slot", "total"])

    found = (vectors.select("values").mapInArrow(total, "slot bigint, total bigint")
             .groupBy("slot").agg(F.sum("total").alias("total")).collect())
    sums = np.zeros((parts, entries, dims + 1), dtype=np.int64)
    for row in found:
        sums.flat[row["slot"]] = row["total"]
    used = sums[..., dims] > 0
    moved = books.copy()
    moved[used] = sums[used, :dims] // sums[used, dims:]
    return moved


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """A code of ``parts`` codebook entries for each vector.

    ``vectors`` has vec_id, label and values, an array of bigint without
    nulls; rows with null values are left out.  The codebooks start as the
    vectors with the smallest ids (null ids last), so there are fewer entries
    where there are fewer vectors.  Shorter vectors, and lengths that
    ``parts`` does not divide, count as padded with zeros.  Components beyond
    the range in which distances fit 64 bits (about 190 million, either sign,
    for 64 components) are read as its bounds.  Further columns are ignored.

    Returns vec_id, label, entries (an array with one index per part), error
    (squared distance from the entries), label_error (the errors of all
    vectors with that label, nulls together) and codebooks_sha256 (digest of
    the final codebooks as text).  Rows that repeat an id are coded each.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = vectors.select("vec_id", "label", "values").dropna(subset=["values"])
    longest = vectors.agg(F.max(F.size("values"))).first()[0]
    dims = max(1, math.ceil((longest or 0) / parts))
    reach = math.isqrt(_LARGEST // max(dims, parts) // dims) // 2
    books = _first_entries(vectors, parts, entries, parts * dims, reach)
    for _ in range(rounds if longest is not None else 0):
        books = _moved(vectors, books, reach)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch["values"], parts, parts * dims, reach)
            index, errors = zip(*(nearest_entries(matrix[:, p], books[p]) for p in range(parts)), strict=True)
            chosen = pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * parts,
                                              np.stack(index, axis=1).ravel().astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], chosen, pa.array(sum(errors))],
                                             ["vec_id", "label", "entries", "error"])

    schema = T.StructType([vectors.schema["vec_id"], vectors.schema["label"],
                           T.StructField("entries", T.ArrayType(T.IntegerType())),
                           T.StructField("error", T.LongType())])
    coded = vectors.mapInArrow(code, schema).checkpoint()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    if labels.limit(FEW_LABELS + 1).count() <= FEW_LABELS:
        labels = F.broadcast(labels)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("codebooks_sha256", F.lit(digest)))


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding, in steps of 1/4096, as eight codebook entries written in hexadecimal."""
    embeddings = read_table(spark, folder, "embeddings")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = embeddings.filter(~bad).select(
        "vec_id", "label", F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 4096))
        .alias("values"))
    code = F.array_join(F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "")
    return vector_codes(vectors).select("vec_id", code.alias("code"), "error", "label_error", "codebooks_sha256")
