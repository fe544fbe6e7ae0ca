"""Relational building blocks shared by the jobs.

``top_per_key`` is the DISTINCT ON / "latest row per key" operator.  It is
written as a ``max(struct(order..., payload...))`` aggregate rather
than as ``row_number()`` over a window: the aggregate runs partially on the
map side, so a key that holds a third of all rows is reduced to one row per
task before the shuffle instead of landing whole in one task.

``assign_ids`` gives new rows consecutive ids above a start value, in a
deterministic order, without a single-partition global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike],
                payload: Sequence[str], *, lowest: bool = False) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` tuple.

    ``order`` columns compare left to right, nulls lowest; ``payload`` columns
    are copied from the chosen row.  Output columns are ``keys`` + ``payload``
    (order columns that are plain names and not in ``payload`` are dropped).
    """
    packed, names = pack_order(order, payload)
    agg = F.min(packed) if lowest else F.max(packed)
    out = df.groupBy(*keys).agg(agg.alias("_top"))
    return out.select(*keys, *[F.col(f"_top.{names[p]}").alias(p) for p in payload])


def pack_order(order: Sequence[ColumnLike], payload: Sequence[str]) -> tuple[Column, dict]:
    """A struct ordered by ``order`` that also carries ``payload``.

    A payload column that is itself an order column is stored once, so a
    large column such as page html is not carried twice through a shuffle.
    Returns the struct and, per payload column, its field name in it.
    """
    fields, names = [], {}
    for i, c in enumerate(order):
        fields.append(_col(c).alias(f"_o{i}"))
        if isinstance(c, str):
            names.setdefault(c, f"_o{i}")
    for p in payload:
        if p not in names:
            fields.append(F.col(p).alias(p))
            names[p] = p
    return F.struct(*fields), names


def broadcast_if_small(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``df``, to be sent to every task where it has at most ``most`` (short) rows."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def assign_ids(df: DataFrame, order: Sequence[str], start: int | Column,
               id_col: str = "id") -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` (which must be unique).

    Rows are range-partitioned on ``order``; each task numbers its own range
    and a table with one row per range supplies the running offsets, so no
    single task sees all rows (see ``operators.ordered``).
    """
    from pricelens.operators.ordered import global_positions

    start_col = start if isinstance(start, Column) else F.lit(int(start))
    positioned = global_positions(df.drop(id_col) if id_col in df.columns and id_col not in order
                                  else df, order)
    out = positioned.withColumn(id_col, (start_col + F.col("_gpos") + 1).cast("long"))
    cols = [c for c in df.columns if c != id_col]
    return out.select(id_col, *cols)
