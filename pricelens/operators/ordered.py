"""Order-dependent operators that stay balanced when one group is huge.

A ``Window.partitionBy(key)`` puts every row of a key into one task.  When a
single product holds a large share of the price history, that task holds the
same share of the data.  The operators here instead range-partition on the
full sort key, so Spark's sampled split points cut a hot key across many
tasks, and stitch the ranges back together with tables that have one row per
partition:

* ``number_ranges`` - each row's range and position inside it, checkpointed;
* ``global_positions`` - each row's position in the total order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows sorted by ``order`` in ranges, with ``_part`` and ``_pos`` columns.

    ``order`` must be a unique key so the numbering is deterministic.  The
    result is checkpointed to the shared checkpoint folder, so recomputing a
    lost task cannot move a row to another position.
    """
    ranged = df.repartitionByRange(_partitions(df), *order).sortWithinPartitions(*order)
    # The number holds the partition in its upper bits and the row's position in the lower 33.
    return (ranged.withColumn("_row", F.monotonically_increasing_id())
            .select(*df.columns, F.shiftright("_row", 33).alias("_part"),
                    F.col("_row").bitwiseAND((1 << 33) - 1).alias("_pos")).checkpoint(eager=True))


def range_offsets(numbered: DataFrame) -> DataFrame:
    """One row per non-empty range: its size, first global position and predecessor."""
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_part", "_n",
                        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                        F.lag("_part").over(Window.orderBy("_part")).alias("_prev_part"))


def global_positions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` with ``_gpos``: 0-based position in the total order of ``order``."""
    numbered = number_ranges(df, order)
    # One row per partition: a bound set by the session, safe to broadcast.
    offsets = F.broadcast(range_offsets(numbered).select("_part", "_off"))
    out = numbered.join(offsets, "_part").withColumn("_gpos", F.col("_off") + F.col("_pos"))
    return out.drop("_off")
