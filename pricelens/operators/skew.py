"""Joins whose frequent keys are dealt over several tasks.

A key is frequent when it holds more than a ten-thousandth of all rows, so
there are never more than ten thousand frequent keys and they can be sent to
every task.  Every other key is too rare to slow down the task that gets it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_KEYS = 10_000


def frequent_keys(counts: DataFrame, key: str, least: int = 1_000) -> DataFrame:
    """Frequent keys and the number of lots (``lots``) that each is dealt into.

    ``counts`` has one row per key with its number of rows in ``n``.  It is read
    twice.  Keys of up to ``least`` rows are never frequent.
    """
    lot = max(least, (counts.agg(F.sum("n")).first()[0] or 0) // MOST_KEYS)
    return counts.filter(F.col("n") > lot).select(key, F.ceil(F.col("n") / lot).alias("lots")).checkpoint()


def join_spread(rows: DataFrame, lookup: DataFrame, frequent: DataFrame, key: str, by: str) -> DataFrame:
    """Inner join of ``rows`` with ``lookup`` on ``key``.

    Rows of a frequent key are dealt into lots by column ``by``, and the
    lookup's rows of that key are copied to every lot.
    """
    frequent = F.broadcast(frequent)
    lot = F.when(F.col("lots").isNull(), 0).otherwise(F.pmod(F.xxhash64(by), F.col("lots")))
    lots = F.sequence(F.lit(0).cast("bigint"), F.coalesce("lots", F.lit(1)) - 1)
    dealt = rows.join(frequent, key, "left").withColumn("lot", lot).drop("lots")
    copied = lookup.join(frequent, key, "left").withColumn("lot", F.explode(lots)).drop("lots")
    return dealt.join(copied, [key, "lot"]).drop("lot")
