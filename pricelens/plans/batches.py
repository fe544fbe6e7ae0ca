"""Batch bookkeeping shared by the loaders: load log, quarantine and archives.

A staged batch is loaded at most once per loader family.  The load log gets
a row with ``complete = true`` only after every write of the batch has
succeeded, so a run that dies half-way leaves the batch pending and the next
run redoes it; batch-partitioned writes make that redo replace, not add.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.sources.warehouse import Warehouse

PRICE_LOADERS = ("load_prices", "load_prices_for_country")
BATCH_TABLES = ("staged_products", "staged_links", "staged_prices", "prices")


def completed_batches(load_log: DataFrame, loaders: Sequence[str]) -> DataFrame:
    """Distinct batch ids with a complete log row of one of ``loaders``."""
    return (load_log.filter(F.col("complete") & F.col("loader").isin(*loaders))
            .select("batch_id").distinct())


def pending_batch_ids(staged: DataFrame, load_log: DataFrame,
                      loaders: Sequence[str]) -> list[int]:
    """Staged batch ids not yet loaded by ``loaders``; one row per batch reaches the Spark driver."""
    pending = staged.select("batch_id").distinct().join(
        completed_batches(load_log, loaders), "batch_id", "left_anti")
    return sorted(int(r["batch_id"]) for r in pending.collect() if r["batch_id"] is not None)


def log_batches(warehouse: Warehouse, loader: str, as_of: dict[int, _dt.datetime],
                complete: bool) -> None:
    """Append one load-log row per batch, each with its own load time."""
    if not as_of:
        return
    rows = [(loader, int(b), t, complete) for b, t in sorted(as_of.items())]
    df = warehouse.spark.createDataFrame(
        rows, "loader string, batch_id bigint, as_of timestamp_ntz, complete boolean")
    warehouse.append("load_log", df)


def quarantine(warehouse: Warehouse, source: str, rows: DataFrame, reason: Column | str,
               table: str = "rejects", batch_ids: list[int] | None = None) -> None:
    """Keep rejected rows with their reason, replacing earlier rejects of the batch.

    Loads write to ``<source>_rejects``; staging writes what it could not read
    to ``<source>_unread``, so that neither replaces the other's rows.  Name
    ``batch_ids`` where a batch may have no rejects any more.
    """
    reason_col = F.col(reason) if isinstance(reason, str) else reason
    rejected = rows.select(F.lit(source).alias("source"),
                           F.col("id").cast("string").alias("row_key"),
                           reason_col.alias("reason"), "batch_id")
    warehouse.write_batches(f"{source}_{table}", rejected, batch_ids)


def archive_batches(warehouse: Warehouse, source: str, staged: DataFrame) -> None:
    """Snapshot staged batches; a batch archived again replaces its snapshot."""
    warehouse.write_batches(f"{source}_archive", staged)


def compact_batch_tables(warehouse: Warehouse, names: Sequence[str] = BATCH_TABLES) -> DataFrame:
    """Write tables that many loads have grown anew in few files; return their rows per batch."""
    counts = [warehouse.compact(name).groupBy(F.lit(name).alias("table_name"), "batch_id")
              .agg(F.count("*").alias("row_count")) for name in names]
    return functools.reduce(DataFrame.unionByName, counts)
