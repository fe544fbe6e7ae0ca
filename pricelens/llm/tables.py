"""Reading tables for the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_further_columns(docs: DataFrame, own: Sequence[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)``, where columns not in ``own`` go by names that the work does not use itself."""
    names = {name: f"further_{i}" for i, name in enumerate(docs.columns) if name not in own}
    return work(docs.withColumnsRenamed(names)).withColumnsRenamed({new: name for name, new in names.items()})
