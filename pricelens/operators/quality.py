"""Integrity checks that the relational schema enforced and Parquet does not.

Parquet keeps neither NOT NULL, varchar lengths, primary keys nor foreign
keys, so each is a query: violations are rows, not exceptions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_violations(table: DataFrame, table_name: str, not_null: Sequence[str] = (),
                      max_length: Mapping[str, int] | None = None,
                      key: str = "id") -> DataFrame:
    """One row per (row, column) breaking NOT NULL or a maximum length in characters.

    All checks of a row are evaluated in one pass as an array of optional
    structs, which is then exploded; NULL values never break a length rule.
    """
    checks = []
    for c in not_null:
        checks.append(F.when(F.col(c).isNull(),
                             F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"))))
    for c, n in (max_length or {}).items():
        checks.append(F.when(F.length(F.col(c)) > n,
                             F.struct(F.lit(c).alias("column_name"),
                                      F.lit("max_length").alias("rule"))))
    if not checks:
        return table.sparkSession.createDataFrame(
            [], "table_name string, row_key string, column_name string, rule string")
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (table.select(F.col(key).cast("string").alias("row_key"), broken.alias("v"))
            .filter(F.size("v") > 0)
            .select(F.lit(table_name).alias("table_name"), "row_key",
                    F.explode("v").alias("v"))
            .select("table_name", "row_key", "v.column_name", "v.rule"))


def duplicate_keys(table: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Key values occurring in two or more rows (NULL keys not counted)."""
    return (table.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") >= 2)
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("long").alias("key_value"), "occurrences"))


def orphan_rows(child: DataFrame, child_table: str, column: str, parent: DataFrame,
                parent_key: str = "id", key: str = "id") -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key."""
    targets = parent.select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull())
    return (child.filter(F.col(column).isNotNull()).join(targets, column, "left_anti")
            .select(F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
                    F.col(key).alias("row_id"), F.col(column).alias("missing_value")))
