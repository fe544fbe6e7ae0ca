"""Prepare a training corpus from a table of documents, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps;
the last one returns the pieces of documents that make up the training mix.
Between stages they are written as Parquet, so a stage starts from stored
rows and not from all the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.decontamination import without_leaks
from pricelens.llm.language import learned_languages, with_known_language
from pricelens.llm.mixing import mixed_documents
from pricelens.llm.near_duplicates import first_of_each_group
from pricelens.llm.secrets import redact_live_secrets
from pricelens.llm.tables import read_table
from pricelens.session import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents without letters or in no language that the labels teach."""
    return with_known_language(docs, learned_languages(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return first_of_each_group(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blank out credentials that look live."""
    return redact_live_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix in order: pieces of documents, repeats included and untaken words left out."""
    return mixed_documents(docs)


STAGES = [("language", known_language), ("near_duplicates", near_duplicates),
          ("benchmark_leaks", benchmark_leaks), ("secrets", live_secrets), ("source_mix", source_mix)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each written and read again."""
    docs = read_table(spark, folder, "documents")
    target = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
