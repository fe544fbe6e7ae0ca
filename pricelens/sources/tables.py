"""Reading the input tables: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.sources import schemas


class Tables:
    """Named Parquet tables under one folder (``<folder>/<name>.parquet``).

    Reads are lazy, so Catalyst prunes columns and pushes filters into each
    scan of whatever a job asks for.
    """

    def __init__(self, spark: SparkSession, folder: str):
        from pricelens.session import ensure_checkpoint_dir

        self.spark = spark
        self.folder = folder.rstrip("/")
        # Iterative and order-dependent jobs checkpoint to the shared folder.
        ensure_checkpoint_dir(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        schema = schemas.TABLES.get(name)
        if schema is not None:
            # Pin the column order and types of known tables.
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
