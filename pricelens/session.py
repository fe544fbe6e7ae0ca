"""Spark session defaults and the shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "pricelens.work.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "pricelens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    AQE stays on so that shuffle partitions coalesce and skewed joins split at
    run time; the session time zone is pinned to UTC because every timestamp
    in the tables is a wall-clock value without zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        # Stored pages are large rows; keep Arrow batches to Python small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when none is named.

    On a cluster ``spark.checkpoint.dir`` must name shared storage.  Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = _conf(spark, CHECKPOINT_CONF)
    if not named:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        named = tempfile.mkdtemp(prefix="pricelens-ckpt-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``pricelens.work.dir`` wins when set; otherwise a ``pricelens`` folder
    beside the checkpoints in the shared checkpoint folder is used.
    """
    named = _conf(spark, WORK_DIR_CONF)
    if named:
        return named.rstrip("/")
    base = _conf(spark, CHECKPOINT_CONF) or ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/pricelens"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, for a job's own tables."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
