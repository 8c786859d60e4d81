"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from streamtally.functions.columns import named

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

# Event data compresses so well that AQE would otherwise coalesce partitions that take seconds each.
AQE_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = (
        SparkSession.builder.appName("streamtally")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map={**AQE_PARALLELISM_SETTINGS, **(settings or {})})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single process)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the initial shuffle partition count and the default parallelism."""
    n_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = n_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(n_partitions), spark.sparkContext.defaultParallelism)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="streamtally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, scoped to this application."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/streamtally/{app_id}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Use for aggregates and iterative algorithms."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame,
    prefix: str = "staged",
    path: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` as a new Parquet table, by default in the shared directory, and read it back.

    Use for large event-level data: unlike a checkpoint, the table is columnar, so later reads
    benefit from column and partition pruning.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, prefix)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*map(named, df.columns))
