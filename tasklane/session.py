"""Spark session setup, with helpers for checkpointing and caching."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # JSON payloads compress about 10x, so input partitions must be smaller than usual to be
    # sorted in memory, and even small files are worth splitting.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    # Capturing the Python call site of every column expression takes longer than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tasklane",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    log_level: str = "ERROR",
) -> SparkSession:
    """Return a session with the library's defaults; `settings` overrides and extends them.

    Leave `master` unset under spark-submit. Pass connector packages and hosts in `settings`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, used for data that must survive executor loss.

    It may be left unset only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder all executors can reach"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="tasklane-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context. Lineage is preserved, so lost blocks are recomputed.

    Uses disk-only storage because cached payloads would leave too little memory for execution.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
