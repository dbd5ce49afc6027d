"""Streaming queries that inspect, monitor and archive the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tasklane.schema import RECORD_SCHEMA
from tasklane.sources.exports import Exports
from tasklane.sources.parquet_log import ParquetLog
from tasklane.streaming.archive import archived_versions, read_archive, start_archive
from tasklane.streaming.progress import replay_by_day
from tasklane.streaming.runner import batch_key, await_termination
from tasklane.streaming.volume import HourlyVolume
from tasklane.streaming.watch import start_inspection
from tasklane.workspace import Workspace


def inspect_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the parsed topic; return every row the batch handler received, with its batch id."""
    workspace = Workspace.fresh(spark)
    metadata = StructType.fromDDL("batch_id long, partition_id long, msg_offset long")
    sink = ParquetLog(
        spark, workspace.path("received"), StructType([*metadata, *RECORD_SCHEMA])
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with_batch_id = batch.withColumn("batch_id", lit(batch_id).cast("long"))
        sink.append(with_batch_id, once_per=batch_key(batch, batch_id))

    topic = Exports(spark, data_dir).topic()
    await_termination(
        start_inspection(topic, workspace.checkpoint("inspect"), write_batch),
        report=print,
    )
    return sink.read()


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic with one day per micro-batch and return the stream's progress metrics."""
    return replay_by_day(Exports(spark, data_dir).topic().read())


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics and return hourly traffic and rejection metrics."""
    workspace = Workspace.fresh(spark)
    volume = HourlyVolume(spark, workspace.path("hourly_volume"))
    await_termination(
        volume.start(
            Exports(spark, data_dir).topic(None), workspace.checkpoint("volume")
        )
    )
    return volume.read()


def read_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic as JSON files, and recover every record version from the files alone."""
    workspace = Workspace.fresh(spark)
    archive_dir = workspace.path("archive")
    topic = Exports(spark, data_dir).topic()
    await_termination(
        start_archive(topic, archive_dir, workspace.checkpoint("archive"))
    )
    return archived_versions(read_archive(spark, archive_dir))
