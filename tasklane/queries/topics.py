"""Reports on the topics and their consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasklane.operators.messages import (
    decode_messages,
    message_text,
    recover_wrapped_records,
)
from tasklane.plans.maintenance import write_compacted_topic
from tasklane.reports import consumers, delivery, drift, traffic
from tasklane.schema import KEY, POSITION, RECORD_FIELDS
from tasklane.sources.exports import Exports
from tasklane.workspace import Workspace


def decode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the messages of all topics as text and flag invalid UTF-8."""
    return decode_messages(Exports(spark, data_dir).all_messages())


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by day and reason, relative to the day's total traffic."""
    return traffic.daily_rejects(Exports(spark, data_dir).topic().read())


def recover_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the records that producers wrapped in an array or double-encoded."""
    recovered = recover_wrapped_records(Exports(spark, data_dir).topic().read())
    return recovered.select(
        "partition_id", "msg_offset", "element_no", "msg_ts", *RECORD_FIELDS
    )


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message as stored, superseded or rejected, with the rejection reason."""
    return traffic.message_fates(Exports(spark, data_dir).topic().read()).drop("topic")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the field names and value types observed in messages with the declared schema."""
    return drift.field_kinds(Exports(spark, data_dir).topic().read())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges within each topic partition."""
    return delivery.missing_offsets(Exports(spark, data_dir).all_messages())


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages that reached their partition after one with a later timestamp."""
    return delivery.late_arrivals(Exports(spark, data_dir).all_messages())


def compact_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the topic with one message per task; return it with superseded counts."""
    topic = Exports(spark, data_dir).topic()
    compacted = Workspace.fresh(spark).topic()
    stats = write_compacted_topic(topic, compacted)
    retained = (
        compacted.read().join(stats, list(POSITION)).withColumn("value", message_text())
    )
    return retained.select(
        KEY, "partition_id", "msg_offset", "msg_ts", "value", "superseded"
    )


def approx_daily_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct task count per day and the growth of the keyed table."""
    return traffic.estimated_daily_tasks(Exports(spark, data_dir).topic().read()).drop(
        "topic"
    )


def message_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message size quantiles per topic, for setting batch and message size limits."""
    return traffic.size_quantiles(Exports(spark, data_dir).all_messages())


def hot_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: tasks that account for at least 1% of the topic."""
    hot_keys = traffic.flooding_tasks(Exports(spark, data_dir).topic().read())
    return hot_keys.withColumnRenamed("task_rows", "estimated_rows")


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and bytes in every micro-batch that the consumers have planned."""
    exports = Exports(spark, data_dir)
    return consumers.batch_sizes(exports.offset_ranges(), exports.all_messages())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's lag, which is the backlog it must read on restart."""
    exports = Exports(spark, data_dir)
    return consumers.partition_lag(exports.offset_ranges(), exports.all_messages())


def commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each consumer's output freshness as daily send-to-commit latency."""
    exports = Exports(spark, data_dir)
    return consumers.commit_latencies(exports.offset_ranges(), exports.all_messages())


def reread_uncommitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse only the offset ranges that crashed consumers left uncommitted."""
    exports = Exports(spark, data_dir)
    return consumers.uncommitted_records(
        exports.offset_ranges(), exports.all_messages()
    )
