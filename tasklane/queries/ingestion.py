"""Queries that ingest topic messages into the keyed table."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tasklane.plans import runs
from tasklane.plans.maintenance import repair_from_releases, upsert_recovered
from tasklane.queries.common import (
    build_ingestion,
    load_stored_tasks,
    read_stored_table,
)
from tasklane.schema import (
    DEFAULT_LANGUAGE,
    DEFAULT_NAMESPACE,
    DEFAULT_TOPIC,
    KEY,
    RECORD_FIELDS,
)
from tasklane.sources.exports import Exports
from tasklane.streaming.ingest import start_quarantine
from tasklane.streaming.runner import supervised, await_termination
from tasklane.workspace import Workspace

EDITS_TOPIC = "task_edits"


def ingest_topic(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Stream the topic from its earliest offsets into an empty keyed table; return the table."""
    ingestion = build_ingestion(
        Workspace.fresh(spark, namespace), Exports(spark, data_dir).topic()
    )
    ingestion.run()
    return ingestion.table.read()


def ingest_with_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, upsert records recovered from the quarantine, and return the table."""
    ingestion = build_ingestion(
        Workspace.fresh(spark), Exports(spark, data_dir).topic()
    )
    ingestion.run()
    upsert_recovered(ingestion.quarantine, ingestion.table)
    return ingestion.table.read()


def daily_run(
    spark: SparkSession, data_dir: str, language: str = DEFAULT_LANGUAGE, days: int = 2
) -> DataFrame:
    """Publish and ingest the dataset into the stored table `days` times; return the table."""
    exports = Exports(spark, data_dir)
    workspace = Workspace.fresh(spark)
    ingestion = build_ingestion(workspace, workspace.topic())
    load_stored_tasks(exports, ingestion.table)
    for _ in range(days):
        runs.run_daily(exports.lines(), ingestion, workspace.rejected_lines(), language)
    return ingestion.table.read()


def ingest_resume(
    spark: SparkSession, data_dir: str, consumer: str = "ingest"
) -> DataFrame:
    """Resume ingestion from a crashed consumer's committed offsets; return the updated table."""
    exports = Exports(spark, data_dir)
    workspace = Workspace.fresh(spark)
    ingestion = build_ingestion(workspace, exports.topic(), consumer)
    load_stored_tasks(exports, ingestion.table)
    runs.resume_ingestion(
        ingestion, consumer, exports.offset_ranges(), workspace.offset_ranges()
    )
    return ingestion.table.read()


def ingest_two_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily records and manual edits concurrently; return rows with their source topic."""
    exports = Exports(spark, data_dir)
    workspace = Workspace.fresh(spark)
    with ExitStack() as stack:
        streams = []
        for name in (DEFAULT_TOPIC, EDITS_TOPIC):
            streams.append(
                build_ingestion(
                    workspace, exports.topic(name), f"ingest_{name}"
                ).start()
            )
            stack.enter_context(supervised(streams[-1]))
        for stream in streams:
            stream.awaitTermination()
    return (
        workspace.table()
        .read_stamped()
        .select(*RECORD_FIELDS, col("source").alias("topic"))
    )


def backfill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the keyed table by replaying the full history of scheduled runs."""
    exports = Exports(spark, data_dir)
    workspace = Workspace.fresh(spark)
    run_history = exports.runs()
    releases = exports.releases()
    runs.backfill(run_history, releases, build_ingestion(workspace, workspace.topic()))
    return runs.get_backfilled_records(run_history, releases, workspace.table())


def republish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored table to a new one through a topic, and return the copy."""
    workspace = Workspace.fresh(spark)
    ingestion = build_ingestion(workspace, workspace.topic())
    runs.copy_through_topic(read_stored_table(Exports(spark, data_dir)), ingestion)
    return ingestion.table.read()


def repair_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish missing and stale tasks, delete withdrawn ones; return each row with its action."""
    exports = Exports(spark, data_dir)
    workspace = Workspace.fresh(spark)
    ingestion = build_ingestion(workspace, workspace.topic())
    load_stored_tasks(exports, ingestion.table)
    actions = repair_from_releases(exports.releases(), ingestion)
    return ingestion.table.read().join(actions, KEY, "left").fillna("kept", ["action"])


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's invalid messages into a quarantine; return them with hex payloads."""
    workspace = Workspace.fresh(spark)
    quarantine = workspace.rejected_messages()
    topic = Exports(spark, data_dir).topic()
    await_termination(
        start_quarantine(topic, quarantine, workspace.checkpoint("quarantine"))
    )
    return quarantine.read().select(
        "partition_id",
        "msg_offset",
        "msg_ts",
        "reason",
        F.hex("msg_value").alias("value_hex"),
    )
