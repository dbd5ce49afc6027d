"""Queries that load, validate and publish the dataset to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from tasklane.functions.json_text import ascii_json
from tasklane.operators.items import get_invalid_lines
from tasklane.operators.messages import parse_messages
from tasklane.operators.releases import get_latest_release
from tasklane.plans import publishing
from tasklane.reports.delivery import run_deliveries
from tasklane.schema import (
    DEFAULT_LANGUAGE,
    DEFAULT_SPLIT,
    DEFAULT_TOPIC,
    KEY,
    RECORD_FIELDS,
)
from tasklane.sources.dataset_folder import DatasetFolder
from tasklane.sources.exports import Exports
from tasklane.workspace import Workspace


def publish_dataset(
    spark: SparkSession,
    data_dir: str,
    language: str = DEFAULT_LANGUAGE,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Publish a language's test split and return the messages as a consumer would parse them."""
    workspace = Workspace.fresh(spark)
    target_topic = workspace.topic(topic)
    lines = Exports(spark, data_dir).lines()
    publishing.publish_lines(lines, target_topic, workspace.rejected_lines(), language)
    has_key = col("msg_key").isNotNull().alias("has_key")
    return parse_messages(target_topic.read()).select("topic", has_key, *RECORD_FIELDS)


def load_dataset_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw lines as typed records by language and split, and read them back."""
    workspace = Workspace.fresh(spark)
    folder = DatasetFolder(spark, workspace.path("dataset"))
    publishing.load_lines(
        Exports(spark, data_dir).lines(), folder, workspace.rejected_lines()
    )
    return folder.read()


def scan_release(
    spark: SparkSession,
    data_dir: str,
    language: str = DEFAULT_LANGUAGE,
    split: str = DEFAULT_SPLIT,
) -> DataFrame:
    """Read one split of a language's latest columnar release as records."""
    return get_latest_release(Exports(spark, data_dir).releases(), language, split)


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dataset lines that fail validation, with the rejection reason."""
    return get_invalid_lines(Exports(spark, data_dir).lines()).drop("item_json")


def publish_until_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each language only up to its first invalid line, and report where it stopped."""
    lines = Exports(spark, data_dir).lines()
    return publishing.publish_lines_until_invalid(lines, Workspace.fresh(spark).topic())


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise the stored records as Python producers do, for consumers that hash payloads."""
    records = Exports(spark, data_dir).stored_tasks()
    encoded = records.select(KEY, ascii_json(RECORD_FIELDS).alias("message"))
    return encoded.withColumn("message_bytes", octet_length("message").cast("long"))


def publish_all_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every language's latest release and return a summary per language."""
    releases = Exports(spark, data_dir).releases()
    return publishing.publish_newest_releases(releases, Workspace.fresh(spark).topic())


def publish_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return only the tasks added or changed in the latest releases."""
    releases = Exports(spark, data_dir).releases()
    return publishing.publish_changes(releases, Workspace.fresh(spark).topic())


def audit_run_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect silent message loss by comparing each run's expected and delivered tasks."""
    exports = Exports(spark, data_dir)
    return run_deliveries(exports.runs(), exports.releases(), exports.topic().read())
