"""Publish dataset items to a topic."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    min_by,
    when,
)

from tasklane.functions.records import has_valid_key
from tasklane.operators.items import (
    LINE_COLUMNS,
    validate_lines,
    format_lines,
    select_split,
    format_lines_with_rejects,
)
from tasklane.operators.joins import lookup_join
from tasklane.operators.releases import (
    get_latest_release,
    get_latest_revisions,
    get_records_for_releases,
    find_release_changes,
)
from tasklane.schema import DEFAULT_LANGUAGE, DEFAULT_SPLIT, KEY, RECORD_FIELDS
from tasklane.session import cached, checkpoint_dataframe
from tasklane.sources.dataset_files import read_files
from tasklane.sources.dataset_folder import DatasetFolder
from tasklane.sources.quarantine import Quarantine
from tasklane.sources.topics import Topic


def load_lines(lines: DataFrame, folder: DatasetFolder, quarantine: Quarantine) -> None:
    """Store valid JSON lines as typed records and quarantine invalid ones."""
    _route_lines(lines, folder.write, quarantine)


def publish_files(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    quarantine: Quarantine,
    languages: Sequence[str] | None = None,
    split: str = DEFAULT_SPLIT,
) -> None:
    """Publish one split of a downloaded dataset's languages, preserving file and item order.

    Invalid items and unreadable files are quarantined with their path and rejection reason.
    """
    lines = read_files(spark, folder, languages, split)
    _route_lines(lines, partial(topic.publish, order="line_id"), quarantine)


def publish_split(
    dataset: DataFrame,
    topic: Topic,
    quarantine: Quarantine,
    language: str = DEFAULT_LANGUAGE,
    split: str = DEFAULT_SPLIT,
) -> None:
    """Publish one language and split from a dataset of JSON lines or columnar releases."""
    if "item_json" in dataset.columns:
        publish_lines(dataset, topic, quarantine, language, split)
    else:
        publish_release(dataset, topic, language, split)


def publish_lines(
    lines: DataFrame,
    topic: Topic,
    quarantine: Quarantine,
    language: str = DEFAULT_LANGUAGE,
    split: str = DEFAULT_SPLIT,
) -> None:
    """Publish the valid JSON lines of one language and split, and quarantine invalid ones."""
    selected = select_split(lines, language, split)
    _route_lines(selected, partial(topic.publish, order="line_id"), quarantine)


def publish_lines_until_invalid(
    lines: DataFrame, topic: Topic, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """Publish only the lines that precede each language's first invalid line.

    Returns one row per language with its `line_count` and `published` count. If publishing stopped,
    `stop_line_id` identifies the invalid line and `stop_field` is its first missing required field.
    """
    lines = lines.filter(col("split") == split)
    invalid_id = when(col("reason").isNotNull(), col("line_id"))
    cutoffs = checkpoint_dataframe(
        validate_lines(lines)
        .select(
            "config", invalid_id.alias("invalid_id"), get("missing", 0).alias("field")
        )
        .groupBy("config")
        .agg(
            count("*").alias("line_count"),
            F.min("invalid_id").alias("stop_line_id"),
            min_by("field", "invalid_id").alias("stop_field"),
        )
    )
    stop_line_id = col("stop_line_id")
    is_before_cutoff = stop_line_id.isNull() | (col("line_id") < stop_line_id)
    lines_with_cutoffs = lookup_join(lines, cutoffs, ["config"])
    topic.publish(
        format_lines(lines_with_cutoffs.filter(is_before_cutoff)), order="line_id"
    )
    return (
        lines_with_cutoffs.groupBy(*cutoffs.columns)
        .agg(count_if(is_before_cutoff).alias("published"))
        .select("config", "line_count", "published", "stop_line_id", "stop_field")
    )


def publish_release(
    releases: DataFrame,
    topic: Topic,
    language: str = DEFAULT_LANGUAGE,
    split: str = DEFAULT_SPLIT,
) -> None:
    """Publish one split of a language's latest release."""
    topic.publish(get_latest_release(releases, language, split), order="row_id")


def publish_newest_releases(
    releases: DataFrame, topic: Topic, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """Publish every language's latest release in a single write.

    Returns one row per language with its `revision` and counts of `messages` sent, messages with
    no valid task id (`without_id`), and distinct valid task ids (`tasks`).
    """
    latest_revisions = get_latest_revisions(releases)
    records = get_records_for_releases(releases, latest_revisions, split)
    topic.publish(records, order="row_id")
    counts = records.groupBy("config").agg(
        count("*").alias("messages"),
        count_if(~has_valid_key()).alias("without_id"),
        count_distinct(when(has_valid_key(), col(KEY))).alias("tasks"),
    )
    return latest_revisions.join(counts, "config", "left").fillna(
        0, ["messages", "without_id", "tasks"]
    )


def publish_changes(
    releases: DataFrame, topic: Topic, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """Publish and return only the records added or changed in each language's latest release."""
    changes = checkpoint_dataframe(find_release_changes(releases, split))
    topic.publish(changes, order="row_id")
    return changes.drop("row_id")


def _route_lines(
    lines: DataFrame, write_records: Callable[[DataFrame], None], quarantine: Quarantine
) -> None:
    """Parse the lines once, pass valid records to `write_records` and quarantine the rest."""
    with cached(format_lines_with_rejects(lines)) as parsed:
        is_valid = col("reject").isNull()
        write_records(parsed.filter(is_valid).select(*LINE_COLUMNS, *RECORD_FIELDS))
        quarantine.add(parsed.filter(~is_valid).select(*LINE_COLUMNS, "reject.*"))
