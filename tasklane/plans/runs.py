"""End-to-end pipelines. Each stage starts only if the previous stage succeeded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, current_timestamp, lit

from tasklane.generation.completion import Model, complete_prompts, format_result_line
from tasklane.generation.settings import SAMPLING_SETTINGS, GenerationSettings
from tasklane.operators.positions import (
    get_committed_offsets,
    get_offset_ranges,
    filter_unread_messages,
)
from tasklane.operators.releases import RELEASE_KEY_COLUMNS, get_records_for_releases
from tasklane.plans.publishing import publish_release, publish_split
from tasklane.schema import DEFAULT_LANGUAGE, DEFAULT_SPLIT, KEY, RECORD_FIELDS
from tasklane.session import checkpoint_dataframe
from tasklane.sources.keyed_table import ParquetKeyedTable
from tasklane.sources.parquet_log import ParquetLog
from tasklane.sources.quarantine import Quarantine
from tasklane.sources.topics import FolderTopic
from tasklane.streaming.ingest import Ingestion


def run_daily(
    dataset: DataFrame,
    ingestion: Ingestion,
    line_quarantine: Quarantine,
    language: str = DEFAULT_LANGUAGE,
    split: str = DEFAULT_SPLIT,
) -> None:
    """Publish one split of a language, ingest all new messages on the topic, then stop.

    A rerun republishes every record but leaves the table's content unchanged.
    """
    publish_split(dataset, ingestion.topic, line_quarantine, language, split)
    ingestion.run()


def resume_ingestion(
    ingestion: Ingestion, consumer: str, prior_ranges: DataFrame, range_log: ParquetLog
) -> None:
    """Resume ingestion for a crashed `consumer` using only its logged offset ranges.

    Skips committed offsets and ingests the rest of the topic. The new ranges are then committed
    to `range_log` as the consumer's next batch, so lag reports reflect them and another restart
    does not reprocess them, even without the streaming checkpoint.
    """
    ranges = prior_ranges.unionByName(range_log.read()).filter(
        col("consumer") == consumer
    )
    committed = checkpoint_dataframe(get_committed_offsets(ranges))
    # Materialize before the stream starts to avoid committing messages that arrive too late for it.
    planned_ranges = checkpoint_dataframe(
        get_offset_ranges(
            filter_unread_messages(ingestion.topic.read(), committed)
        ).withColumn("planned_at", current_timestamp())
    )
    ingestion.run(committed=committed)
    next_batch_id = ranges.agg(coalesce(F.max("batch_id") + 1, lit(0))).scalar()
    batch_columns = {"consumer": lit(consumer), "batch_id": next_batch_id}
    range_log.append(
        planned_ranges.withColumns(
            {**batch_columns, "committed_at": current_timestamp()}
        )
    )


def backfill(runs: DataFrame, releases: DataFrame, ingestion: Ingestion) -> None:
    """Replay publishing and ingestion for all `runs`, regardless of their original outcome.

    All runs are published in one write. Each message uses the run's start time as its timestamp,
    the run id as its partition and the row id as its offset. Later runs therefore take precedence
    regardless of row order, and repeating a backfill only redelivers the same messages.
    """
    if not isinstance(ingestion.topic, FolderTopic):
        raise TypeError(
            "A backfill needs a FolderTopic, as a broker assigns positions itself"
        )
    run_records = get_records_for_releases(
        releases, runs.select(*RELEASE_KEY_COLUMNS, "run_id", "started_at")
    )
    ingestion.topic.publish_at(
        run_records,
        sent_at=col("started_at"),
        partition=col("run_id"),
        offset=col("row_id"),
    )
    ingestion.run()


def get_backfilled_records(
    runs: DataFrame, releases: DataFrame, table: ParquetKeyedTable
) -> DataFrame:
    """Return backfilled records with the `run_id` of their latest write and a count of `writes`."""
    run_records = get_records_for_releases(releases, runs.select(*RELEASE_KEY_COLUMNS))
    latest_records = table.read_stamped().select(
        *RECORD_FIELDS, col("source_partition").alias("run_id")
    )
    return latest_records.join(
        run_records.groupBy(KEY).agg(count("*").alias("writes")), KEY
    )


def copy_through_topic(records: DataFrame, ingestion: Ingestion) -> None:
    """Copy a keyed table's records to another table through the target table's topic."""
    ingestion.topic.publish(records)
    ingestion.run()


def run_release_pipeline(
    releases: DataFrame,
    ingestion: Ingestion,
    model: Model,
    language: str = DEFAULT_LANGUAGE,
    settings: GenerationSettings = SAMPLING_SETTINGS,
) -> DataFrame:
    """Publish and ingest a language's latest release, then run inference on the table's prompts.

    Returns `task_id`, `seq`, `prompt` and the printable `result`.
    """
    publish_release(releases, ingestion.topic, language)
    ingestion.run()
    completions = complete_prompts(
        ingestion.table.read().select(KEY, "prompt"), model, settings
    )
    return completions.select(KEY, "seq", "prompt", format_result_line())
