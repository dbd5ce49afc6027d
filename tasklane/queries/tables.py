"""Queries that create, update, read and validate the keyed table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tasklane.functions.records import has_valid_key
from tasklane.operators.writes import build_request_writes
from tasklane.plans import maintenance
from tasklane.queries.common import load_stored_tasks, read_stored_table
from tasklane.reports import history
from tasklane.reports import table as table_reports
from tasklane.schema import DEFAULT_NAMESPACE, KEY, RECORD_FIELDS
from tasklane.session import checkpoint_dataframe
from tasklane.sources.exports import Exports
from tasklane.workspace import Workspace

RESTORE_INSTANT = datetime(2024, 4, 27, tzinfo=UTC)
COMPACTION_INSTANT = datetime(2024, 4, 30, tzinfo=UTC)


def create_store(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Create and load the keyed table, call `create` again as later runs do, and describe it."""
    table = Workspace.fresh(spark, namespace).table()
    load_stored_tasks(Exports(spark, data_dir), table)
    table.create()
    return table.describe()


def bulk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all direct insert requests into the stored table and return the table."""
    exports = Exports(spark, data_dir)
    workspace = Workspace.fresh(spark)
    table = workspace.table()
    load_stored_tasks(exports, table)
    maintenance.upsert_requests(
        exports.requests(), table, workspace.rejected_requests()
    )
    return table.read()


def compact_write_log(
    spark: SparkSession, data_dir: str, before: datetime = COMPACTION_INSTANT
) -> DataFrame:
    """Log all valid insert requests, compact writes older than `before`, and return the log."""
    table = Workspace.fresh(spark).table()
    table.create()
    table.upsert(
        build_request_writes(
            Exports(spark, data_dir).requests().filter(has_valid_key())
        )
    )
    table.compact(before)
    return table.log.read().select(
        col("source_offset").alias("request_id"),
        col("written_at").alias("requested_at"),
        *RECORD_FIELDS,
    )


def table_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = RESTORE_INSTANT
) -> DataFrame:
    """Restore the keyed table as of `instant` and return it with each row's write timestamp."""
    table = Workspace.fresh(spark).table()
    maintenance.restore_as_of(Exports(spark, data_dir).topic(), instant, table)
    return table.read_stamped().select(*RECORD_FIELDS, "written_at")


def read_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read task ids and prompts from the keyed table, looked up by namespace and name."""
    return read_stored_table(Exports(spark, data_dir)).select(KEY, "prompt")


def first_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prompt with the smallest task id, as a deterministic smoke test."""
    return table_reports.first_records(read_prompts(spark, data_dir), 1)


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print a truncated preview of the keyed table's first records and return them in full."""
    preview = checkpoint_dataframe(
        table_reports.preview(read_stored_table(Exports(spark, data_dir)))
    )
    preview.show(table_reports.PREVIEW_ROWS)
    return preview


def profile_table_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, empty strings and bytes in each column after lenient parsing."""
    return table_reports.field_profile(Exports(spark, data_dir).stored_tasks())


def reconcile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tasks that are missing, stale, or withdrawn but still stored."""
    exports = Exports(spark, data_dir)
    return table_reports.find_release_mismatches(
        exports.releases(), exports.stored_tasks()
    )


def upsert_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored values that the insert requests would overwrite, populate or clear."""
    exports = Exports(spark, data_dir)
    return table_reports.pending_overwrites(exports.requests(), exports.stored_tasks())


def insert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each insert request as inserted, updated, unchanged or rejected."""
    exports = Exports(spark, data_dir)
    return history.request_outcomes(exports.requests(), exports.stored_tasks())


def task_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each task's versions from the topic, with validity intervals and changed fields."""
    return history.task_versions(Exports(spark, data_dir).topic().read())


def daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tasks added, changed or rewritten unchanged each day."""
    return history.daily_changes(Exports(spark, data_dir).topic().read())
