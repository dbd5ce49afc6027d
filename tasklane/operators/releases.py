"""Select and compare releases. A release is a full snapshot of one language at one revision."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from tasklane.functions.records import content_digest, has_valid_key
from tasklane.operators.items import format_columns, select_split
from tasklane.operators.joins import lookup_join
from tasklane.operators.latest import get_latest_per_key
from tasklane.schema import DEFAULT_LANGUAGE, DEFAULT_SPLIT, KEY, RECORD_FIELDS
from tasklane.session import checkpoint_dataframe

RELEASE_KEY_COLUMNS = ("config", "revision")


def format_release_records(releases: DataFrame) -> DataFrame:
    """Format release rows as `row_id`, `config`, `revision`, `split` and the record fields."""
    return format_columns(releases.withColumnRenamed("import_raw", "import"))


def get_latest_release(
    releases: DataFrame, language: str = DEFAULT_LANGUAGE, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """Return a split's records and `row_id` at the language's latest revision across all splits."""
    records = select_split(format_release_records(releases), language, split)
    latest_revision = (
        releases.filter(col("config") == language).agg(F.max("revision")).scalar()
    )
    return records.filter(col("revision") == latest_revision).select(
        "row_id", *RECORD_FIELDS
    )


def get_latest_revisions(releases: DataFrame) -> DataFrame:
    """Eagerly compute the latest revision of each language across all splits."""
    return checkpoint_dataframe(
        releases.groupBy("config").agg(F.max("revision").alias("revision"))
    )


def get_records_for_releases(
    releases: DataFrame, release_keys: DataFrame, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """Join one split's records to `release_keys`, returning one row per match."""
    return lookup_join(
        format_release_records(releases).filter(col("split") == split),
        release_keys,
        RELEASE_KEY_COLUMNS,
    )


def find_release_changes(releases: DataFrame, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Return the records 'added' or 'changed' (`change_kind`) in each language's latest release.

    Duplicate tasks within a release resolve to the highest `row_id`. For the previous release,
    only digests are shuffled.
    """
    revision_rank = row_number().over(
        Window.partitionBy("config").orderBy(desc("revision"))
    )
    recent_revisions = (
        releases.select(*RELEASE_KEY_COLUMNS)
        .distinct()
        .withColumn("age", revision_rank)
        .filter("age <= 2")
    )
    records = get_records_for_releases(
        releases, checkpoint_dataframe(recent_revisions), split
    ).filter(has_valid_key())
    task_keys = ["config", KEY]

    current = get_latest_per_key(records.filter("age = 1"), task_keys, ["row_id"])
    previous_digests = records.filter("age = 2").select(
        *task_keys, "row_id", content_digest().alias("old")
    )
    previous = get_latest_per_key(previous_digests, task_keys, ["row_id"]).drop(
        "row_id"
    )

    change_kind = when(col("old").isNull(), "added").when(
        col("old") != content_digest(), "changed"
    )
    return (
        current.join(previous, task_keys, "left")
        .select("row_id", "config", change_kind.alias("change_kind"), *RECORD_FIELDS)
        .filter(col("change_kind").isNotNull())
    )


def find_required_repairs(
    releases: DataFrame, stored: DataFrame, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """Return the changes needed to reconcile a keyed table with the latest releases.

    Duplicate tasks resolve to the highest `row_id`. `action` is 'added' for a missing record,
    'replaced' for a mismatched one, or 'removed' for a stored task found only in older releases.
    Tasks that were never released are ignored. For the table, only digests are shuffled.
    """
    latest_records = get_records_for_releases(
        releases, get_latest_revisions(releases), split
    ).filter(has_valid_key())
    expected = get_latest_per_key(latest_records, [KEY], ["row_id"]).withColumn(
        "wanted", content_digest()
    )
    released_task_ids = (
        releases.filter((col("split") == split) & has_valid_key())
        .select(KEY)
        .distinct()
    )
    expected_digest = col("wanted")
    stored_digest = col("held")
    action = (
        when(expected_digest.isNull(), "removed")
        .when(stored_digest.isNull(), "added")
        .otherwise("replaced")
    )
    return (
        released_task_ids.join(expected, KEY, "left")
        .join(stored.select(KEY, content_digest().alias("held")), KEY, "left")
        .filter(~expected_digest.eqNullSafe(stored_digest))
        .select(*RECORD_FIELDS, action.alias("action"))
    )
