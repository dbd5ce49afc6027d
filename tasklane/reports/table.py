"""Profiling and reconciliation reports for the keyed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    row_number,
    struct,
    when,
)

from tasklane.functions.records import differing_fields, fingerprint, has_valid_key
from tasklane.functions.tokens import token_count
from tasklane.generation.settings import SAMPLING_SETTINGS
from tasklane.operators.latest import get_latest_per_key
from tasklane.operators.releases import get_latest_revisions, get_records_for_releases
from tasklane.schema import KEY, RECORD_FIELDS, REQUEST_ORDER, VALUE_FIELDS

PREVIEW_ROWS = 20


def first_records(records: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows in bytewise task ID order, without a full sort.

    The cutoff ID is computed first, so other columns are read only from blocks with matching rows.
    """
    cutoff_id = records.select(KEY).orderBy(KEY).limit(limit).agg(F.max(KEY)).scalar()
    return records.filter(col(KEY) <= cutoff_id).orderBy(KEY).limit(limit)


def preview(records: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `limit` records with a 1-based `row_no` followed by all record fields."""
    row_no = row_number().over(Window.orderBy(KEY))
    return first_records(records, limit).select(row_no.alias("row_no"), *RECORD_FIELDS)


def field_profile(records: DataFrame) -> DataFrame:
    """Compute null counts, empty string counts and byte sizes per field in a single pass."""

    def build_field_stats(field_name: str) -> Column:
        size_bytes = octet_length(field_name).cast("long")
        return struct(
            lit(field_name).alias("field_name"),
            count("*").alias("row_count"),
            count_if(size_bytes.isNull()).alias("null_count"),
            count_if(size_bytes == 0).alias("empty_count"),
            coalesce(F.sum(size_bytes), lit(0)).alias("total_bytes"),
            F.max(size_bytes).alias("max_bytes"),
        )

    profile = records.agg(array(*map(build_field_stats, RECORD_FIELDS)).alias("fields"))
    return profile.select(inline("fields"))


def token_budgets(
    records: DataFrame, max_length: int = SAMPLING_SETTINGS.max_length
) -> DataFrame:
    """Compute the tokens left for each completion (`room`). `max_length` includes the prompt."""
    used = col("prompt_tokens")
    remaining = when(used < max_length, max_length - used).when(used >= max_length, 0)
    return (
        records.select(KEY, token_count(col("prompt")).alias("prompt_tokens"))
        .withColumn("room", remaining)
        .withColumn("can_complete", coalesce(col("room") > 0, lit(False)))
    )


def pending_overwrites(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Dry-run a bulk upsert of `requests` and return each stored value it would change.

    The `effect` is 'erased' if the value becomes null, 'filled' if it was null, else 'replaced'.
    """

    def diff_field(field_name: str) -> Column:
        old = col(f"old.{field_name}")
        new = col(f"new.{field_name}")
        effect = (
            when(new.isNull(), "erased")
            .when(old.isNull(), "filled")
            .otherwise("replaced")
        )
        details = struct(
            lit(field_name).alias("field_name"),
            "request_id",
            old.alias("old_value"),
            new.alias("new_value"),
            effect.alias("effect"),
        )
        return when(~old.eqNullSafe(new), details)

    latest_requests = get_latest_per_key(
        requests.filter(has_valid_key()), [KEY], REQUEST_ORDER
    )
    joined = latest_requests.alias("new").join(stored.alias("old"), KEY)
    return joined.select(
        KEY, inline(array_compact(array(*map(diff_field, VALUE_FIELDS))))
    )


def find_release_mismatches(releases: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the tasks that differ between the table and the latest releases.

    The `status` is 'missing' (only in the releases), 'extra' (only in the table) or 'different'
    (see `differing_fields`). Fingerprints are shuffled instead of full records.
    """
    current = get_records_for_releases(releases, get_latest_revisions(releases)).filter(
        has_valid_key()
    )
    row_fingerprint = fingerprint()
    versions = current.select(KEY, "row_id", row_fingerprint.alias("expected"))
    expected = get_latest_per_key(versions, [KEY], ["row_id"])
    joined = expected.join(
        stored.select(KEY, row_fingerprint.alias("actual")), KEY, "full"
    )

    left, right = col("expected"), col("actual")
    status = (
        when(right.isNull(), "missing")
        .when(left.isNull(), "extra")
        .otherwise("different")
    )
    mismatched_fields = when(status == "different", differing_fields(left, right))
    return joined.filter(~left.eqNullSafe(right)).select(
        KEY, status.alias("status"), mismatched_fields.alias("differing_fields")
    )
