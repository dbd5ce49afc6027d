"""Change history of tasks across successive upserts.

Records are compared by digest, so their text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tasklane.functions.clock import utc_day
from tasklane.functions.records import (
    content_digest,
    differing_fields,
    fingerprint,
    has_valid_key,
)
from tasklane.operators.messages import get_accepted_messages
from tasklane.operators.sliced_window import SLICE_COLUMN, SlicedWindow
from tasklane.schema import KEY, MESSAGE_ORDER, REQUEST_ORDER


def task_versions(messages: DataFrame) -> DataFrame:
    """Return each task's versions with their validity interval, message count and changed fields.

    A version is a run of consecutive messages with equal content, so reverting to earlier
    content starts a new version. `valid_to` is null for the current version.

    Runs are detected within bounded slices of the sorted messages. Only the few tasks that span
    multiple slices need their runs merged across slice boundaries.
    """
    writes = get_accepted_messages(messages).select(
        KEY, *MESSAGE_ORDER, fingerprint().alias("content")
    )
    runs = _find_slice_runs(
        SlicedWindow([KEY], MESSAGE_ORDER).slice_by_sorting(writes.distinct())
    )
    joined = runs.join(
        _resolve_slice_boundaries(runs).hint("shuffle_hash"),
        [KEY, SLICE_COLUMN],
        "left",
    )
    previous = coalesce("before", "content_before")
    tail_messages = when(col("valid_to").isNull(), col("tail_messages"))
    return joined.filter(~col("content.digest").eqNullSafe(previous["digest"])).select(
        KEY,
        (col("run_no") + zeroifnull("numbered_from")).alias("version_no"),
        "valid_from",
        coalesce("valid_to", "tail_end").alias("valid_to"),
        (col("messages") + zeroifnull(tail_messages)).alias("messages"),
        when(previous.isNotNull(), differing_fields(runs.content, previous)).alias(
            "changed_fields"
        ),
    )


def _find_slice_runs(sliced_writes: DataFrame) -> DataFrame:
    """Find each task's runs of equal content, processing each slice independently."""
    slice_window = Window.partitionBy(KEY, SLICE_COLUMN)
    ordered_window = slice_window.orderBy(*MESSAGE_ORDER)
    numbered = sliced_writes.withColumns(
        {
            "before": lag("content").over(ordered_window),
            "place": row_number().over(ordered_window),
            "end": count("*").over(slice_window) + 1,
        }
    )
    return numbered.filter(
        ~col("content.digest").eqNullSafe(col("before.digest"))
    ).select(
        *(KEY, SLICE_COLUMN, "content", "before"),
        row_number().over(ordered_window).alias("run_no"),
        col("msg_ts").alias("valid_from"),
        lead("msg_ts").over(ordered_window).alias("valid_to"),
        (coalesce(lead("place").over(ordered_window), "end") - col("place")).alias(
            "messages"
        ),
    )


def _resolve_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Return each slice's preceding version and last-run continuation, for multi-slice tasks."""
    run_summary = struct(col("content.digest"), "valid_from", "valid_to", "messages")
    slices = runs.groupBy(KEY, SLICE_COLUMN).agg(
        F.max("run_no").alias("n_runs"),
        min_by(run_summary, "run_no").alias("first"),
        max_by("content", "run_no").alias("last"),
    )
    task_window = Window.partitionBy(KEY).orderBy(SLICE_COLUMN)
    continues_run = col("first.digest").eqNullSafe(col("content_before.digest"))
    new_versions = col("n_runs") - continues_run.cast("int")
    # Slices with the same preceding version are those in which that version continues or ends.
    version_window = Window.partitionBy(KEY, "version_before")
    version_end = when(continues_run, col("first.valid_to")).otherwise(
        col("first.valid_from")
    )
    return (
        slices.withColumn("content_before", lag("last").over(task_window))
        .withColumn(
            "version_before", F.sum(new_versions).over(task_window) - new_versions
        )
        .withColumn(
            "extra",
            F.sum(when(continues_run, col("first.messages"))).over(version_window),
        )
        .withColumn("ending", F.min(version_end).over(version_window))
        .select(
            *(KEY, SLICE_COLUMN, "content_before"),
            (col("version_before") - continues_run.cast("int")).alias("numbered_from"),
            lead("extra").over(task_window).alias("tail_messages"),
            lead("ending").over(task_window).alias("tail_end"),
            count("*").over(Window.partitionBy(KEY)).alias("n_slices"),
        )
        .filter(col("n_slices") > 1)
    )


def daily_changes(messages: DataFrame) -> DataFrame:
    """Count accepted `messages` and `added`, `changed` and `unchanged` tasks per UTC day.

    A task's last record of the day is compared with its latest record from any earlier day.
    """
    daily_latest = (
        get_accepted_messages(messages)
        .select(KEY, *MESSAGE_ORDER, content_digest().alias("digest"))
        .distinct()
        .groupBy(KEY, utc_day("msg_ts").alias("msg_day"))
        .agg(
            count("*").alias("messages"),
            max_by("digest", struct(*MESSAGE_ORDER)).alias("digest"),
        )
    )
    # A task has one row per day here, so an unsliced window is safe.
    previous_digest = lag("digest").over(Window.partitionBy(KEY).orderBy("msg_day"))
    return (
        daily_latest.withColumn("before", previous_digest)
        .groupBy("msg_day")
        .agg(
            F.sum("messages").alias("messages"),
            count_if(col("before").isNull()).alias("added"),
            count_if(col("before") != col("digest")).alias("changed"),
            count_if(col("before") == col("digest")).alias("unchanged"),
        )
    )


def request_outcomes(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each insert request's `outcome` if all were applied to `stored` in timestamp order.

    The outcome is 'inserted', 'updated', 'unchanged', or 'rejected' if there is no valid task id.
    """
    digest = content_digest().alias("digest")
    accepted = requests.filter(has_valid_key()).select(KEY, *REQUEST_ORDER, digest)
    # A stored row has a null timestamp and request id, so it sorts before its task's requests.
    writes = accepted.unionByName(
        stored.select(KEY, digest), allowMissingColumns=True
    ).distinct()
    window = SlicedWindow([KEY], REQUEST_ORDER)
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == col("digest"), "unchanged")
        .otherwise("updated")
    )
    applied = (
        window.with_previous(window.slice_by_sorting(writes), "before", col("digest"))
        .filter(col("request_id").isNotNull())
        .select("request_id", KEY, outcome.alias("outcome"))
    )
    rejected = requests.filter(~has_valid_key()).select("request_id", KEY).distinct()
    return applied.unionByName(rejected.withColumn("outcome", lit("rejected")))
