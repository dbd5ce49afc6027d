"""Reports on message delivery completeness and ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    when,
    zip_with,
)

from tasklane.functions.records import has_valid_key
from tasklane.operators.joins import range_join
from tasklane.operators.messages import get_accepted_messages
from tasklane.operators.offset_bitmaps import (
    last_offset,
    build_offset_bitmaps,
    present_offsets,
)
from tasklane.operators.releases import RELEASE_KEY_COLUMNS, get_records_for_releases
from tasklane.operators.sliced_window import SlicedWindow
from tasklane.schema import KEY, PARTITION, POSITION

# Runs last minutes or hours; 2**30 microseconds are about 18 minutes.
_TIME_BIN_BITS = 30
_MAX_LONG = 2**63 - 1


def missing_offsets(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets between two existing offsets in a partition."""
    window = SlicedWindow(PARTITION, ["word_no"])
    bitmaps = window.slice_by_number(build_offset_bitmaps(messages))
    bitmaps = window.with_previous(bitmaps, "offset_before", last_offset())
    is_contiguous = (last_offset() - col("offset_before")).eqNullSafe(bit_count("bits"))

    def find_gap(previous: Column, current: Column) -> Column:
        gap = struct(
            (previous + 1).alias("first_missing"), (current - 1).alias("last_missing")
        )
        return when(current - 1 > previous, gap)

    gaps = zip_with(concat(array("offset_before"), "offsets"), "offsets", find_gap)
    return (
        bitmaps.filter(~is_contiguous)
        .withColumn("offsets", present_offsets())
        .select(*PARTITION, inline(array_compact(gaps)))
        .withColumn("missing", col("last_missing") - col("first_missing") + 1)
    )


def late_arrivals(messages: DataFrame) -> DataFrame:
    """Return messages older than one at a lower offset in their partition, with their lateness."""
    window = SlicedWindow(PARTITION, ["msg_offset"])
    arrivals = window.slice_by_number(messages.select(*POSITION, "msg_ts").distinct())
    return (
        window.with_earlier_max(arrivals, "newest_before", col("msg_ts"))
        .filter(col("msg_ts") < col("newest_before"))
        .select(*POSITION, "msg_ts", "newest_before")
        .withColumn("late_micros", unix_micros("newest_before") - unix_micros("msg_ts"))
    )


def run_deliveries(
    runs: DataFrame, releases: DataFrame, messages: DataFrame
) -> DataFrame:
    """Count the tasks in each run's release that reached the topic during the run.

    A message counts toward every run whose time range contains it, regardless of producer. An
    unfinished run has no upper bound. `first_missing` is the smallest undelivered task id.
    """
    arrivals = get_accepted_messages(messages, [KEY]).select(KEY, "msg_ts")
    run_arrivals = range_join(
        arrivals,
        runs.select("run_id", "started_at", "ended_at"),
        on=[],
        point=unix_micros("msg_ts"),
        between=(
            unix_micros("started_at"),
            coalesce(unix_micros("ended_at"), lit(_MAX_LONG)),
        ),
        bin_bits=_TIME_BIN_BITS,
    )
    join_keys = ["run_id", KEY]
    delivered = (
        run_arrivals.select(*join_keys).distinct().withColumn("arrived", lit(True))
    )
    expected = get_records_for_releases(
        releases, runs.select(*RELEASE_KEY_COLUMNS, "run_id")
    ).filter(has_valid_key())
    is_missing = col("arrived").isNull()
    counts = (
        expected.select(*join_keys)
        .distinct()
        .join(delivered, join_keys, "left")
        .groupBy("run_id")
        .agg(
            count("*").alias("expected"),
            count("arrived").alias("delivered"),
            count_if(is_missing).alias("missing"),
            F.min(when(is_missing, col(KEY))).alias("first_missing"),
        )
    )
    report = runs.select("run_id", "config", "run_state").join(counts, "run_id", "left")
    return report.fillna(0, ["expected", "delivered", "missing"])
