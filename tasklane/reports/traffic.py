"""Reports on topic traffic and ingestion outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    octet_length,
    percentile_approx,
    when,
)

from tasklane.functions.clock import utc_day
from tasklane.operators.latest import get_latest_per_key
from tasklane.operators.messages import (
    get_accepted_messages,
    is_accepted,
    parse_messages,
)
from tasklane.operators.offset_bitmaps import message_count, build_offset_bitmaps
from tasklane.schema import KEY, MESSAGE_ORDER, POSITION
from tasklane.session import checkpoint_dataframe

# A HyperLogLog sketch with 2**15 registers has a standard error of 0.6 percent.
_SKETCH_BITS = 15
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_PERCENTILES = (50, 90, 99)


def daily_rejects(messages: DataFrame) -> DataFrame:
    """Count rejected messages by UTC day and reason, with their `share` of the daily total."""
    parsed = parse_messages(messages, [KEY]).withColumn("msg_day", utc_day("msg_ts"))
    group_cols = ["msg_day", "reason"]
    return (
        build_offset_bitmaps(parsed, group_cols)
        .groupBy(*group_cols)
        .agg(message_count().alias("rejected"))
        .withColumn(
            "day_messages", F.sum("rejected").over(Window.partitionBy("msg_day"))
        )
        .filter(~is_accepted())
        .withColumn("share", col("rejected") / col("day_messages"))
    )


def message_fates(messages: DataFrame) -> DataFrame:
    """Classify each message as 'stored', 'overwritten' by a newer one, or 'rejected' with a reason.

    The latest messages are joined back on position, which is unique, to avoid skew on task ID.
    """
    task_id = when(is_accepted(), col(KEY)).alias(KEY)
    parsed = parse_messages(messages, [KEY]).select(*MESSAGE_ORDER, task_id, "reason")
    deduplicated = checkpoint_dataframe(parsed.distinct())
    latest_messages = get_latest_per_key(
        deduplicated.filter(is_accepted()), [KEY], MESSAGE_ORDER
    )
    stored = latest_messages.select(*POSITION, lit("stored").alias("status"))
    status = coalesce(
        "status", when(is_accepted(), "overwritten").otherwise("rejected")
    )
    return deduplicated.join(stored, list(POSITION), "left").select(
        *POSITION, KEY, status.alias("status"), "reason"
    )


def estimated_daily_tasks(messages: DataFrame) -> DataFrame:
    """Estimate distinct `tasks` and cumulative `tasks_so_far` per topic and UTC day.

    `accepted_rows` is exact and includes redeliveries. Only fixed-size sketches are shuffled.
    """
    daily = (
        get_accepted_messages(messages, [KEY])
        .groupBy("topic", utc_day("msg_ts").alias("msg_day"))
        .agg(
            count("*").alias("accepted_rows"),
            hll_sketch_agg(KEY, _SKETCH_BITS).alias("ids"),
        )
    )
    running_hll = hll_union_agg("ids").over(
        Window.partitionBy("topic").orderBy("msg_day")
    )
    return daily.withColumns(
        {
            "tasks": hll_sketch_estimate("ids"),
            "tasks_so_far": hll_sketch_estimate(running_hll),
        }
    ).drop("ids")


def size_quantiles(messages: DataFrame) -> DataFrame:
    """Compute size percentiles and the maximum per topic, over all delivered non-null payloads."""
    size_bytes = octet_length("msg_value").cast("long")
    fractions = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = percentile_approx(size_bytes, fractions, _QUANTILE_ACCURACY)
    return (
        messages.filter(col("msg_value").isNotNull())
        .groupBy("topic")
        .agg(
            count("*").alias("row_count"),
            F.max(size_bytes).alias("max_bytes"),
            *[
                quantiles[index].alias(f"p{p}_bytes")
                for index, p in enumerate(_PERCENTILES)
            ],
        )
    )


def flooding_tasks(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find hot keys: tasks whose `task_rows` are at least `min_share` of all `accepted_rows`.

    Redeliveries are included because they add to the topic's load. Both counts are exact.
    """
    counts = (
        get_accepted_messages(messages, [KEY])
        .groupBy(KEY)
        .agg(count("*").alias("task_rows"))
    )
    counts = counts.withColumn("accepted_rows", counts.agg(F.sum("task_rows")).scalar())
    return counts.filter(col("task_rows") / col("accepted_rows") >= min_share)
