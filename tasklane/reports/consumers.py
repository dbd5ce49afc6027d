"""Consumer progress reports based on logged offset ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    lit,
    octet_length,
    percentile_approx,
    unix_micros,
    when,
)

from tasklane.functions.clock import utc_day
from tasklane.operators.joins import lookup_join
from tasklane.operators.messages import parse_messages
from tasklane.operators.offset_bitmaps import (
    last_offset,
    message_count,
    build_offset_bitmaps,
)
from tasklane.operators.positions import (
    get_committed_offsets,
    join_messages_to_ranges,
    is_unread,
    build_range_prefilter,
)
from tasklane.schema import PARTITION, POSITION, RECORD_FIELDS, WRITE_VERSION_COLUMNS

_BATCH = ["consumer", "batch_id"]
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def batch_sizes(ranges: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the message count, `value_bytes` and commit status of each planned micro-batch."""
    sizes = messages.select(
        *POSITION, octet_length("msg_value").alias("size")
    ).distinct()
    totals = (
        join_messages_to_ranges(sizes, ranges, distinct=True)
        .groupBy(*_BATCH)
        .agg(count("*").alias("messages"), F.sum("size").alias("value_bytes"))
    )
    is_committed = every(col("committed_at").isNotNull()).alias("is_committed")
    batches = ranges.groupBy(*_BATCH).agg(is_committed)
    return totals.join(batches, _BATCH, "right").fillna(0, ["messages", "value_bytes"])


def uncommitted_records(ranges: DataFrame, messages: DataFrame) -> DataFrame:
    """Parse the messages in planned but uncommitted offset ranges, including invalid messages."""
    uncommitted = ranges.filter(col("committed_at").isNull())
    candidates = messages.filter(build_range_prefilter(uncommitted)).select(
        *POSITION, "msg_value"
    )
    matched = join_messages_to_ranges(candidates, uncommitted)
    dedup_keys = [*_BATCH, *POSITION]
    return parse_messages(matched.dropDuplicates(dedup_keys)).select(
        *dedup_keys, *RECORD_FIELDS
    )


def partition_lag(ranges: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the `pending` messages for each consumer on each partition of its topics.

    If a consumer has no committed offset for a partition, all of its messages are pending.
    Message values are not read.
    """
    subscriptions = ranges.select("consumer", "topic").distinct()
    subscribed = lookup_join(
        messages.select(*POSITION, "msg_ts"), subscriptions, ["topic"]
    )
    with_commits = lookup_join(
        subscribed, get_committed_offsets(ranges), ["consumer", *PARTITION], "left"
    )
    bitmaps = build_offset_bitmaps(
        with_commits.withColumn("unread", is_unread()),
        ["consumer", "committed_offset", "unread"],
        F.min("msg_ts").alias("oldest"),
    )
    unread = col("unread")
    return bitmaps.groupBy("consumer", *PARTITION, "committed_offset").agg(
        (F.max(last_offset()) + 1).alias("log_end_offset"),
        message_count(unread).alias("pending"),
        F.min(when(unread, col("oldest"))).alias("oldest_pending"),
    )


def commit_latencies(ranges: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute send-to-commit latency per consumer, topic and UTC day.

    Latency is measured to the earliest commit that covers a message, and clock skew can make it
    negative. The counts and `max_micros` are exact. `p50_micros` and `p99_micros` use bounded-size
    sketches, which avoid a sort regardless of daily volume. Latencies are null without a commit.
    """
    sent = (
        messages.select(*POSITION, "msg_ts")
        .distinct()
        .withColumn("msg_day", utc_day("msg_ts"))
    )
    committed = ranges.filter(col("committed_at").isNotNull())
    quantiles = percentile_approx("wait", [0.5, 0.99], _QUANTILE_ACCURACY)
    group_keys = ["consumer", "topic", "msg_day"]
    latencies = (
        join_messages_to_ranges(sent, committed, distinct=True)
        .groupBy(*group_keys, "partition_id", "msg_offset")
        .agg(F.min(unix_micros("committed_at") - unix_micros("msg_ts")).alias("wait"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("committed_messages"),
            quantiles[0].alias("p50_micros"),
            quantiles[1].alias("p99_micros"),
            F.max("wait").alias("max_micros"),
        )
    )
    daily_counts = sent.groupBy("topic", "msg_day").agg(count("*").alias("messages"))
    consumer_counts = daily_counts.join(
        ranges.select("consumer", "topic").distinct(), "topic"
    )
    return consumer_counts.join(latencies, group_keys, "left").fillna(
        0, ["committed_messages"]
    )


def ingested_counts(history: DataFrame, rejects: DataFrame) -> DataFrame:
    """Count `accepted` writes in a table's history and `rejected` messages per partition.

    Rows are not deduplicated. For an ingestion that keeps history, the two counts sum to the
    number of messages read from `first_offset` to `last_offset`, which can be used to verify the
    ingestion after a crash.
    """
    _, *source_columns = WRITE_VERSION_COLUMNS
    accepted = (
        history.select(*source_columns).toDF(*POSITION).withColumn("logged", lit(True))
    )
    rejected = rejects.select(*POSITION, lit(False).alias("logged"))
    return (
        accepted.unionByName(rejected)
        .groupBy(*PARTITION)
        .agg(
            count_if("logged").alias("accepted"),
            count_if(~col("logged")).alias("rejected"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
