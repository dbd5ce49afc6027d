"""Identify read and unread messages from a consumer's logged offset ranges.

`start_offset` is inclusive and `end_offset` is exclusive.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from statistics import median_high

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, ntile, struct

from tasklane.operators.joins import lookup_join, range_join
from tasklane.schema import PARTITION, POSITION

_OFFSET_BIN_BITS = 7
# Maximum number of bounds pushed down to a scan for file skipping. A join makes the result exact.
MAX_SCAN_BOUNDS = 256
# Bisecting this many partitions or fewer would add about as many comparisons as it saves.
_MAX_UNSPLIT_PARTITIONS = 4


def get_committed_offsets(ranges: DataFrame) -> DataFrame:
    """Return the resume offset for each consumer and partition with at least one commit."""
    committed = ranges.filter(col("committed_at").isNotNull())
    return committed.groupBy("consumer", *PARTITION).agg(
        F.max("end_offset").alias("committed_offset")
    )


def is_unread() -> Column:
    """Return a predicate for messages at or after `committed_offset`, or with no commit."""
    return col("committed_offset").isNull() | (
        col("msg_offset") >= col("committed_offset")
    )


def filter_unread_messages(messages: DataFrame, committed: DataFrame) -> DataFrame:
    """Filter a batch or stream to unread messages, given one consumer's committed offsets."""
    resume_offsets = committed.select(*PARTITION, "committed_offset")
    offsets_by_topic = defaultdict(list)
    for row in resume_offsets.orderBy(desc("committed_offset")).take(MAX_SCAN_BOUNDS):
        offsets_by_topic[row.topic].append(row)
    consumed_predicates = [
        (col("topic") == topic) & _is_before_resume_offset(rows)
        for topic, rows in offsets_by_topic.items()
    ]
    joined = lookup_join(
        messages.filter(~_balanced_or(consumed_predicates)),
        resume_offsets,
        PARTITION,
        "left",
    )
    return joined.filter(is_unread()).select(*messages.columns)


def build_range_prefilter(ranges: DataFrame) -> Column:
    """Build a pushdown predicate that matches all messages in `ranges`, with few false positives.

    Uses one bounding box per partition, grouping adjacent partitions beyond `MAX_SCAN_BOUNDS`.
    """
    partition_bounds = ranges.groupBy(*PARTITION).agg(
        F.min("start_offset").alias("first"), (F.max("end_offset") - 1).alias("last")
    )
    bucket = ntile(MAX_SCAN_BOUNDS).over(Window.partitionBy(lit(0)).orderBy(*PARTITION))
    lower_bounds = struct(*map(F.min, (*PARTITION, "first"))).alias("lows")
    upper_bounds = struct(*map(F.max, (*PARTITION, "last"))).alias("highs")
    predicates = []
    for bounds in (
        partition_bounds.withColumn("box", bucket)
        .groupBy("box")
        .agg(lower_bounds, upper_bounds)
        .collect()
    ):
        topic_filter, partition_filter, offset_filter = (
            col(name).between(low, high)
            for name, low, high in zip(POSITION, bounds.lows, bounds.highs, strict=True)
        )
        predicates.append(topic_filter & partition_filter & offset_filter)
    return _balanced_or(predicates)


def join_messages_to_ranges(
    messages: DataFrame, ranges: DataFrame, distinct: bool = False
) -> DataFrame:
    """Join each message to every range containing its offset, dropping the range bounds.

    Set `distinct` only if `messages` has no redeliveries. It makes large joins cheaper.
    """
    return range_join(
        messages,
        ranges,
        on=PARTITION,
        point=col("msg_offset"),
        between=(col("start_offset"), col("end_offset") - 1),
        bin_bits=_OFFSET_BIN_BITS,
        distinct_points=distinct,
    ).drop("start_offset", "end_offset")


def get_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the smallest offset range per partition that covers all of `messages`."""
    return messages.groupBy(*PARTITION).agg(
        F.min("msg_offset").alias("start_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )


def _is_before_resume_offset(resume_offsets: Sequence[Row]) -> Column:
    """Build a predicate for messages before their partition's resume offset, within one topic.

    Scan filters are also evaluated per row, so this locates the partition by binary search. It
    uses only simple comparisons so that file skipping still applies.
    """
    partition = col("partition_id")
    offset = col("msg_offset")
    partition_ids = {row.partition_id for row in resume_offsets}
    if len(partition_ids) <= _MAX_UNSPLIT_PARTITIONS or None in partition_ids:
        return _balanced_or(
            [
                (partition == partition_id) & (offset < end)
                for _, partition_id, end in resume_offsets
            ]
        )
    median_id = median_high(partition_ids)
    lower = _is_before_resume_offset(
        [row for row in resume_offsets if row.partition_id < median_id]
    )
    upper = _is_before_resume_offset(
        [row for row in resume_offsets if row.partition_id >= median_id]
    )
    return ((partition < median_id) & lower) | ((partition >= median_id) & upper)


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine `conditions` in a balanced OR tree, as a long chain would overflow Spark's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
