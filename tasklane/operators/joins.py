"""Joins between a large table and a much smaller one on skewed, low-cardinality keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
)

MAX_BROADCAST_BYTES = 32 * 2**20
DEFAULT_NUM_SALTS = 32

# A range spans at most 2**6 bins; longer ranges use bins that are 2**6 times wider.
_BINS_PER_RANGE_BITS = 6
# A single task can handle a bin of up to 2**20 points.
_TASK_BIN_BITS = 20


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salts: Column | int = DEFAULT_NUM_SALTS,
) -> DataFrame:
    """Join `facts` to `lookup` without concentrating a hot key in one task.

    The lookup's size is estimated first. Up to `MAX_BROADCAST_BYTES`, it is broadcast to avoid
    shuffling the facts; otherwise the join is salted. `how` must be inner or any left join type.
    """
    row_bytes = octet_length(to_json(struct("*")))
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, salts)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salts: Column | int = DEFAULT_NUM_SALTS,
) -> DataFrame:
    """Join with each key's facts spread over `salts` buckets and lookup rows replicated to each.

    The salt is derived from each fact's partition id. It can separate even identical rows and,
    unlike a random salt, is deterministic across task retries. `salts` may be an expression over
    the join keys, so that only potentially hot keys are replicated.
    """
    salted_facts = facts.withColumn("_salt", spark_partition_id() % salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted_facts.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    on: Sequence[str],
    point: Column,
    between: tuple[Column, Column],
    bin_bits: int,
    distinct_points: bool = False,
) -> DataFrame:
    """Join each point to the ranges that share its join key and contain it. Bounds are inclusive.

    Points and bounds are integers. Ranges are split into bins of width 2**`bin_bits` and joined by
    bin, so each point is compared only with nearby ranges instead of every range for its key. Long
    ranges use wider bins, which caps the bin count even for effectively unbounded ranges.

    Set `distinct_points` only if points are unique within each key. Narrow bins then cannot be hot,
    so they are not salted when the ranges are too large to broadcast.
    """
    lower, upper = between
    width_bits = range(bin_bits, 64, _BINS_PER_RANGE_BITS)
    candidate_bits = [
        when(
            shiftright(upper, bits) - shiftright(lower, bits) < 2**_BINS_PER_RANGE_BITS,
            bits,
        )
        for bits in width_bits
    ]
    ranges = ranges.filter(lower <= upper).withColumn(
        "_bin_bits", coalesce(*candidate_bits)
    )
    used_width_bits = ranges.agg(collect_set("_bin_bits")).first()[0] or [bin_bits]

    def get_bin(value: Column) -> Column:
        return call_function("shiftright", value, col("_bin_bits"))

    binned_ranges = ranges.withColumn(
        "_bin", explode(sequence(get_bin(lower), get_bin(upper)))
    )
    binned_points = points.withColumn(
        "_bin_bits", explode(lit(used_width_bits))
    ).withColumn("_bin", get_bin(point))
    is_small_bin = lit(distinct_points) & (col("_bin_bits") <= _TASK_BIN_BITS)
    salts = when(is_small_bin, 1).otherwise(DEFAULT_NUM_SALTS)
    candidates_df = lookup_join(
        binned_points, binned_ranges, [*on, "_bin_bits", "_bin"], salts=salts
    )
    return candidates_df.filter(point.between(lower, upper)).drop("_bin_bits", "_bin")
