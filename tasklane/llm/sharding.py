"""Assign rows to shards using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
needed. Growing from n to n + 1 shards moves 1 / (n + 1) of the rows, all into the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, floor, lit, struct, xxhash64

from tasklane.llm.frames import hash_slice, with_offsets

# The multiplier of the algorithm's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard for each 64-bit key. Each key takes about log(`n_shards`) iterations."""
    shards = np.zeros(len(keys), np.int32)
    states = keys.astype(np.uint64)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        states = states * _LCG_MULTIPLIER + 1
        targets = np.floor(
            (shards[active_indices] + 1) * (2.0**31 / ((states >> 33) + 1))
        )
        in_range = targets < n_shards
        states = states[in_range]
        active_indices = active_indices[in_range]
        shards[active_indices] = targets[in_range]
    return shards


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard for a key of any type. All null keys map to the same shard."""
    if not 0 < n_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer")

    def compute_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), n_shards))

    # The shard is never null; coalesce tells Spark so. Otherwise, joining on it adds a null filter
    # that calls the UDF again in the same task, doubling the number of Python workers that each
    # executor keeps for all later jobs.
    return coalesce(arrow_udf(compute_shards, "int")(xxhash64(key)), lit(0))


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of `key` and `tie_breakers`, giving each shard a deterministic
    pseudorandom order. Rows that tie on all of these get consecutive slots. All rows are preserved,
    including duplicates and rows with nulls. Existing `shard` and `slot` columns are replaced; all
    others are unchanged.
    """
    keyed_df = df.drop("shard", "slot").select(
        shard_for_key(col(key), n_shards).alias("shard"),
        xxhash64(lit("slot"), key, *tie_breakers).alias("draw"),
        col(key).alias("key"),
        struct("*").alias("row"),
    )
    slices = hash_slice(col("draw"), df.count() // n_shards)
    ranked_df = with_offsets(
        keyed_df, "slot", lit(1), ["shard"], ["draw", "key"], slices
    )
    return ranked_df.select("row.*", "shard", "slot")


def find_moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when scaling up to `new_n_shards`, with their new `shard`."""
    if new_n_shards < n_shards:
        raise ValueError("Shards can only be appended")
    return df.withColumn("shard", shard_for_key(col(key), new_n_shards)).filter(
        col("shard") >= n_shards
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output to a new directory as `shard=N/part=M`, sorted by slot."""
    with_part_df = sharded_df.withColumn("part", floor(col("slot") / rows_per_file))
    sorted_df = with_part_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
