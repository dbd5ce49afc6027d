"""DataFrame helpers shared by the corpus operators.

Throughout the package, joins on inputs of unknown size use the `merge` hint. Spark cannot estimate
the size of Python UDF output and might broadcast it, whereas a sort-merge join can spill to disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from tasklane.session import checkpoint_dataframe

MAX_BROADCAST_IDS = 2_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id."""
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.filter(col("doc_id").isNotNull())


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and have Spark delete its upstream shuffle files.

    Those files are never read again, so a multi-phase job needs disk for only one phase at a time.
    """
    conf = df.sparkSession.conf
    original = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures the value of this setting when it is created.
        df_with_cleanup = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original)
    return checkpoint_dataframe(df_with_cleanup)


def filter_by_ids(docs: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Keep the rows of `docs` whose `doc_id` is in `ids`, or drop them if `keep=False`.

    The ids are counted first. Up to `MAX_BROADCAST_IDS` they are broadcast to avoid shuffling the
    texts; beyond that both sides are shuffled by id.
    """
    lookup_ids = checkpoint_and_free_shuffles(
        ids.select(col("doc_id").alias("listed_id"))
    )
    strategy = "broadcast" if lookup_ids.count() <= MAX_BROADCAST_IDS else "merge"
    join_condition = docs["doc_id"] == lookup_ids["listed_id"]
    return docs.join(
        lookup_ids.hint(strategy), join_condition, "left_semi" if keep else "left_anti"
    )


def compute_shard_count(df: DataFrame, size: Column, max_shard_size: int) -> int:
    """Return the shard count that fits total `size` at `max_shard_size` and keeps all tasks busy."""
    total_size = df.agg(F.sum(size)).first()[0] or 0
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(total_size // max_shard_size + 1, 2 * n_partitions)


def is_bottom_k_candidate(hash_col: Column, k: int, n_rows: Column | int) -> Column:
    """Check whether a 64-bit hash could be among the `k` smallest of `n_rows`, with a wide margin.

    Prefiltering on this keeps a sample's shuffle small, however many tasks contribute to it.
    """
    return (hash_col / 2.0**64 + 0.5) * n_rows < 2 * k + 20


def hash_slice(hash_col: Column, n_rows: int) -> Column:
    """Range-partition a 64-bit hash into roughly sqrt(`n_rows`) ordered slices."""
    return shiftright(hash_col, 64 - max(n_rows.bit_length() // 2, 1))


def with_offsets(
    df: DataFrame,
    name: str,
    amount: Column,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of_order: Column,
) -> DataFrame:
    """Add column `name` with the exclusive running sum of `amount` per group of non-null `keys`.

    `slice_of_order` must be non-decreasing in `order`. Each slice is sorted separately and offset
    by the precomputed totals of the preceding slices, so a key may have any number of rows.
    `df` is read twice and must be deterministic.
    """
    sliced = df.withColumn("_slice", slice_of_order)
    totals = sliced.groupBy(*keys, "_slice").agg(F.sum(amount).alias("_total"))
    preceding_total = _exclusive_running_sum(
        col("_total"), Window.partitionBy(*keys).orderBy("_slice")
    )
    base_offsets = totals.select(*keys, "_slice", preceding_total.alias("_base"))
    local_offset = _exclusive_running_sum(
        amount, Window.partitionBy(*keys, "_slice").orderBy(*order)
    )
    joined = sliced.join(base_offsets.hint("merge"), [*keys, "_slice"], "left")
    return joined.select(*df.columns, (col("_base") + local_offset).alias(name))


def _exclusive_running_sum(amount: Column, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(amount).over(running_window) - amount
