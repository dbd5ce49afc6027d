"""Last-write-wins deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def get_latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order`, treating nulls as oldest.

    Spark also applies a rank limit before the shuffle, so each task emits at most one row per key
    regardless of skew. Unlike `max_by` over a struct, this allows column pruning.
    """
    window = Window.partitionBy(*keys).orderBy(*[desc(name) for name in order])
    ranked = df.withColumn("_recency", row_number().over(window))
    return ranked.filter(col("_recency") == 1).drop("_recency")
