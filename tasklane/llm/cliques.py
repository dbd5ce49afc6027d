"""Find cliques in large groups of near-duplicates without pairwise comparisons.

Jaccard distance obeys the triangle inequality, so all sets within half the distance threshold of
a pivot are pairwise similar and form a clique. The pivot is the group's consensus set: the
shingles found in a majority of its sets. A page copied a million times with different dates
therefore takes a million comparisons, and its link counts are still exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    explode,
    sort_array,
    xxhash64,
)

from tasklane.llm.frames import checkpoint_and_free_shuffles


def find_cliques(grouped_sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return the shingle sets within half the distance threshold of their group's pivot.

    `grouped_sets` has one row per set: `set_key`, `shingles`, its minimum `doc_id`, its number of
    `copies`, and its group's `leader` and `n_sets`. The result has `set_key`, `doc_id`, `clique`,
    `root` (the clique's minimum document ID) and `n_links` (the number of documents in the
    clique's other sets).
    """
    grouped_sets = checkpoint_and_free_shuffles(grouped_sets)
    pivots = checkpoint_and_free_shuffles(
        grouped_sets.select("leader", "n_sets", explode("shingles").alias("shingle"))
        .groupBy("leader", "n_sets", "shingle")
        .count()
        .filter(2 * col("count") > col("n_sets"))
        .groupBy("leader")
        .agg(sort_array(collect_list("shingle")).alias("pivot"))
    )
    intersection_size = array_size(array_intersect("shingles", "pivot")).cast("long")
    union_size = array_size("shingles") + array_size("pivot") - intersection_size
    members = checkpoint_and_free_shuffles(
        grouped_sets.join(pivots.hint("merge"), "leader")
        .filter(200 * intersection_size >= (100 + threshold_percent) * union_size)
        .select("set_key", "doc_id", "copies", xxhash64("pivot").alias("clique"))
    )
    clique_stats = checkpoint_and_free_shuffles(
        members.groupBy("clique").agg(
            F.min("doc_id").alias("root"), F.sum("copies").alias("all")
        )
    )
    return members.join(clique_stats.hint("merge"), "clique").select(
        "set_key",
        "doc_id",
        "clique",
        "root",
        (col("all") - col("copies")).alias("n_links"),
    )
