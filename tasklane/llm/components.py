"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step needs only the minimum neighbor of each node, which is aggregated before the shuffle. No
task has to hold all neighbors of a node, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from tasklane.llm.frames import checkpoint_and_free_shuffles


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node in its component, returned as `parent`.

    `edges` must have two non-null columns. The minimum node of each component is omitted from the
    `node` column. Self-loops and duplicate edges are ignored.
    """
    src, dst = edges.columns
    directed_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    forest = checkpoint_and_free_shuffles(
        directed_edges.filter(col("node") != col("parent")).distinct()
    )
    while not _is_star_forest(forest):
        forest = checkpoint_and_free_shuffles(
            _small_star(checkpoint_and_free_shuffles(_large_star(forest)))
        )
    return forest


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "end")
    )
    role_count = count_if(col("is_parent") == 0) + F.max("is_parent")
    return (
        endpoints.groupBy("end")
        .agg(role_count.alias("roles"))
        .filter(col("roles") > 1)
        .count()
        == 0
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum parent of its parent, if there is one."""
    # Checkpoint so that both join inputs are plain shuffles and Spark can split skewed parent keys.
    grandparents = checkpoint_and_free_shuffles(
        _get_min_parents(edges).withColumnRenamed("node", "parent")
    )
    joined = edges.join(grandparents.hint("merge"), "parent", "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its other parents to its minimum parent."""
    joined = edges.join(_get_min_parents(edges).hint("merge"), "node")
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()
