"""Tests for the DataFrame helpers shared by the operators."""

import random

import pytest
from pyspark.sql.functions import col, floor

from tasklane.llm import frames
from tasklane.llm.components import connected_components
from tests.llm.corpus import documents, table, collect_sorted_tuples
from tests.support.plans import physical_plan


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_ids_are_broadcast_only_within_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", limit)
    docs = documents(spark, [(1, "a"), (2, "b"), (None, "c")])
    ids = table(spark, [(1,), (1,)], "doc_id long")
    matched, unmatched = (
        frames.filter_by_ids(docs, ids, keep) for keep in (True, False)
    )
    assert (
        collect_sorted_tuples(matched.select("text")),
        collect_sorted_tuples(unmatched.select("text")),
    ) == (
        [("a",)],
        [("b",), ("c",)],
    )
    assert join in physical_plan(matched) and matched.columns == docs.columns


def test_checkpoint_restores_session_config(spark):
    original_value = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    counts = frames.checkpoint_and_free_shuffles(
        spark.range(10).groupBy((col("id") % 2).alias("odd")).count()
    )
    assert (
        collect_sorted_tuples(counts)
        == collect_sorted_tuples(counts)
        == [(0, 5), (1, 5)]
    )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_value
    )


def test_offsets_accumulate_across_slices(spark):
    df = spark.range(40).select("id", (col("id") % 2).alias("key"))
    result = frames.with_offsets(
        df, "sum", col("id"), ["key"], ["id"], floor(df.id / 7)
    )
    assert collect_sorted_tuples(result) == [
        (n, n % 2, sum(range(n % 2, n, 2))) for n in range(40)
    ]


def test_long_shuffled_chain_forms_single_component(spark):
    chain = random.Random(1).sample(range(1, 41), 40)
    edges = [*zip(chain, chain[1:]), (50, 51), (51, 50), (60, 60)]
    parents = connected_components(table(spark, edges, "one long, other long"))
    assert collect_sorted_tuples(parents) == [
        *((node, 1) for node in range(2, 41)),
        (51, 50),
    ]
