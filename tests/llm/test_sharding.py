"""Tests for balanced shards, contiguous slots and minimal data movement when adding shards."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tasklane.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from tests.llm.corpus import BLANK_TEXTS, documents, collect_sorted_tuples
from tests.support.plans import physical_plan


def reference_jump_hash(key, n_shards):
    shard = next_shard = 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, n_shards):
    shards = jump_hash(np.array(keys, np.uint64), n_shards)
    assert shards.tolist() == [reference_jump_hash(key, n_shards) for key in keys]


def test_adding_shards_rebalances_with_minimal_movement(spark, many_partitions):
    ids = spark.range(20_000).toDF("doc_id")
    before, after = (assign_shards(ids, n).orderBy("doc_id").collect() for n in (8, 10))
    assert_contiguous_slots(before)
    assert all(
        2300 < size < 2700 for size in Counter(row.shard for row in before).values()
    )
    moved = [
        (new.doc_id, new.shard)
        for old, new in zip(before, after)
        if old.shard != new.shard
    ]
    assert moved == collect_sorted_tuples(find_moved_rows(ids, 8, 10))
    assert 3700 < len(moved) < 4300
    assert assign_shards(ids.repartition(3), 8).orderBy("doc_id").collect() == before


def test_uses_at_most_one_python_worker_per_task(spark):
    stages = physical_plan(assign_shards(spark.range(100).toDF("doc_id"), 4)).split(
        "Exchange"
    )
    assert max(stage.count("ArrowEvalPython") for stage in stages) == 1


def test_edge_case_rows(spark):
    rows = [
        *enumerate(BLANK_TEXTS),
        *[(3, "same")] * 50,
        (None, "a"),
        (None, "long " * 100_000),
    ]
    docs = documents(spark, rows).withColumn("a.b", lit(1))
    sharded = assign_shards(
        docs.withColumn("slot", lit("old")), 2, tie_breakers=["text"]
    )
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert collect_sorted_tuples(
        sharded.drop("shard", "slot")
    ) == collect_sorted_tuples(docs)
    assert sharded.select("doc_id", "shard").distinct().count() == 5
    assert_contiguous_slots(sharded.collect())


def test_empty_input(spark):
    assert collect_sorted_tuples(assign_shards(documents(spark, []), 40)) == []


def test_output_files_contain_contiguous_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 2), f"{tmp_path}/out", 30
    )
    for shard in range(2):
        parts = [
            pq.read_table(f"{tmp_path}/out/shard={shard}/part={part}")
            for part in range(2)
        ]
        slots = [slot for part in parts for slot in part["slot"].to_pylist()]
        assert slots == list(range(len(slots))) and len(parts[0]) == 30
