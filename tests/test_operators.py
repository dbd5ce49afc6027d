"""Tests that skew-resistant joins, windows and counts match their naive equivalents."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lag, spark_partition_id, when

from tasklane.operators import joins
from tasklane.operators.offset_bitmaps import (
    message_count,
    build_offset_bitmaps,
    present_offsets,
)
from tasklane.operators.sliced_window import SLICE_COLUMN, SlicedWindow
from tests.support.plans import physical_plan
from tests.support.rows import message, messages


@pytest.fixture(params=["broadcast", "salted"])
def join_kind(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    return request.param


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, join_kind, how):
    facts = spark.range(60).withColumn("key", when(col("id") > 3, col("id") % 3))
    lookup_rows = [(0, "a"), (0, "b"), (1, None), (None, "c")]
    lookup = spark.createDataFrame(lookup_rows, "key long, v string")
    joined = joins.lookup_join(facts, lookup, ["key"], how)
    assert ("BroadcastHashJoin" in physical_plan(joined)) == (join_kind == "broadcast")
    assert Counter(joined.collect()) == Counter(
        facts.join(lookup, "key", how).collect()
    )


def test_salting_distributes_identical_hot_key_rows(spark, many_partitions):
    facts = spark.range(3200, numPartitions=32).select((col("id") * 0).alias("key"))
    joined = joins.salted_join(facts, spark.range(2).toDF("key"), ["key"])
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3200
    assert max(partition_sizes) < 3200 / 3


@pytest.mark.parametrize("distinct_points", [False, True])
def test_range_join_matches_nested_loop_join(spark, join_kind, distinct_points):
    rng = random.Random(1)
    boundary_values = [-(2**63), -1, 0, 2**63 - 1]

    def random_long():
        random_values = [rng.randrange(-(2**bits), 2**bits) for bits in (3, 6, 20, 50)]
        return rng.choice(boundary_values + random_values)

    points = [(rng.randrange(2), random_long()) for _ in range(200)]
    if distinct_points:
        points = sorted(set(points))
    ranges = [(rng.randrange(2), random_long(), random_long()) for _ in range(30)]
    joined = joins.range_join(
        spark.createDataFrame(points, "key int, at long"),
        spark.createDataFrame(ranges, "key int, low long, high long"),
        on=["key"],
        point=col("at"),
        between=(col("low"), col("high")),
        bin_bits=2,
        distinct_points=distinct_points,
    )
    assert Counter(
        map(tuple, joined.select("key", "at", "low", "high").collect())
    ) == Counter(
        (key, point, low, high)
        for key, point in points
        for range_key, low, high in ranges
        if key == range_key and low <= point <= high
    )


@pytest.mark.parametrize(
    "slicing", [SlicedWindow.slice_by_number, SlicedWindow.slice_by_sorting]
)
def test_sliced_window_matches_standard_window(spark, many_partitions, slicing):
    rng = random.Random(2)
    sort_keys = rng.sample(range(-300, 300), 250)
    partition_keys = ["hot"] * 20 + list("abcdefghijklmnopqrstuvwxyz")
    data = [
        (rng.choice(partition_keys), sort_key, rng.randrange(1000))
        for sort_key in sort_keys
    ]
    df = spark.createDataFrame(data, "key string, place long, value long")
    value = col("value")
    window = SlicedWindow(["key"], ["place"])

    sliced = slicing(window, df)
    assert (
        sliced.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0] <= 2
    )
    sliced = window.with_previous(sliced, "previous", value)
    sliced = window.with_earlier_max(sliced, "record", value)
    sliced = window.with_running_count(sliced, "small", value < 300)

    standard_window = Window.partitionBy("key").orderBy("place")
    expected = df.select(
        "*",
        lag(value).over(standard_window),
        F.max(value).over(standard_window.rowsBetween(Window.unboundedPreceding, -1)),
        count_if(value < 300).over(standard_window),
    )
    assert Counter(sliced.drop(SLICE_COLUMN).collect()) == Counter(expected.collect())


def test_offset_bitmaps_deduplicate_offsets(spark):
    offsets = [-65, -1, 0, 31, 32, 63, 63, 63, 64, 2**40 + 63, 2**63 - 1]
    bitmaps = build_offset_bitmaps(
        messages(spark, *[message(offset, None) for offset in offsets])
    )
    assert bitmaps.agg(message_count()).first()[0] == len(set(offsets))
    offset_rows = bitmaps.select(explode(present_offsets())).collect()
    assert sorted(row[0] for row in offset_rows) == sorted(set(offsets))
