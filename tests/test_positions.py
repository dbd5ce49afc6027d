"""Tests for reading from committed offsets in a topic with many partitions."""

import re
from collections import Counter
from itertools import product

import pytest

from tasklane.operators.positions import MAX_SCAN_BOUNDS, filter_unread_messages
from tasklane.schema import DEFAULT_TOPIC, POSITION
from tests.support.plans import physical_plan
from tests.support.rows import message, messages

POINT_SCHEMA = "topic string, partition_id long, committed_offset long"


def test_scan_bounds_use_binary_search_on_partition_id(spark, workspace, configure):
    configure("spark.sql.maxMetadataStringLength", "100000")
    committed = spark.createDataFrame(
        [(DEFAULT_TOPIC, partition, 5) for partition in range(64)], POINT_SCHEMA
    )
    plan = physical_plan(workspace.topic().create().read(committed))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    midpoints = re.findall(r"GreaterThanOrEqual\(partition_id,(\d+)\)", pushed_filters)
    assert midpoints[:4] == ["32", "16", "8", "4"]
    assert pushed_filters.count("EqualTo(topic") <= 2
    assert "GreaterThanOrEqual(msg_offset,5)" in pushed_filters


def test_resume_is_exact_when_partitions_exceed_max_scan_bounds(
    spark, workspace, configure
):
    # Disable codegen fallback so the test fails if the predicate is too large to compile.
    configure("spark.sql.codegen.fallback", "false")
    offsets = {2**50 + 7 * i: 2**33 + i for i in range(MAX_SCAN_BOUNDS + 20)}
    cases = list(product(offsets, (0, 1), (-1, 0)))
    rows = [
        message(offsets[partition] + delta, "", 0, partition + gap)
        for partition, gap, delta in cases
    ]
    topic = workspace.topic()
    topic.append(messages(spark, *rows))
    committed = spark.createDataFrame(
        [(topic.name, *commit) for commit in offsets.items()], POINT_SCHEMA
    )
    assert sorted(
        topic.read(committed).select("partition_id", "msg_offset").collect()
    ) == [
        (partition + gap, offsets[partition] + delta)
        for partition, gap, delta in cases
        if gap or delta == 0
    ]


@pytest.mark.parametrize(
    "odd_point",
    [("a", 4, 2), ("b", 4, 2), (None, 4, 2), ("a", None, 1), ("a", 5, None)],
)
def test_null_and_duplicate_commits_are_evaluated_individually(spark, odd_point):
    commits = [
        *(("a", partition, partition % 3) for partition in range(-4, 20, 2)),
        odd_point,
    ]
    positions = 2 * list(
        product(["a", "b", None], [None, *range(-5, 21)], [None, 0, 1, 2])
    )

    def is_not_equal(left, right):
        return None not in (left, right) and left != right

    def is_at_or_after(offset, commit_offset):
        return None not in (offset, commit_offset) and offset >= commit_offset

    def count_expected_rows(topic, partition, offset):
        is_unread = all(
            is_not_equal(topic, commit_topic)
            or is_not_equal(partition, commit_partition)
            or is_at_or_after(offset, commit_offset)
            for commit_topic, commit_partition, commit_offset in commits
        )
        matching_commits = [
            commit
            for commit in commits
            if commit[:2] == (topic, partition) and None not in commit
        ]
        return is_unread * max(len(matching_commits), 1)

    df = messages(
        spark,
        *(
            message(offset, "", 0, partition, topic)
            for topic, partition, offset in positions
        )
    )
    unread = filter_unread_messages(
        df, spark.createDataFrame(commits, POINT_SCHEMA)
    ).select(*POSITION)
    expected = [
        position
        for position in positions
        for _ in range(count_expected_rows(*position))
    ]
    assert Counter(unread.collect()) == Counter(expected)
