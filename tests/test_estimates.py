"""Test that the approximate reports are within tolerance of the exact values."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, format_string, lit, rpad, timestamp_seconds

from tasklane.queries import topics
from tasklane.reports.traffic import estimated_daily_tasks, size_quantiles
from tasklane.schema import DEFAULT_TOPIC
from tests.support import brute_force
from tests.support.rows import table_rows


def test_daily_task_estimates(spark, data_dir):
    task_ids_by_day = defaultdict(list)
    for row in table_rows(data_dir, "topic_messages"):
        parsed = brute_force.parse(row["msg_value"])
        if row["topic"] == DEFAULT_TOPIC and not parsed["reason"]:
            task_ids_by_day[row["msg_ts"].date()].append(parsed["task_id"])
    report = sorted(topics.approx_daily_tasks(spark, data_dir).collect())
    assert [row.msg_day for row in report] == sorted(task_ids_by_day)
    seen_task_ids = set()
    for row in report:
        seen_task_ids.update(task_ids_by_day[row.msg_day])
        assert row.accepted_rows == len(task_ids_by_day[row.msg_day])
        assert row.tasks == pytest.approx(
            len(set(task_ids_by_day[row.msg_day])), rel=0.02, abs=1
        )
        assert row.tasks_so_far == pytest.approx(len(seen_task_ids), rel=0.02, abs=1)


def test_size_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sizes_by_topic = defaultdict(list)
    for row in table_rows(data_dir, "topic_messages"):
        if row["msg_value"] is not None:
            sizes_by_topic[row["topic"]].append(len(row["msg_value"]))
    report = topics.message_size_quantiles(spark, data_dir).collect()
    assert sorted(row.topic for row in report) == sorted(sizes_by_topic)
    for row in report:
        sizes = sizes_by_topic[row.topic]
        assert (row.row_count, row.max_bytes) == (len(sizes), max(sizes))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in sizes
            assert sum(size < estimate for size in sizes) <= (quantile + 0.005) * len(
                sizes
            )
            assert sum(size <= estimate for size in sizes) >= (quantile - 0.005) * len(
                sizes
            )


def test_estimates_stay_accurate_beyond_sketch_capacity(spark):
    messages_df = spark.range(300_000).select(
        lit(DEFAULT_TOPIC).alias("topic"),
        timestamp_seconds(col("id") % 2 * 86_400).alias("msg_ts"),
        rpad(format_string('{"task_id": %d}', "id"), 20 + col("id") % 1000, lit(" "))
        .cast("binary")
        .alias("msg_value"),
    )
    cumulative_counts = [
        row.tasks_so_far
        for row in estimated_daily_tasks(messages_df).orderBy("msg_day").collect()
    ]
    assert cumulative_counts == pytest.approx([150_000, 300_000], rel=0.03)
    assert size_quantiles(messages_df).first()[3:] == pytest.approx(
        (519, 919, 1009), abs=2
    )
