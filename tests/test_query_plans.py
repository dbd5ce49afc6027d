"""Tests for physical plan properties that determine query performance at scale."""

import re

import pytest

from tasklane.operators.messages import get_latest_messages_with_counts
from tasklane.operators.positions import get_committed_offsets
from tasklane.queries.index import QUERIES
from tasklane.reports.table import first_records
from tasklane.sources.exports import Exports
from tests.support.plans import physical_plan


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "check_required_fields",
        "rejects_by_reason",
        "daily_change_counts",
        "schema_drift",
    ],
)
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    ["audit_run_delivery", "batch_row_counts", "reread_uncommitted", "hot_tasks"],
)
def test_range_joins_and_totals_avoid_cartesian_and_nested_loop_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(name))


@pytest.mark.parametrize("name", ["offset_gaps", "late_messages", "consumer_lag"])
def test_offset_reports_prune_message_value_column(plan_of, name):
    assert "msg_value" not in plan_of(name)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("read_prompts", 0),
        ("first_prompt", 0),
        ("encode_records", 0),
        ("prompt_token_budget", 0),
        ("filter_candidates", 1),
        ("sample_next_token", 1),
        ("upsert_dry_run", 2),
        ("task_history", 4),
    ],
)
def test_shuffle_counts(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange") == shuffles


@pytest.mark.parametrize("name", ["bulk_upsert", "filter_candidates"])
def test_window_group_limit_reduces_hot_keys_before_shuffle(plan_of, name):
    assert re.search("Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(name))


def test_filters_are_pushed_down(plan_of):
    assert "EqualTo(topic,human_eval_data)" in plan_of("rejects_by_reason")
    assert "EqualTo(config,python), EqualTo(split,test)" in plan_of("scan_release")


def test_recovery_pushes_down_offset_bounds(spark, sample_dir, plan_of):
    exports = Exports(spark, sample_dir)
    committed = get_committed_offsets(
        exports.offset_ranges().filter("consumer = 'ingest'")
    )
    for plan in plan_of("reread_uncommitted"), physical_plan(
        exports.topic().read(committed)
    ):
        assert re.search(r"PushedFilters.*GreaterThanOrEqual\(msg_offset", plan)


def test_compaction_scans_and_parses_topic_once(spark, sample_dir):
    plan = physical_plan(
        get_latest_messages_with_counts(Exports(spark, sample_dir).topic().read())
    )
    assert (plan.count("FileScan"), plan.count("from_json")) == (1, 1)


def test_first_records_filters_by_task_id_subquery(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = physical_plan(first_records(Exports(spark, sample_dir).stored_tasks(), 20))
    assert "ReadSchema: struct<task_id:string>" in plan
    assert re.search(r"DataFilters: .*task_id#\d+ <= Subquery", plan)


def test_reading_prompts_from_keyed_table_prunes_unused_columns(spark, sample_dir):
    prompts = QUERIES["bulk_upsert"](spark, sample_dir).select("prompt")
    assert "canonical_solution" not in physical_plan(prompts)
