"""Tests for the Parquet log and keyed tables, focusing on write and compaction failures."""

import logging
import os
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, raise_error, xxhash64

from tasklane.operators.writes import build_request_writes
from tasklane.plans.maintenance import load_snapshot, upsert_requests
from tasklane.queries.ingestion import ingest_topic
from tasklane.queries.tables import create_store, read_prompts
from tasklane.schema import RECORD_SCHEMA
from tasklane.sources import keyed_table, parquet_log
from tasklane.sources.cassandra import CassandraTable, get_latest_timestamped_records
from tasklane.sources.catalog import read_table
from tasklane.sources.exports import REQUEST_SCHEMA
from tasklane.sources.files import Folder
from tasklane.sources.parquet_log import ParquetLog
from tasklane.workspace import Workspace
from tests.support.plans import physical_plan
from tests.support.rows import at, make_df, prompts_by_task, record, request


@pytest.fixture
def log(spark, tmp_path):
    return ParquetLog(spark, str(tmp_path / "log"), spark.range(1).schema)


@pytest.fixture
def table(workspace):
    table = workspace.table()
    table.create()
    return table


def ids(df):
    return sorted(row.id for row in df.collect())


def upsert(table, *requests):
    table.upsert(build_request_writes(make_df(table.spark, requests, REQUEST_SCHEMA)))


def test_new_log_is_empty(log):
    assert ids(log.read()) == []


def test_append_deduplicates_by_exact_key_not_prefix(spark, log):
    for i, key in enumerate(["stream-10", "stream-1", "stream-1"]):
        log.append(spark.range(i, i + 1), once_per=key)
    assert ids(log.read()) == [0, 1]


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, log):
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    spark.range(5).write.options(**no_success_marker).parquet(
        log.segment_path("stream-0-crashed")
    )
    assert ids(log.read()) == []
    log.append(spark.range(2), once_per="stream-0")
    assert ids(log.read()) == [0, 1]


def test_rewrite_does_not_affect_concurrent_writers_or_readers(spark, log):
    log.append(spark.range(4), once_per="stream-0")
    pre_rewrite_df = log.read()

    def filter_with_concurrent_append(df):
        log.append(spark.range(9, 10))
        return df.filter("id < 2")

    log.rewrite(filter_with_concurrent_append)
    log.append(spark.range(4), once_per="stream-0")
    assert ids(log.read()) == [0, 1, 9]
    assert ids(pre_rewrite_df) == [0, 1, 2, 3]


def test_rewrite_is_atomic_for_readers(spark, log, monkeypatch):
    log.append(spark.range(3))
    original_write, observed_ids = Folder.write, []

    def write_and_capture_ids(*args):
        observed_ids.append(ids(log.read()))
        original_write(*args)
        observed_ids.append(ids(log.read()))

    monkeypatch.setattr(Folder, "write", write_and_capture_ids)
    log.rewrite(lambda df: df.filter("id > 0"))
    assert observed_ids == [[0, 1, 2], [1, 2]]


def test_retired_segments_are_read_from_latest_rewrite_only(spark, log, monkeypatch):
    log.append(spark.range(3))
    for _ in range(3):
        log.rewrite(lambda df: df)
    read_spy = Mock(side_effect=Folder.read)
    monkeypatch.setattr(Folder, "read", lambda *args: read_spy(*args))
    live, retired = log.segments()
    assert (len(live), len(retired), read_spy.call_count) == (1, 3, 1)


def test_directory_count_is_bounded_and_archived_keys_still_deduplicate(
    spark, log, monkeypatch
):
    monkeypatch.setattr(parquet_log, "READER_GRACE_SECONDS", 0)
    entry_counts = []
    for batch_id in range(6):
        log.append(spark.range(batch_id, batch_id + 1), once_per=f"stream-{batch_id}")
        log.rewrite(lambda df: df)
        entry_counts.append(len(os.listdir(log.path)))
    log.append(spark.range(1), once_per="stream-0")
    assert ids(log.read()) == list(range(6))
    assert entry_counts[1:] == [4] * 5


def test_tidy_skips_large_segment(spark, log, monkeypatch):
    monkeypatch.setattr(parquet_log, "MAX_SEGMENTS", 3)
    large_segment = log.append(spark.range(50_000).select(xxhash64("id").alias("id")))
    compacted = []
    for i in range(3):
        log.append(spark.range(i, i + 1))
        compacted.append(log.tidy(lambda df: df))
    assert compacted == [False, False, True]
    (merged_segment,) = set(log.segments().live) - {large_segment}
    assert ids(log.read([merged_segment])) == [0, 1, 2]
    assert log.read().count() == 50_003


def test_each_write_logs_row_count(spark, log, caplog):
    with caplog.at_level(logging.INFO, "tasklane"):
        log.append(spark.range(7))
        log.append(spark.range(7).repartition(2).filter("id < 0").distinct())
    assert (
        f"Wrote 7 rows to {log.path}" in caplog.text and "Wrote 0 rows" in caplog.text
    )


def test_quarantine_merges_small_partitions_into_one_file(spark, workspace):
    rejected_df = make_df(
        spark, [request(i, 1, None) for i in range(40)], REQUEST_SCHEMA
    )
    quarantine = workspace.rejected_requests()
    quarantine.add(rejected_df.repartition(20).withColumn("reason", lit("no_key")))
    assert len(quarantine.read().inputFiles()) == 1


def test_default_table_is_queryable_with_spark_sql(
    spark, tmp_path, free_default_namespace
):
    table = Workspace.at(spark, str(tmp_path / "it's a 100% odd token")).table()
    load_snapshot(make_df(spark, [record("a")], RECORD_SCHEMA), table)
    table.create()
    assert spark.sql(
        "SELECT * FROM spark_streams.humaneval_data"
    ).first().asDict() == record("a")


@pytest.mark.parametrize("query", [create_store, ingest_topic])
def test_query_registers_default_table_name_only_if_unused(
    spark, awkward_dir, empty_dir, free_default_namespace, query
):
    row_counts = []
    for input_dir in (awkward_dir, empty_dir):
        query(spark, input_dir)
        row_counts.append(spark.table("spark_streams.humaneval_data").count())
    assert row_counts[0] == row_counts[1] > 0


def test_export_is_registered_once(spark, awkward_dir):
    read_prompts(spark, awkward_dir)
    namespaces = spark.sql("SHOW NAMESPACES").collect()
    read_prompts(spark, awkward_dir)
    assert spark.sql("SHOW NAMESPACES").collect() == namespaces


@pytest.mark.parametrize("task_ids", [["a", "a"], ["a", None]])
def test_load_snapshot_rejects_duplicate_or_null_keys(spark, table, task_ids):
    with pytest.raises(ValueError, match=repr(task_ids[-1])):
        load_snapshot(make_df(spark, map(record, task_ids), RECORD_SCHEMA), table)
    assert table.read().isEmpty()


def test_deleted_task_stays_deleted_until_newer_write(spark, table):
    upsert(table, request(1, 1, "a"), request(2, 1, "b"), request(3, 1, "c"))
    table.remove(table.read().filter("task_id <> 'c'").select("task_id"))
    table.compact()
    upsert(
        table, request(4, 2, "a", prompt="late"), request(5, 10**6, "b", prompt="back")
    )
    for records_df in (table.read(), read_table(spark, table.name, table.namespace)):
        assert prompts_by_task(records_df) == {"b": "back", "c": "PROMPT"}


def test_workspaces_cannot_share_table_name(spark, tmp_path, table):
    with pytest.raises(ValueError, match="another namespace"):
        Workspace.at(spark, str(tmp_path), table.namespace).table().create()


def test_reading_missing_table_raises(spark, workspace):
    with pytest.raises(AnalysisException):
        workspace.table().read()
    with pytest.raises(AnalysisException):
        read_table(spark, "absent")


def test_export_resolves_relative_path_and_raises_if_missing(
    spark, awkward_dir, tmp_path
):
    prompts = prompts_by_task(read_prompts(spark, os.path.relpath(awkward_dir)))
    assert prompts == prompts_by_task(read_prompts(spark, awkward_dir)) != {}
    with pytest.raises(FileNotFoundError, match="stored_tasks"):
        read_prompts(spark, str(tmp_path))


def test_table_is_recoverable_after_catalog_entries_are_dropped(
    spark, workspace, table
):
    upsert(table, request(1, 1, "a", prompt="old"), request(2, 2, "a", prompt="new"))
    table.compact()
    spark.sql(f"DROP VIEW {table.namespace}.{table.name}")
    spark.sql(f"DROP TABLE {table.namespace}.{table.name}_writes")
    assert prompts_by_task(workspace.table().read()) == {"a": "new"}
    workspace.table().create()
    assert spark.table(f"{table.namespace}.{table.name}_writes").count() == 1


def test_latest_version_replaces_entire_record_regardless_of_write_order(spark, table):
    upsert(table, request(1, 5, "a", prompt=None))
    upsert(table, request(2, 1, "a", prompt="late"))
    for prompt in ("first export", "second export"):
        snapshot = [record("a", prompt=prompt), record("b", prompt=prompt)]
        load_snapshot(make_df(spark, snapshot, RECORD_SCHEMA), table)
    for records_df in (table.read(), read_table(spark, table.name, table.namespace)):
        assert prompts_by_task(records_df) == {"a": None, "b": "second export"}


def test_read_avoids_shuffle_only_for_single_deduplicated_segment(spark, table):
    def assert_reads(expected_prompts, expect_shuffle):
        assert prompts_by_task(table.read()) == expected_prompts
        assert ("Exchange" in physical_plan(table.read())) == expect_shuffle

    load_snapshot(make_df(spark, [record("a", prompt="stored")], RECORD_SCHEMA), table)
    assert_reads({"a": "stored"}, expect_shuffle=False)
    upsert(table, request(1, 1, "a", prompt="old"), request(2, 5, "a", prompt="new"))
    assert_reads({"a": "new"}, expect_shuffle=True)
    table.compact(before=at(3))
    assert_reads({"a": "new"}, expect_shuffle=True)
    table.compact()
    assert_reads({"a": "new"}, expect_shuffle=False)


def test_history_deduplicates_writes(spark, table):
    load_snapshot(make_df(spark, [record("a"), record("b")], RECORD_SCHEMA), table)
    for _ in range(2):
        upsert(table, request(7, 1, "a"), request(7, 1, "a"), request(8, 1, "a"))
    writes = table.read_history().select("task_id", "source_offset").collect()
    assert sorted(writes) == [("a", 0), ("a", 7), ("a", 8), ("b", 0)]


def test_bulk_upsert_is_idempotent(spark, workspace):
    rows = [request(1, 1, "a", prompt="x"), request(2, 1, ""), request(3, 1, None)]
    table = workspace.table()
    quarantine = workspace.rejected_requests()
    for _ in range(2):
        upsert_requests(make_df(spark, rows, REQUEST_SCHEMA), table, quarantine)
    assert prompts_by_task(table.read()) == {"a": "x"}
    rejected_rows = quarantine.read().select("request_id", "reason").collect()
    assert sorted(rejected_rows) == [(2, "no_key"), (3, "no_key")]


def test_compaction_preserves_records_and_is_idempotent(table):
    writes = [request(i, i, "a", prompt=str(i)) for i in range(5)]
    upsert(table, *writes, *writes, request(9, 1, "b", prompt=None))
    for _ in range(2):
        table.compact(before=at(3))
        assert sorted(row.source_offset for row in table.log.read().collect()) == [
            2,
            3,
            4,
            9,
        ]
        assert prompts_by_task(table.read()) == {"a": "4", "b": None}
    upsert(table, request(7, 0, "b", prompt="older than what was folded"))
    assert prompts_by_task(table.read())["b"] is None


@pytest.mark.parametrize("stage", ["writing", "switching"])
def test_failed_compaction_leaves_table_readable(table, monkeypatch, stage):
    upsert(table, request(1, 1, "a", prompt="old"), request(2, 2, "a", prompt="new"))
    (segment,) = table.log.segments().live
    with monkeypatch.context() as patch:
        if stage == "writing":
            failing_df = table.log.read().withColumn(
                "test", raise_error("lost").cast("string")
            )
            patch.setattr(keyed_table, "folded_writes", Mock(return_value=failing_df))
        else:
            patch.setattr(Folder, "write", Mock(side_effect=OSError("lost")))
        with pytest.raises(Exception, match="lost"):
            table.compact()
    table.create()
    assert table.log.segments().live == [segment]
    assert prompts_by_task(table.read()) == {"a": "new"}


def test_tidy_compacts_only_above_max_segments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet_log, "MAX_SEGMENTS", 2)
    table = Workspace.at(spark, str(tmp_path), "tidied").table()
    table.create()
    segment_counts = []
    for i in range(3):
        upsert(table, request(i, i, "a"))
        table.tidy()
        segment_counts.append(len(table.log.segments().live))
    assert segment_counts == [1, 2, 1]
    assert len(list(Path(tmp_path).rglob("_SUCCESS"))) == 4


@pytest.mark.parametrize("kind", [keyed_table.ParquetKeyedTable, CassandraTable])
def test_backends_implement_keyed_table_interface(kind):
    assert {name for name in vars(keyed_table.KeyedTable) if name[0] != "_"} <= set(
        dir(kind)
    )


def test_cassandra_writes_keep_latest_timestamped_record_per_task(spark):
    rows = [request(1, 2, "a", prompt=None), request(2, 1, "a", prompt="late")]
    (row,) = get_latest_timestamped_records(
        build_request_writes(make_df(spark, rows, REQUEST_SCHEMA))
    ).collect()
    assert row.asDict() == {
        **record("a", prompt=None),
        "write_time": at(2).timestamp() * 10**6,
    }


def test_cassandra_statements_are_valid_spark_sql(spark):
    mock_spark = Mock()
    CassandraTable(mock_spark, replication_factor=3).create()
    parser = spark._jsparkSession.sessionState().sqlParser()
    plans = [
        parser.parsePlan(call.args[0]).nodeName()
        for call in mock_spark.sql.call_args_list
    ]
    assert plans == ["CreateNamespace", "CreateTable"]
