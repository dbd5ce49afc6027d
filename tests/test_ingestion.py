"""Tests for ingestion across batch boundaries, restarts, failures and concurrent streams."""

from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tasklane.operators import joins, positions
from tasklane.operators.messages import rejected_messages
from tasklane.operators.writes import build_message_writes
from tasklane.plans import runs
from tasklane.plans.maintenance import (
    repair_from_releases,
    restore_as_of,
    write_compacted_topic,
)
from tasklane.queries import sql
from tasklane.queries.common import build_ingestion, load_stored_tasks
from tasklane.reports.consumers import ingested_counts, partition_lag
from tasklane.sources import parquet_log
from tasklane.sources.catalog import read_table
from tasklane.sources.exports import LINE_SCHEMA, OFFSET_RANGE_SCHEMA, Exports
from tasklane.sources.files import Folder
from tasklane.sources.parquet_log import ParquetLog
from tasklane.streaming.runner import (
    process_all_available,
    supervised,
    await_termination,
)
from tests.support.plans import physical_plan
from tests.support.rows import (
    at,
    make_df,
    item,
    line,
    message,
    messages,
    prompts_by_task,
    record,
)


@pytest.fixture
def ingestion(workspace):
    return build_ingestion(workspace, workspace.topic())


def send(ingestion, *rows):
    ingestion.topic.append(messages(ingestion.topic.spark, *rows).coalesce(1))


def test_restart_reads_only_new_messages(ingestion):
    send(ingestion, message(0, record("a", prompt="new"), hours=2))
    ingestion.run()
    ingestion.run()
    assert len(ingestion.table.log.segments().live) == 1
    send(
        ingestion,
        message(1, record("a", prompt="late"), hours=1),
        message(2, record("b")),
    )
    ingestion.run()
    assert sorted(
        row.source_offset for row in ingestion.table.log.read().collect()
    ) == [0, 1, 2]
    assert prompts_by_task(ingestion.table.read()) == {"a": "new", "b": "PROMPT"}


def test_continuous_stream_ingests_new_messages_and_counts_them_once(ingestion):
    ingestion.topic.create()
    query = ingestion.start(continuous=True)
    with supervised(query):
        for offset, prompt in enumerate(["first", "second"]):
            send(ingestion, message(offset, record("a", prompt=prompt)))
            process_all_available(query)
            assert prompts_by_task(ingestion.table.read()) == {"a": prompt}
    assert not query.isActive
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2


def test_continuous_stream_compacts_table_and_quarantine(spark, ingestion, monkeypatch):
    monkeypatch.setattr(parquet_log, "MAX_SEGMENTS", 2)
    table = ingestion.table
    quarantine = ingestion.quarantine
    ingestion.topic.create()
    query = ingestion.start(continuous=True)
    with supervised(query):
        for step, task_id in enumerate("aba"):
            send(
                ingestion,
                message(step, record(task_id, prompt=str(step))),
                message(9 + step, "?"),
            )
            process_all_available(query)
    assert len(table.log.segments().live) == len(quarantine.log.segments().live) == 1
    assert prompts_by_task(read_table(spark, table.name, table.namespace)) == {
        "a": "2",
        "b": "1",
    }
    assert quarantine.read().count() == 3


def test_compaction_respects_keep_history(ingestion, monkeypatch):
    monkeypatch.setattr(parquet_log, "MAX_SEGMENTS", 2)
    topic = replace(ingestion.topic, batch_limit={"maxFilesPerTrigger": 1})
    for offset in range(3):
        send(ingestion, message(offset, record("a")))
    replace(ingestion, topic=topic, keep_history=True).run()
    assert ingestion.table.read_history().count() == 3


def test_resume_and_backfill_preserve_long_history(
    spark, workspace, ingestion, empty_dir
):
    table = ingestion.table
    empty_exports = Exports(spark, empty_dir)
    table.create()
    for offset in range(12):
        table.upsert(
            build_message_writes(messages(spark, message(offset, record("a"))))
        )
    send(ingestion, message(12, record("a")))
    runs.resume_ingestion(
        ingestion, "ingest", empty_exports.offset_ranges(), workspace.offset_ranges()
    )
    runs.backfill(empty_exports.runs(), empty_exports.releases(), ingestion)
    assert len(table.log.segments().live) < parquet_log.MAX_SEGMENTS
    assert table.read_history().count() == 13
    assert ingestion.quarantine.log.segments().live == []


def test_interrupted_publish_is_not_ingested(ingestion, monkeypatch):
    send(ingestion, message(0, record("whole")))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Folder, "rename", Mock(side_effect=OSError("lost")))
        send(ingestion, message(1, record("unfinished")))
    ingestion.run()
    assert ingestion.topic.read().count() == 1
    assert list(prompts_by_task(ingestion.table.read())) == ["whole"]


@pytest.mark.parametrize("max_bounds", [1, 256])
def test_scan_bounds_do_not_drop_messages(spark, ingestion, monkeypatch, max_bounds):
    monkeypatch.setattr(positions, "MAX_SCAN_BOUNDS", max_bounds)
    topic = ingestion.topic
    send(
        ingestion,
        *(
            message(offset, "", 0, partition)
            for partition in range(3)
            for offset in range(3)
        )
    )
    ranges = spark.createDataFrame(
        [(topic.name, 0, 1, 2, 1), (topic.name, 1, 2, 3, 2)],
        ["topic", "partition_id", "start_offset", "end_offset", "committed_offset"],
    )
    unread = topic.read(ranges).select("partition_id", "msg_offset").collect()
    assert sorted(unread) == [(0, 1), (0, 2), (1, 2), (2, 0), (2, 1), (2, 2)]
    prefiltered = (
        topic.read()
        .filter(positions.build_range_prefilter(ranges))
        .select("partition_id", "msg_offset")
    )
    assert (
        {(0, 1), (1, 2)}
        <= set(prefiltered.collect())
        <= {(0, 1), (0, 2), (1, 1), (1, 2)}
    )


def test_repair_is_idempotent(spark, ingestion, awkward_dir):
    exports = Exports(spark, awkward_dir)
    load_stored_tasks(exports, ingestion.table)
    repair_counts = [
        repair_from_releases(exports.releases(), ingestion).count() for _ in range(2)
    ]
    assert repair_counts[0] > repair_counts[1] == 0


def test_batch_failing_between_writes_is_recorded_once(ingestion):
    ingestion = replace(ingestion, keep_history=True)
    send(
        ingestion, message(5, record("a")), message(6, record("a")), message(7, "junk")
    )
    with pytest.raises(StreamingQueryException, match="unreachable"):
        replace(
            ingestion, quarantine=Mock(**{"add.side_effect": OSError("unreachable")})
        ).run()
    send(ingestion, message(7, "junk"), message(9, record("b")))
    ingestion.run()
    writes = ingestion.table.log.read()
    rejects = ingestion.quarantine.read()
    assert sorted(row.source_offset for row in writes.collect()) == [5, 6, 9]
    assert ingested_counts(writes, rejects).drop("topic").collect() == [(0, 3, 1, 5, 9)]


@pytest.mark.parametrize("keep_history", [False, True])
def test_batch_failing_after_writes_is_not_reprocessed(
    ingestion, monkeypatch, keep_history
):
    ingestion = replace(ingestion, keep_history=keep_history)
    # The invalid payloads are synthetic.
    rejects = [
        message(1, "junk"),
        message(1, "junk"),
        message(2, None),
        message(3, record(None)),
    ]
    send(ingestion, message(0, record("a")), message(0, record("a")), *rejects)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(ParquetLog, "tidy", Mock(side_effect=OSError("lost")))
        ingestion.run()
    replay_query = ingestion.start()
    await_termination(replay_query)
    assert [
        (batch.batchId, batch.numInputRows) for batch in replay_query.recentProgress
    ] == [(0, 0)]
    counts = ingested_counts(
        ingestion.table.read_history(), ingestion.quarantine.log.read()
    )
    assert counts.drop("topic").collect() == [(0, 1, 3, 0, 3)]


def test_history_write_does_not_reparse_batch(ingestion):
    plans, table = [], Mock()
    table.upsert.side_effect = lambda writes, **_: plans.append(physical_plan(writes))
    send(ingestion, message(0, record("a")))
    replace(ingestion, table=table, keep_history=True).run()
    assert [plan.count("from_json") for plan in plans] == [0]


def test_keep_history_preserves_edge_case_records_and_rejects(
    spark, workspace, awkward_dir
):
    topic = Exports(spark, awkward_dir).topic()
    ingestion = replace(build_ingestion(workspace, topic), keep_history=True)
    ingestion.run()
    writes = build_message_writes(topic.read())
    rejects = rejected_messages(topic.read()).distinct()
    assert (
        Counter(ingestion.table.log.read().collect())
        == Counter(writes.collect())
        != Counter()
    )
    assert (
        Counter(ingestion.quarantine.read().collect())
        == Counter(rejects.collect())
        != Counter()
    )


def test_new_checkpoint_is_not_treated_as_replay(workspace, ingestion):
    send(ingestion, message(0, record("a")))
    ingestion.run()
    send(ingestion, message(1, record("b")))
    replace(ingestion, checkpoint=workspace.checkpoint("anew")).run()
    assert set(prompts_by_task(ingestion.table.read())) == {"a", "b"}


def test_streams_restart_independently(workspace, ingestion):
    edits = build_ingestion(workspace, workspace.topic("task_edits"), "edits")
    send(edits, message(0, record("a", prompt="edited"), topic="task_edits"))
    edits.run()
    send(
        ingestion,
        message(8, record("a")),
        message(9, record("b")),
        message(10, record("c")),
    )
    ingestion.run()
    send(edits, message(1, record("b", prompt="edited"), hours=1, topic="task_edits"))
    edits.run()
    assert prompts_by_task(edits.table.read()) == {
        "a": "edited",
        "b": "edited",
        "c": "PROMPT",
    }


def test_missing_topic_fails_job(ingestion):
    with pytest.raises(AnalysisException):
        ingestion.run()


def test_daily_run_does_not_ingest_if_publishing_fails(spark, workspace):
    ingestion = Mock(**{"topic.publish.side_effect": OSError("broker down")})
    lines = make_df(spark, [line(1, item("a"))], LINE_SCHEMA)
    with pytest.raises(OSError, match="broker down"):
        runs.run_daily(lines, ingestion, workspace.rejected_lines())
    ingestion.run.assert_not_called()


def test_second_daily_run_republishes_and_resumes_ingestion(
    spark, workspace, ingestion
):
    lines = make_df(
        spark, [line(1, item("a")), line(2, item("")), line(3, "[]")], LINE_SCHEMA
    )
    for _ in range(2):
        runs.run_daily(lines, ingestion, workspace.rejected_lines())
    assert ingestion.topic.read().count() == 4
    assert ingestion.table.log.read().count() == 2
    assert [row.reason for row in ingestion.quarantine.read().collect()] == [
        "no_key"
    ] * 2
    assert [row.reason for row in workspace.rejected_lines().read().collect()] == [
        "malformed"
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_resume_records_new_offsets(
    spark, workspace, awkward_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    exports = Exports(spark, awkward_dir)
    range_log = ParquetLog(spark, workspace.path("ranges"), OFFSET_RANGE_SCHEMA)
    write_counts = []
    for checkpoint in ("first", "lost"):
        ingestion = build_ingestion(workspace, exports.topic(), checkpoint)
        runs.resume_ingestion(ingestion, "ingest", exports.offset_ranges(), range_log)
        write_counts.append(ingestion.table.log.read().count())
    assert write_counts[0] == write_counts[1] > 0
    assert prompts_by_task(workspace.table().read())["moves"] == "late"
    assert {row.batch_id for row in range_log.read().collect()} == {2}
    lag = partition_lag(
        exports.offset_ranges().union(range_log.read()), exports.topic().read()
    )
    assert {row.pending for row in lag.filter("consumer = 'ingest'").collect()} == {0}


def test_restore_rejects_non_empty_table(ingestion):
    send(ingestion, message(0, record("a"), hours=2))
    ingestion.run()
    with pytest.raises(ValueError, match="empty table"):
        restore_as_of(ingestion.topic, at(1), ingestion.table)


def test_restore_rejects_naive_datetime(ingestion):
    with pytest.raises(ValueError, match="time zone"):
        restore_as_of(ingestion.topic, at(0).replace(tzinfo=None), ingestion.table)
