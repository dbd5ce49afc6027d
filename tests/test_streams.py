"""Tests for the topic inspection, archiving, metrics and prompt completion streams."""

import logging
import os
import time
from collections import Counter
from itertools import accumulate
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tasklane.generation.weight_table import build_weight_table_model
from tasklane.queries import streams
from tasklane.schema import DEFAULT_TOPIC, RECORD_FIELDS
from tasklane.sources import parquet_log
from tasklane.sources.exports import Exports
from tasklane.sources.topics import FolderTopic
from tasklane.streaming.archive import read_archive, start_archive
from tasklane.streaming.completions import CompletionTable
from tasklane.streaming.progress import replay_by_day
from tasklane.streaming.runner import (
    process_all_available,
    supervised,
    await_termination,
)
from tasklane.streaming.volume import HourlyVolume
from tasklane.streaming.watch import start_inspection, start_tail
from tests.support import brute_force
from tests.support.awkward import SPECIAL_CHARS_TEXT
from tests.support.rows import message, messages, record, table_rows


@pytest.fixture
def topic(workspace):
    return workspace.topic().create()


def send(topic, *rows):
    topic.append(messages(topic.spark, *rows).coalesce(1))


def main_topic_rows(data_dir):
    return [
        row
        for row in table_rows(data_dir, "topic_messages")
        if row["topic"] == DEFAULT_TOPIC
    ]


def test_inspection_returns_every_row(spark, data_dir):
    received_df = streams.inspect_stream(spark, data_dir)
    assert received_df.columns == [
        "batch_id",
        "partition_id",
        "msg_offset",
        *RECORD_FIELDS,
    ]
    expected = Counter()
    for row in main_topic_rows(data_dir):
        *fields, _ = brute_force.parse(row["msg_value"]).values()
        expected[0, row["partition_id"], row["msg_offset"], *fields] += 1
    assert Counter(map(tuple, received_df.collect())) == expected


def test_preview_respects_row_limit(workspace, topic, capsys):
    send(topic, *[message(offset, record(f"Go/{offset}")) for offset in range(50)])
    query = start_inspection(topic, workspace.checkpoint("look"), preview_rows=3)
    await_termination(query)
    stdout = capsys.readouterr().out
    assert "Batch 0: 50 rows" in stdout
    assert stdout.count("Go/") == 3
    assert query.lastProgress.numInputRows == 50


def test_status_is_logged_while_stream_runs(workspace, topic, caplog):
    send(topic, message(0, "ping"))
    with caplog.at_level(logging.INFO, "tasklane"):
        query = start_inspection(
            topic, workspace.checkpoint("look"), lambda *_: time.sleep(0.5)
        )
        await_termination(query, report_seconds=0.1)
    assert caplog.text.count("latest progress") >= 3


@pytest.mark.parametrize("earlier", [[], [message(0, "before the start")]])
def test_tail_reads_only_new_messages_across_restarts(workspace, topic, earlier):
    received_values = []

    def collect_values(batch_df, batch_id):
        received_values.extend(row.value for row in batch_df.collect())

    if earlier:
        send(topic, *earlier)
    query = start_tail(topic, workspace.checkpoint("tail"), collect_values)
    with supervised(query):
        send(topic, message(1, " not JSON "), message(2, None))
        process_all_available(query)
    send(topic, message(3, "while stopped"))
    await_termination(
        start_tail(
            topic, workspace.checkpoint("tail"), collect_values, continuous=False
        )
    )
    assert received_values == [" not JSON ", None, "while stopped"]


def test_tail_skips_existing_messages_after_failed_seek_to_end(workspace, topic):
    send(topic, message(0, "before the start"))
    failing_writer = topic.stream().writeStream.foreachBatch(
        Mock(side_effect=OSError("lost"))
    )
    with pytest.raises(StreamingQueryException, match="lost"):
        await_termination(
            failing_writer.start(checkpointLocation=workspace.checkpoint("tail"))
        )
    handler = Mock()
    await_termination(
        start_tail(topic, workspace.checkpoint("tail"), handler, continuous=False)
    )
    handler.assert_not_called()


def test_late_arriving_file_with_old_mtime_is_streamed(spark, workspace, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    archive_dir = workspace.path("archive")
    send(topic, message(1, "recent"))
    await_termination(
        start_archive(topic, archive_dir, workspace.checkpoint("archive"))
    )
    existing_files = set(tmp_path.rglob("*.parquet"))
    send(topic, message(0, "old"))
    for file in set(tmp_path.rglob("*.parquet")) - existing_files:
        os.utime(file, (10**9, 10**9))
    await_termination(
        start_archive(topic, archive_dir, workspace.checkpoint("archive"))
    )
    assert sorted(read_archive(spark, archive_dir).collect()) == [("old",), ("recent",)]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archive_writes_each_message_exactly_once(spark, tmp_path, topic, compression):
    archive_dir = str(tmp_path / "new" / "archive")
    checkpoint = tmp_path / "new" / "checkpoint"
    values = [None, "", SPECIAL_CHARS_TEXT, SPECIAL_CHARS_TEXT]
    send(topic, *[message(offset, value) for offset, value in enumerate(values)])
    await_termination(start_archive(topic, archive_dir, str(checkpoint)))
    # Simulate a crash after the files are written but before the batch is committed.
    (checkpoint / "commits" / "0").unlink()
    (checkpoint / "commits" / ".0.crc").unlink(missing_ok=True)
    send(topic, message(9, b"\xff"))
    await_termination(
        start_archive(topic, archive_dir, str(checkpoint), compression=compression)
    )
    archived = [row.value for row in read_archive(spark, archive_dir).collect()]
    assert Counter(archived) == Counter([*values, "\ufffd"])


@pytest.mark.parametrize("max_segments", [parquet_log.MAX_SEGMENTS, 2])
def test_late_messages_update_hourly_volume_across_restarts(
    spark, workspace, topic, monkeypatch, max_segments
):
    monkeypatch.setattr(parquet_log, "MAX_SEGMENTS", max_segments)
    volume = HourlyVolume(spark, workspace.path("volume"))
    late_message = message(2, '{"task_id":1}', 0.9)
    for rows in [[message(0, "ab", 0.5), message(1, None, 99)], [], [late_message]]:
        send(topic, *rows)
        await_termination(volume.start(topic, workspace.checkpoint("volume")))
    metrics_df = (
        volume.read()
        .orderBy("hour_start")
        .select("row_count", "value_bytes", "rejected")
    )
    assert metrics_df.collect() == [(2, 15, 1), (1, 0, 1)]


def test_progress_has_one_batch_per_day(spark, data_dir):
    daily_counts = sorted(
        Counter(row["msg_ts"].date() for row in main_topic_rows(data_dir)).items()
    )
    running_totals = accumulate(count for _, count in daily_counts)
    progress = streams.stream_progress(spark, data_dir).collect()
    assert [row[:4] for row in progress] == [
        (batch_id, *day, next(running_totals))
        for batch_id, day in enumerate(daily_counts)
    ]
    assert all(row.duration_ms >= 0 for row in progress)


def test_multiple_actions_on_batch_do_not_double_count_input_rows(spark):
    counts = []
    messages_df = messages(
        spark, message(0, "a", 60), message(1, "b", 1), message(2, "c", 23)
    )
    progress_df = replay_by_day(
        messages_df, lambda df, _: counts.extend([df.count(), df.count()])
    )
    assert counts == [2, 2, 1, 1]
    assert [row.input_rows for row in progress_df.collect()] == [2, 1]


def test_prompt_is_completed_once_even_after_checkpoint_reset(
    spark, workspace, topic, awkward_dir
):
    model = build_weight_table_model(Exports(spark, awkward_dir).weights())
    completions = CompletionTable(spark, workspace.path("completions"))
    for offset, (prompt, checkpoint) in enumerate(
        [("a", "kept"), ("a", "kept"), ("B", "new")]
    ):
        send(topic, message(offset, record("task", prompt=prompt)))
        await_termination(
            completions.start(topic, model, workspace.checkpoint(checkpoint))
        )
    texts = sorted(row.generated_text for row in completions.read().collect())
    assert texts == ["B dead_end", "a B dead_end"]


def test_prompt_batch_does_not_shuffle_existing_completions(
    spark, workspace, topic, awkward_dir, monkeypatch
):
    model = build_weight_table_model(Exports(spark, awkward_dir).weights())
    completions = CompletionTable(spark, workspace.path("completions"))
    dataframe_cls = type(spark.range(0))
    right_row_counts = []
    original_join = dataframe_cls.join

    def counting_join(left_df, right_df, *args):
        right_row_counts.append(right_df.count())
        return original_join(left_df, right_df, *args)

    monkeypatch.setattr(dataframe_cls, "join", counting_join)
    for offset in range(3):
        send(
            topic,
            message(offset, record("a")),
            message(9 + offset, record(str(offset))),
        )
        await_termination(
            completions.start(topic, model, workspace.checkpoint("completions"))
        )
    assert right_row_counts == [0, 0, 0] and completions.read().count() == 4


@pytest.mark.parametrize("query", [streams.inspect_stream, streams.stream_progress])
def test_monitoring_queries_print_status(spark, awkward_dir, capsys, query):
    query(spark, awkward_dir)
    assert "latest progress" in capsys.readouterr().out
