"""No task is given a hot key's rows, even if they are a third of a table.

In each table here, a third of the rows belong to one task and partition and carry one time, and
another third are copies of one row or, where rows are unique, have no task id.
"""

import pyarrow.parquet as pq
import pytest

from tasklane.schema import MESSAGE_SCHEMA
from tasklane.sources import exports
from tests.support.awkward import RELEASE_SCHEMA, write_exports
from tests.support.rows import arrow_table, at, message
from tests.support.task_loads import measure_max_task_shuffle_rows

ONE_THIRD_ROW_COUNT = 40_000
QUERIES_THAT_SHUFFLE = [
    "audit_run_delivery",
    "batch_row_counts",
    "bulk_upsert",
    "commit_latency",
    "compact_topic",
    "compact_write_log",
    "consumer_lag",
    "daily_change_counts",
    "decode_values",
    "format_results",
    "hot_tasks",
    "ingest_topic",
    "insert_outcomes",
    "late_messages",
    "match_completions",
    "message_outcomes",
    "offset_gaps",
    "publish_changes_only",
    "reconcile_table",
    "rejects_by_reason",
    "repair_table",
    "reread_uncommitted",
    "sample_next_token",
    "schema_drift",
    "stream_complete_prompts",
    "task_history",
    "upsert_dry_run",
]


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    unique = list(
        enumerate(
            ["hot"] * ONE_THIRD_ROW_COUNT
            + [f"Go/{number}" for number in range(ONE_THIRD_ROW_COUNT)]
        )
    )
    with_copies = unique + unique[-1:] * ONE_THIRD_ROW_COUNT
    with_nulls = unique + list(
        enumerate([None] * ONE_THIRD_ROW_COUNT, start=len(unique))
    )

    def write(table, schema, rows):
        pq.write_table(arrow_table(rows, schema), folder / f"{table}.parquet")

    def versions(tasks, id_column, **shared):
        return [
            {id_column: n, "task_id": task, "prompt": str(n), **shared}
            for n, task in tasks
        ]

    write_exports(folder)
    sent = [
        message(n, {"task_id": task, "prompt": str(n)}, 5) for n, task in with_copies
    ]
    write("topic_messages", MESSAGE_SCHEMA, sent)
    requests = versions(with_copies, "request_id", requested_at=at(100))
    write("insert_requests", exports.REQUEST_SCHEMA, requests)
    released = versions(with_nulls, "row_id", config="python", revision=7, split="test")
    write("dataset_releases", RELEASE_SCHEMA, released)
    calls = versions(with_copies, "response_id", responded_at=at(0))
    responses = [
        {**call, "outputs": [{"generated_text": call["prompt"] * 2}]} for call in calls
    ]
    write("model_responses", exports.RESPONSE_SCHEMA, responses)
    scores = [
        {"step_id": max(n, ONE_THIRD_ROW_COUNT), "token_id": n, "logit": 1.0}
        for n, _ in with_nulls
    ]
    write("token_scores", exports.SCORE_SCHEMA, scores)
    return str(folder)


@pytest.fixture(scope="module")
def loads(skewed_dir, tmp_path_factory):
    return measure_max_task_shuffle_rows(
        QUERIES_THAT_SHUFFLE, skewed_dir, tmp_path_factory.mktemp("loads")
    )


@pytest.mark.parametrize("name", QUERIES_THAT_SHUFFLE)
def test_no_task_reads_even_half_of_a_hot_group(loads, name):
    assert 0 < loads[name] < ONE_THIRD_ROW_COUNT / 2
