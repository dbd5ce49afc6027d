"""Small export tables in which nearly every row is an edge case.

All content, including the corrupted payloads, is synthetic test data.
"""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tasklane.schema import (
    DEFAULT_TOPIC,
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
    REQUIRED_FIELDS,
)
from tasklane.sources import exports
from tests.support.rows import arrow_table, at, item, line, message, record, request

RELEASE_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("row_id", "revision")]
    + [StructField(name, StringType()) for name in ("config", "split", "import_raw")]
    + [StructField(name, StringType()) for name in REQUIRED_FIELDS]
)

SPECIAL_CHARS_TEXT = (
    'q" b\\ \\u001F /\r\n\t\b\f\x00\x1f\x7f \u00a0é\u2028😀 ,"test": {"a": 1},'
)
LOOKALIKE_IDS = [
    "Go/1",
    "go/1",
    "Go/1 ",
    "Go/10",
    "Go/2",
    "café",
    "cafe\u0301",
    "\uffff",
    "😀",
]
LARGE_OFFSET = 2**45

INVALID_VALUES = [
    None,
    "",
    " \t\r\n",
    "\f",
    "ping",
    "5",
    "true",
    "null",
    "{}",
    "[]",
    "{'task_id': 'single quotes'}",
    '{"task_id": "cut", "prompt": "off',
    '{"task_id": "raw\nbreak"}',
    '{"prompt": {"a": 1 2}, "task_id": "broken inside"}',
    '\ufeff{"task_id": "byte order mark"}',
    '{"TASK_ID": "upper"}',
    '{"task_id": null}',
    '{"task_id": ""}',
    '{"task_id": "taken back", "task_id": null}',
    '{"origin": {"task_id": "nested"}}',
]
WRAPPED_VALUES = [
    json.dumps(
        [record("in array"), None, 7, {"prompt": "no id"}, [record("deep")], record(8)]
    ),
    " "
    + json.dumps([json.dumps(record("string in array")), record("second")])
    + " sent",
    json.dumps([record("cut array")])[:-1],
    json.dumps(json.dumps(record("twice", prompt=SPECIAL_CHARS_TEXT))),
    json.dumps(json.dumps(record("twice with tails")) + " inner") + ', "outer"',
    json.dumps(json.dumps(json.dumps(record("three times")))),
    json.dumps(json.dumps([record("array in string")])),
]
EDGE_CASE_VALUES = [
    '{"task_id": 5, "prompt": {"x": [1, 2.5, "é"]}, "test": false, "docstring": "5"}',
    '{"task_id": "first", "prompt": 1, "task_id": "last", "prompt": "a b"}',
    '\n {"task_id": "tail"} {"task_id": "ignored"}',
    '{"task_id": " ", "import": "x", "a.b": null, "say \\"hi\\"": [], "": true, "_unparsed": "x"}',
    '{"task\\u005fid": "escaped name", "test": "{not an object"}',
    b'{"task_id": "bad bytes", "prompt": "\xff \xe2\x82 \xed\xa0\x80 \xf0\x9f\x8f \xc0\xaf"}',
    b"\x1f\x8b\xff\x00",
]


def _messages() -> list[dict]:
    values = [*INVALID_VALUES, *WRAPPED_VALUES, *EDGE_CASE_VALUES]
    values += [record(task_id, prompt=SPECIAL_CHARS_TEXT) for task_id in LOOKALIKE_IDS]
    rows = [
        message(offset, value, hours=offset * 4) for offset, value in enumerate(values)
    ]
    hot_key_records = [
        record("hot", prompt="a" if i % 5 < 2 else "b") for i in range(200)
    ]
    rows += [
        message(60 + i, value, 1 + i // 150, 1)
        for i, value in enumerate(hot_key_records)
    ]
    rows += [
        message(63, record("moves", prompt="a", test=None), hours=23.5, partition=2),
        message(64, record("moves", prompt="a", test=""), hours=24, partition=2),
        message(127, record("moves", prompt=None), hours=130, partition=2),
        message(129, record("moves", prompt="late"), hours=50, partition=2),
        message(
            LARGE_OFFSET,
            record("shifts", prompt="a,", declaration="b"),
            50,
            partition=2,
        ),
        message(
            LARGE_OFFSET + 1,
            record("shifts", prompt="a", declaration=",b"),
            130,
            partition=2,
        ),
        message(9, record("tie", prompt="lower partition"), hours=120, partition=3),
        message(1, record("tie", prompt="higher partition"), hours=120, partition=4),
        message(0, record("tie", prompt="edit"), hours=120, topic="task_edits"),
        message(2, record("moves", prompt="stale edit"), hours=1, topic="task_edits"),
        message(0, record("beat"), topic="heartbeats"),
        message(0, None, topic="silent"),
    ]
    return rows + rows[::3] + [rows[-5]] * 100


def _offset_ranges() -> list[dict]:
    ranges = [
        ("ingest", 0, DEFAULT_TOPIC, 0, 0, 30, at(1), at(1)),
        ("ingest", 0, DEFAULT_TOPIC, 2, 0, 129, at(1), at(1)),
        ("ingest", 1, DEFAULT_TOPIC, 0, 30, 30, at(2), at(2)),
        ("ingest", 1, DEFAULT_TOPIC, 1, 100, 256, at(2), None),
        ("ingest", 1, DEFAULT_TOPIC, 2, 129, LARGE_OFFSET + 1, at(2), None),
        ("ingest", 1, "task_edits", 0, 0, 500, at(2), at(2)),
        ("archive", 0, DEFAULT_TOPIC, 0, 0, 2**63 - 1, at(1), None),
        ("archive", 1, DEFAULT_TOPIC, 0, 5, 40, at(1), None),
        ("archive", 2, DEFAULT_TOPIC, 0, 20, 10, at(1), at(1)),
        ("archive", 3, DEFAULT_TOPIC, 4, 0, 2, at(1), at(1)),
        ("lost", 0, "no such topic", 7, 0, 10, at(1), None),
    ]
    return _rows_to_dicts(exports.OFFSET_RANGE_SCHEMA, ranges)


def _lines() -> list[dict]:
    incomplete_item = {
        name: "x" for name in REQUIRED_FIELDS if name not in ("declaration", "test")
    }
    values = [
        item("stored", prompt="first"),
        item("nulls", prompt=None, test_setup=None, **{"import": None}),
        item("stray", import_="ignored", test={"k": [1, None]}, bug_type=7),
        item(
            "renamed",
            prompt=SPECIAL_CHARS_TEXT,
            test_setup="setup",
            **{"import": "import os"},
        ),
        '{"task_id": "draft", "import": "x", "import": null, '
        + json.dumps(item("repeats"))[1:],
        json.dumps(item("tail")) + ", more",
        item(None),
        item(""),
        incomplete_item,
        item("stored", prompt="last"),
        *INVALID_VALUES,
        *WRAPPED_VALUES,
    ]
    rows = [line(i - 3, value) for i, value in enumerate(values)]
    config_splits = [
        ("Python", "test"),
        ("python", "test "),
        ("", ""),
        ("007", "a/b=c%"),
        ("go", "test"),
    ]
    rows += [
        line(100 + i, item("elsewhere"), *config_split)
        for i, config_split in enumerate(config_splits)
    ]
    return [*rows, line(99, "[", "go")]


def _releases() -> list[dict]:
    entries = [
        ("python", 1, "test", item("withdrawn")),
        ("python", 1, "test", item("returns")),
        ("python", 4, "test", item("same", prompt="draft")),
        ("python", 4, "test", item("same", prompt="a")),
        ("python", 4, "test", item("stored", prompt="")),
        ("python", 7, "test", item("same", prompt="a")),
        ("python", 7, "test", item("stored", prompt="b")),
        ("python", 7, "test", item("stored", prompt=None)),
        ("python", 7, "test", item("returns", import_raw="import os")),
        ("python", 7, "test", item(None)),
        ("python", 7, "test", item("")),
        ("python", 7, "train", item("training")),
        ("go", 1, "test", item("outdated")),
        ("go", 2, "train", item("outdated")),
        ("Python", 9, "test", item("same", prompt="filed elsewhere")),
        ("Python", 9, "test", item("agrees", import_raw="IMPORT_")),
    ]
    return [
        {
            "row_id": row_id,
            "config": config,
            "revision": revision,
            "split": split,
            **fields,
        }
        for row_id, (config, revision, split, fields) in enumerate(entries)
    ] + [{"row_id": 99, "config": "go", "revision": 1, "split": "test", **item("tie")}]


def _runs() -> list[dict]:
    runs = [
        (1, "python", 7, at(5), at(6), "success"),
        (2, "python", 4, at(5), at(4), "failed"),
        (3, "python", 1, at(0), at(10**6), "success"),
        (4, "go", 1, at(119), at(120), "success"),
        (5, "go", 1, at(120), None, "running"),
        (6, "go", 1, at(120.001), None, "running"),
        (7, "rust", 1, at(7), at(8), "success"),
    ]
    return _rows_to_dicts(exports.RUN_SCHEMA, runs)


def _stored_tasks() -> list[dict]:
    prompts = [
        None,
        "",
        " \v\f",
        "a\r\nb",
        "a\u00a0b",
        "loop",
        "x " * 198 + "a",
        "a " * 200,
        "é",
    ]
    rows = [record(f"prompt/{i}", prompt=prompt) for i, prompt in enumerate(prompts)]
    rows += [
        record(task_id, prompt=SPECIAL_CHARS_TEXT, import_=None)
        for task_id in LOOKALIKE_IDS
    ]
    return rows + [
        record("", prompt=None),
        record("agrees", test_setup=""),
        record(
            "stored", prompt="a", canonical_solution="return 1", buggy_solution=None
        ),
        record("moves", prompt="b a", canonical_solution="x = 1", buggy_solution="x=1"),
        record(
            "hot",
            prompt="a",
            canonical_solution=" ",
            buggy_solution="y",
            test="😀" * 30_000,
        ),
    ]


def _requests() -> list[dict]:
    rows = [
        request(1, 100, "stored", prompt=None, buggy_solution="filled", test=""),
        request(
            2,
            1,
            "stored",
            prompt="a",
            canonical_solution="return 1",
            buggy_solution=None,
        ),
        request(3, 95, "new", prompt="a"),
        request(4, 95, "new", prompt="b"),
        request(5, 96, "new", prompt="b"),
        request(6, 1, None),
        request(7, 1, ""),
    ]
    rows += [request(10 + i, 3, "hot", prompt=str(i // 3)) for i in range(90)]
    return rows + rows[::2]


def _weights() -> list[dict]:
    weights = [
        ("a", 1, "b", 1.0),
        ("a", 1, "B", 1.0),
        ("a", 1, "</s>", 0.875),
        ("b", 1, "a", -1.0),
        ("b", 2, "</s>", 0.25),
        ("B", 1, "dead_end", 0.0),
        ("loop", 1, "loop", 2.0),
        ("loop", 150, "a", 2.0),
        ("loop", 0, "never", 9.0),
        ("é", 1, "😀", 1.0),
        ("é", 1, "\uffff", 1.0),
    ]
    return _rows_to_dicts(exports.WEIGHT_SCHEMA, weights)


def _token_scores() -> list[dict]:
    logits_by_step = [
        [None, float("nan"), float("inf"), float("-inf")],
        [float("inf"), -140.0, float("nan"), -140.125],
        [95.0] * 15,
        [0.0, -0.0, 1e-3, -5.0],
        [1e300, -1e300],
    ]
    return [
        {"step_id": step, "task_id": None, "token_id": 50 - i, "logit": logit}
        for step, logits in enumerate(logits_by_step)
        for i, logit in enumerate(logits)
    ]


def _responses() -> list[dict]:
    def make_completions(*texts: str | None) -> list[dict]:
        return [{"generated_text": text} for text in texts]

    calls = [
        (
            "stored",
            "a",
            [
                *make_completions(
                    "a return\n1", "a return\n1", "a \t", "Return 1", None
                ),
                None,
            ],
        ),
        ("stored", None, make_completions("return1", "")),
        ("moves", "an older 😀 prompt", make_completions("an older 😀 promptx =1")),
        ("hot", "a", [None, *make_completions(None)]),
        ("hot", "", make_completions(" ", "y")),
        ("prompt/1", "", []),
        ("prompt/2", " \v\f", None),
        ("prompt/3", None, make_completions("no prompt")),
        ("unknown", "a", make_completions("a b")),
        (None, "a", make_completions(SPECIAL_CHARS_TEXT)),
    ]
    rows = [
        (i, task_id, at(i), *payload, None)
        for i, (task_id, *payload) in enumerate(calls)
    ]
    return _rows_to_dicts(exports.RESPONSE_SCHEMA, rows + rows[:3])


def _rows_to_dicts(schema: StructType, rows: list[tuple]) -> list[dict]:
    return [dict(zip(schema.names, row, strict=True)) for row in rows]


def write_exports(output_dir: Path, with_rows: bool = True) -> str:
    """Write all edge-case tables to `output_dir`, leaving them empty if `with_rows` is False."""
    tables = {
        "topic_messages": (_messages, MESSAGE_SCHEMA),
        "stream_checkpoints": (_offset_ranges, exports.OFFSET_RANGE_SCHEMA),
        "dataset_lines": (_lines, exports.LINE_SCHEMA),
        "dataset_releases": (_releases, RELEASE_SCHEMA),
        "scheduled_runs": (_runs, exports.RUN_SCHEMA),
        "stored_tasks": (_stored_tasks, RECORD_SCHEMA),
        "insert_requests": (_requests, exports.REQUEST_SCHEMA),
        "model_weights": (_weights, exports.WEIGHT_SCHEMA),
        "token_scores": (_token_scores, exports.SCORE_SCHEMA),
        "model_responses": (_responses, exports.RESPONSE_SCHEMA),
    }
    for name, (build_rows, schema) in tables.items():
        rows = build_rows() if with_rows else []
        pq.write_table(arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)
