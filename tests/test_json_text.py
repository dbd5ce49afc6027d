"""Tests that parsing and encoding match Python's `json`. Corrupted payloads are synthetic."""

import itertools
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, length, lit, repeat

from tasklane.functions.json_text import ascii_json, compact_json
from tasklane.operators.messages import decode_messages, parse_messages
from tasklane.queries.publishing import encode_records
from tasklane.reports.drift import field_kinds
from tasklane.schema import RECORD_FIELDS, RECORD_SCHEMA
from tests.support import awkward, brute_force
from tests.support.rows import make_df, message, messages, record, table_rows

large_example_settings = settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
texts = st.text() | st.text('"\\u001F,:{}[] \n\x1f\x7fé😀test')
plain_values = st.none() | st.booleans() | st.integers() | st.text("ab é")
nested_values = st.recursive(
    plain_values,
    lambda children: st.lists(children) | st.dictionaries(st.text("ab"), children),
    max_leaves=4,
)
names = st.sampled_from(["task_id", "prompt", "test", "TASK_ID", "other"])
documents = st.dictionaries(names, texts | nested_values) | nested_values


@st.composite
def payloads(draw) -> bytes:
    """Generate a JSON payload that may be truncated or have arbitrary trailing bytes."""
    payload = json.dumps(draw(documents), ensure_ascii=draw(st.booleans())).encode()
    truncate_at = draw(st.none() | st.integers(0, len(payload)))
    return (
        payload[:truncate_at]
        if truncate_at is not None
        else payload + b" " + draw(st.binary(max_size=3))
    )


def assert_parses_like_python(spark, values):
    rows = [message(offset, value) for offset, value in enumerate(values)]
    parsed = parse_messages(messages(spark, *rows)).orderBy("msg_offset")
    assert parsed.select(*RECORD_FIELDS, "reason").toArrow().to_pylist() == [
        brute_force.parse(row["msg_value"]) for row in rows
    ]


def test_edge_cases_parse_like_python(spark):
    invalid_json = [
        '{"task_id": "a", "test": NaN}',
        '{"task_id": "a",}',
        '{"task_id": 01}',
    ]
    values = [
        *awkward.INVALID_VALUES,
        *awkward.WRAPPED_VALUES,
        *awkward.EDGE_CASE_VALUES,
        *invalid_json,
    ]
    assert_parses_like_python(spark, values)


@large_example_settings
@given(st.lists(payloads(), min_size=30, max_size=60))
def test_arbitrary_payloads_parse_like_python(spark, values):
    assert_parses_like_python(spark, values)


def test_invalid_utf8_sequences_decode_like_python(spark):
    boundary_bytes = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5"
    sequences = [
        bytes(sequence) for sequence in itertools.product(boundary_bytes, repeat=3)
    ]
    values = [
        b'{"task_id": "%b%b"}' % (prefix, suffix)
        for prefix in sequences
        for suffix in (b"", b"\x80")
    ]
    assert_parses_like_python(spark, values)
    decoded = decode_messages(
        messages(spark, *map(message, itertools.count(), sequences))
    )
    assert [row.value for row in decoded.orderBy("msg_offset").collect()] == [
        value.decode(errors="replace") for value in sequences
    ]


@pytest.mark.parametrize(
    ("value", "task_id", "reason"),
    [
        ('{"task_id": 1.50}', "1.5", None),
        ('{"task_id": {"x": 1, "y": [1, 2]}}', '{"x":1,"y":[1,2]}', None),
        ('{"task_id": "d", "task_id": "e"}', "e", None),
        ('{"task_id": "t"} trailing', "t", None),
        ('{"task_id": "t", "prompt": "unterminated', None, "malformed"),
        ('{"task_id": "t", "prompt": "bad \\escape"}', None, "malformed"),
        ('[{"task_id": "t"}]', None, "malformed"),
        ('{"TASK_ID": "t"}', None, "no_key"),
        ("", None, "empty"),
    ],
)
def test_key_only_parsing_validates_entire_payload(spark, value, task_id, reason):
    row = parse_messages(messages(spark, message(0, value)), ["task_id"]).first()
    assert (row.task_id, row.reason) == (task_id, reason)


def test_long_string_is_parsed_without_truncation(spark):
    value = format_string('{"task_id": "a", "test": "%s"}', repeat(lit("x"), col("id")))
    df = spark.range(20_100_000, 20_100_001, numPartitions=1).select(
        value.alias("msg_value")
    )
    assert parse_messages(df).select("reason", length("test")).first() == (
        None,
        20_100_000,
    )


@large_example_settings
@given(
    st.lists(st.tuples(texts | st.none(), texts | st.none()), min_size=30, max_size=60)
)
def test_ascii_and_compact_json_preserve_arbitrary_text(spark, pairs):
    records = [
        record(first, prompt=second, instruction=first) for first, second in pairs
    ]
    encoded = make_df(spark, records, RECORD_SCHEMA).select(
        ascii_json(RECORD_FIELDS), compact_json(RECORD_FIELDS)
    )
    for original, (escaped, compact) in zip(records, encoded.collect(), strict=True):
        assert escaped == json.dumps(original)
        assert json.loads(compact) == original


def test_long_values_do_not_overflow_regex_stack(spark):
    original = record("long", test='a\\"\n' * 200_000 + "é\x01" * 50_000)
    encoded = make_df(spark, [original], RECORD_SCHEMA).select(
        ascii_json(RECORD_FIELDS)
    )
    assert encoded.first()[0] == json.dumps(original)


def test_stored_record_encoding_matches_json_dumps(spark, data_dir):
    expected = {
        row["task_id"]: json.dumps(row) for row in table_rows(data_dir, "stored_tasks")
    }
    assert sorted(map(tuple, encode_records(spark, data_dir).collect())) == sorted(
        (task_id, text, len(text)) for task_id, text in expected.items()
    )


def test_schema_drift_preserves_field_names_with_escaped_quotes(spark):
    text = r'{"a\u0022 b": 1, "c\" d": 1, "e\\u0022 f": 1, "g\\\u0022\u0022  h": 1}'
    undeclared_fields = (
        field_kinds(messages(spark, message(0, text))).filter("NOT declared").collect()
    )
    assert {row.field_name for row in undeclared_fields} == json.loads(text).keys()
