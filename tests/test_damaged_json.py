"""Test that every JSON reader matches Python's parser on randomly corrupted synthetic input."""

import json
import random
from collections import Counter

import pytest

from tasklane.operators.items import format_lines, get_invalid_lines
from tasklane.operators.messages import parse_messages, recover_wrapped_records
from tasklane.reports.drift import field_kinds
from tasklane.schema import KEY, RECORD_FIELDS, REQUIRED_FIELDS
from tasklane.sources.exports import LINE_SCHEMA
from tests.support.brute_force import leading_value, parse
from tests.support.rows import make_df, line, message, messages

VALUES = [
    None,
    True,
    -12,
    10**25,
    "",
    "a",
    "5",
    "true",
    "{x",
    'q"\\ é😀',
    [1, "a"],
    {"k": {}},
]
CORRUPTION_FRAGMENTS = [*"{}[]\",:\\ \n0-t/'\x00\ufeff\xa0", "", "null", '""']
JSON_TYPE_NAMES = {
    str: "string",
    type(None): "null",
    bool: "boolean",
    list: "array",
    dict: "object",
}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)

    def generate_document():
        names = [name for name in REQUIRED_FIELDS if rng.random() < 0.98]
        names += rng.choices([KEY, "import", "import_", "test_setup", "a.b", ""], k=2)
        rng.shuffle(names)
        members = [f'"{name}": {json.dumps(rng.choice(VALUES))}' for name in names]
        return "{" + ", ".join(members) + "}"

    def corrupt(text):
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(CORRUPTION_FRAGMENTS)
                + text[position + rng.randrange(2) :]
            )
        return text

    encoders = [str, str, json.dumps, lambda text: f"[{json.dumps(text)}, {text}]"]
    return [corrupt(rng.choice(encoders)(generate_document())) for _ in range(4000)]


@pytest.fixture
def topic(spark, texts):
    return messages(
        spark, *[message(offset, text) for offset, text in enumerate(texts)]
    )


def record_of(document):
    parsed = parse(json.dumps(document).encode())
    return tuple(parsed[name] for name in RECORD_FIELDS)


@pytest.mark.parametrize("fields", [[KEY], RECORD_FIELDS])
def test_message_parsing_matches_reference(topic, texts, fields):
    parsed_df = (
        parse_messages(topic, fields).orderBy("msg_offset").select(*fields, "reason")
    )
    expected = [parse(text.encode()) for text in texts]
    assert parsed_df.collect() == [
        tuple(row[name] for name in parsed_df.columns) for row in expected
    ]


def test_dataset_line_parsing_matches_reference(spark, texts):
    expected_records, expected_reasons = {}, {}
    for line_id, item in enumerate(map(leading_value, texts)):
        if not isinstance(item, dict):
            expected_reasons[line_id] = "malformed"
        elif set(REQUIRED_FIELDS) - set(item):
            expected_reasons[line_id] = "missing_fields"
        else:
            item_with_defaults = {
                "test_setup": "",
                **item,
                "import_": item.get("import", ""),
            }
            expected_records[line_id] = record_of(item_with_defaults)
    lines_df = make_df(
        spark, [line(line_id, text) for line_id, text in enumerate(texts)], LINE_SCHEMA
    )
    assert {
        row.line_id: row.reason for row in get_invalid_lines(lines_df).collect()
    } == expected_reasons
    assert (
        {row.line_id: row[3:] for row in format_lines(lines_df).collect()}
        == expected_records
        != {}
    )


def test_wrapped_record_recovery_matches_reference(topic, texts):
    expected = set()
    for offset, value in enumerate(map(leading_value, texts)):
        candidates = [leading_value(value)] if isinstance(value, str) else value
        if isinstance(candidates, list):
            records = enumerate(map(record_of, candidates))
            expected |= {
                (offset, index, *record) for index, record in records if record[0]
            }
    recovered_df = recover_wrapped_records(topic).select(
        "msg_offset", "element_no", *RECORD_FIELDS
    )
    assert Counter(recovered_df.collect()) == Counter(expected) != Counter()


def test_double_overflow_is_classified_as_number(spark):
    messages_df = messages(spark, message(0, '{"a": -1e999, "b": "\\"Infinity\\""}'))
    field_types_df = (
        field_kinds(messages_df).filter("NOT declared").select("field_name", "kind")
    )
    assert dict(field_types_df.collect()) == {"a": "number", "b": "string"}


def test_field_type_counts_match_reference(topic, texts):
    expected = Counter(
        (
            name,
            (
                JSON_TYPE_NAMES.get(type(item[name]), "number")
                if name in item
                else "absent"
            ),
        )
        for item in map(leading_value, texts)
        if isinstance(item, dict)
        for name in {*item, *RECORD_FIELDS}
    )
    report = field_kinds(topic).collect()
    assert {(row.field_name, row.kind): row.messages for row in report} == expected
