"""Tests for the records that publishing jobs write to the topic and to quarantine."""

import json

import pytest

from tasklane.functions.json_text import ascii_json
from tasklane.operators.items import MissingColumnsError, format_columns, format_lines
from tasklane.operators.messages import parse_messages, get_latest_messages
from tasklane.plans import publishing
from tasklane.schema import RECORD_FIELDS, RECORD_SCHEMA
from tasklane.sources.dataset_folder import DatasetFolder
from tasklane.sources.exports import LINE_SCHEMA, Exports
from tasklane.sources.topics import FolderTopic
from tests.support.plans import physical_plan
from tests.support.rows import make_df, item, line, prompts_by_task, record


def read_published_values(topic):
    return [
        json.loads(row.msg_value)
        for row in topic.read().orderBy("msg_offset").collect()
    ]


def test_publish_lines_renames_fields_applies_defaults_and_emits_full_schema(
    spark, workspace
):
    lines = [
        line(1, item("absent", extra="dropped")),
        line(2, item("null", prompt=None, test_setup=None, **{"import": None})),
        line(3, {"task_id": "incomplete"}),
        line(4, item("given", **{"import": "import os"})),
        line(5, item("other language"), config="go"),
    ]
    topic = workspace.topic()
    quarantine = workspace.rejected_lines()
    publishing.publish_lines(make_df(spark, lines, LINE_SCHEMA), topic, quarantine)
    assert read_published_values(topic) == [
        record("absent", import_="", test_setup=""),
        record("null", prompt=None, import_=None, test_setup=None),
        record("given", import_="import os", test_setup=""),
    ]
    assert all(
        tuple(payload) == RECORD_FIELDS for payload in read_published_values(topic)
    )
    (reject,) = quarantine.read().collect()
    assert (reject.reason, reject.item_json) == (
        "missing_fields",
        lines[2]["item_json"],
    )


def test_strict_publishing_stops_at_first_invalid_line_per_language(spark, workspace):
    lines = [
        line(1, item("a")),
        line(2, "{"),
        line(3, item("b")),
        line(4, item("c"), "go"),
    ]
    publishing.publish_lines_until_invalid(
        make_df(spark, lines, LINE_SCHEMA), workspace.topic()
    )
    assert [
        payload["task_id"] for payload in read_published_values(workspace.topic())
    ] == ["a", "c"]


def test_report_total_matches_published_message_count(spark, workspace, awkward_dir):
    releases = Exports(spark, awkward_dir).releases()
    report = publishing.publish_newest_releases(releases, workspace.topic())
    assert (
        sum(row.messages for row in report.collect())
        == len(read_published_values(workspace.topic()))
        == 8
    )


def test_returned_changes_match_published_messages(spark, workspace, awkward_dir):
    changes = publishing.publish_changes(
        Exports(spark, awkward_dir).releases(), workspace.topic()
    )
    returned = changes.select(*RECORD_FIELDS).toArrow().to_pylist()
    assert (
        sorted(returned, key=str)
        == sorted(read_published_values(workspace.topic()), key=str)
        != []
    )


def test_missing_required_columns_are_reported_before_publishing(
    spark, tmp_path, awkward_dir
):
    releases = Exports(spark, awkward_dir).releases().drop("prompt", "signature")
    with pytest.raises(MissingColumnsError, match="prompt, signature"):
        publishing.publish_newest_releases(releases, FolderTopic(spark, str(tmp_path)))
    assert not list(tmp_path.iterdir())


def test_defaults_apply_only_to_missing_optional_columns(spark):
    items = make_df(
        spark, [record("a", import_="stray", test_setup=None)], RECORD_SCHEMA
    )
    assert format_columns(items).first().asDict() == record(
        "a", import_="", test_setup=None
    )


def test_write_error_fails_job(spark, tmp_path):
    (tmp_path / "occupied").write_text("a file where the topic's folder should be")
    topic = FolderTopic(spark, str(tmp_path / "occupied"))
    with pytest.raises(Exception, match="occupied"):
        topic.publish(make_df(spark, [record("a")], RECORD_SCHEMA))


def test_later_publish_takes_precedence_over_higher_line_id(spark, workspace):
    topic = workspace.topic()
    for line_id, prompt in ((9, "yesterday"), (1, "today")):
        lines = make_df(spark, [line(line_id, item("a", prompt=prompt))], LINE_SCHEMA)
        publishing.publish_lines(lines, topic, workspace.rejected_lines())
    assert prompts_by_task(parse_messages(get_latest_messages(topic.read()))) == {
        "a": "today"
    }


def test_topic_with_ascii_encoder_matches_json_dumps(spark, workspace):
    topic = workspace.topic(encode=ascii_json)
    topic.publish(make_df(spark, [record("é")], RECORD_SCHEMA))
    assert topic.read().first().msg_value == json.dumps(record("é")).encode()


def test_reading_one_dataset_split_uses_partition_pruning(
    spark, workspace, awkward_dir
):
    lines = Exports(spark, awkward_dir).lines()
    folder = DatasetFolder(spark, workspace.path("set"))
    publishing.load_lines(lines, folder, workspace.rejected_lines())
    assert (
        folder.read().count() + workspace.rejected_lines().read().count()
        == lines.count()
    )
    split = folder.read("go", "test")
    assert split.count() == 1
    assert "PartitionFilters: []" not in physical_plan(split)


def test_dataset_folder_supports_arbitrary_language_names(spark, workspace):
    languages = [
        "",
        "..",
        "a\x00b",
        "pythön",
        "x" * 300,
        "__HIVE_DEFAULT_PARTITION__",
        "_other",
    ]
    lines = [
        line(line_id, item("a"), language) for line_id, language in enumerate(languages)
    ]
    folder = DatasetFolder(spark, workspace.path("set"))
    folder.write(format_lines(make_df(spark, lines, LINE_SCHEMA)))
    assert [
        row.config for row in folder.read().orderBy("line_id").collect()
    ] == languages
    assert [row.line_id for row in folder.read("pythön").collect()] == [3]
