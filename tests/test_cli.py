"""Test the CLI subcommands using the shared Spark test session."""

import json
from inspect import getmembers, isfunction
from pathlib import Path

import pytest

from tasklane.cli import commands
from tasklane.cli.deployment import Deployment
from tasklane.cli.parser import build_parser
from tasklane.queries import sql
from tasklane.queries.index import QUERIES
from tasklane.sources.exports import Exports
from tasklane.streaming.archive import read_archive
from tests.support.compare import assert_matches_sql
from tests.support.rows import item, prompts_by_task


def read_document(relative_path):
    return (Path(__file__).parent.parent / relative_path).read_text(encoding="utf-8")


@pytest.fixture
def run(spark):
    def run_command(*arguments):
        options = build_parser().parse_args(arguments)
        options.run(Deployment(spark, options), options)

    return run_command


@pytest.fixture
def here(workspace):
    return ("--root", workspace.root, "--namespace", workspace.namespace)


@pytest.fixture
def path(spark, awkward_dir):
    return Exports(spark, awkward_dir).path


@pytest.fixture
def result_of(spark, run, tmp_path_factory):
    def run_and_read(*arguments):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        run(*arguments, "--output", output_path)
        return spark.read.parquet(output_path)

    return run_and_read


@pytest.fixture
def assert_like(awkward_dir):
    return lambda query_name, df: assert_matches_sql(
        df, awkward_dir, sql.load_statement(query_name)
    )


@pytest.fixture
def filled_topic(spark, workspace, awkward_dir):
    workspace.topic().append(Exports(spark, awkward_dir).topic().read())


def test_end_to_end_from_dataset_to_completions(
    spark, run, workspace, here, path, capsys
):
    model_args = ("--weights", path("model_weights"), "--greedy")

    run("daily-run", *here, "--lines", path("dataset_lines"))
    assert prompts_by_task(workspace.table().read())["stored"] == "last"
    run(
        "publish",
        *here,
        "--lines",
        path("dataset_lines"),
        "--language",
        "go",
        "--ascii-json",
    )
    run("ingest", *here)
    run("upsert", *here, "--requests", path("insert_requests"))
    run("salvage", *here)
    run("compact", *here, "--before", "2024-04-30")
    run("archive", *here)
    assert read_archive(spark, workspace.path("archive/human_eval_data")).count() == 10

    run("inspect", *here)
    assert "Batch 0: 10 rows" in capsys.readouterr().out
    run("preview", *here)
    assert "elsewhere" in capsys.readouterr().out
    run("complete-first", *here, *model_args)
    assert capsys.readouterr().out == "Result: PROMPT\n"
    run("complete-pending", *here, *model_args)
    run(
        "complete",
        *here,
        *model_args,
        "--max-length",
        "2",
        "--output",
        workspace.path("texts"),
    )
    completions_df = spark.read.parquet(workspace.path("texts"))
    assert completions_df.filter("task_id = 'new'").first().generated_text == "b a"


def test_daily_run_reads_downloaded_files(run, result_of, workspace, here, tmp_path):
    (tmp_path / "go").mkdir()
    items = [
        item("Go/1", prompt="draft"),
        {"task_id": "Go/2"},
        item("Go/1", prompt="final"),
    ]
    (tmp_path / "go" / "dev.jsonl").write_text("\n".join(map(json.dumps, items)))
    run(
        "daily-run",
        *here,
        "--files",
        str(tmp_path),
        "--language",
        "go",
        "--split",
        "dev",
    )
    assert prompts_by_task(workspace.table().read()) == {"Go/1": "final"}
    assert result_of("quarantined", "lines", *here).first().reason == "missing_fields"


def test_restore_and_backfill_rebuild_tables(run, workspace, here, path, filled_topic):
    run("restore", *here, "--table", "restored", "--as-of", "2024-04-27T02:00+02:00")
    assert prompts_by_task(workspace.table("restored").read())["moves"] == "a"
    history_args = (
        "--runs",
        path("scheduled_runs"),
        "--releases",
        path("dataset_releases"),
    )
    run("backfill", *here, "--topic", "replayed", *history_args)
    assert prompts_by_task(workspace.table().read())["same"] == "a"


def test_every_command_is_listed_in_help_and_readme():
    help_words = build_parser().format_help().split()
    readme = read_document("README.md")
    for name, function in getmembers(commands, isfunction):
        if function.__module__ == commands.__name__:
            command = name.replace("_", "-")
            assert command in help_words and f"`{command}" in readme


def test_every_query_is_documented():
    query_docs = read_document("docs/queries.md")
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []


def test_runs_query_by_name(run, awkward_dir, capsys):
    run("query", "hot_tasks", "--data", awkward_dir)
    assert "hot" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "unknown", "--data", "x"],
        ["complete", "--root", "x"],
        ["--conf", "x", "tail"],
        [],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(arguments)


def test_gap_report_rejects_non_broker_offsets(run, here, path):
    run("publish", *here, "--lines", path("dataset_lines"))
    with pytest.raises(ValueError, match="Only a broker's offsets"):
        run("report", "gaps", *here)


def test_publishes_files_and_repairs_table(run, here, path, workspace, tmp_path):
    for language in ("go", "js"):
        (tmp_path / language).mkdir()
        (tmp_path / language / "test.jsonl").write_text(
            json.dumps(item(f"only in {language}"))
        )
    run("publish-files", *here, "--files", str(tmp_path))
    run("repair", *here, "--releases", path("dataset_releases"))
    assert prompts_by_task(workspace.table().read()).keys() > {
        "only in go",
        "only in js",
    }
