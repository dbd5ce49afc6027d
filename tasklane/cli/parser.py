"""Argument parser and option definitions for each subcommand."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import UTC, datetime

import tasklane
from tasklane import schema
from tasklane.cli import commands
from tasklane.generation.pretrained import BATCH_SIZE
from tasklane.generation.settings import SAMPLING_SETTINGS
from tasklane.queries.index import QUERIES

OptionAdder = Callable[[ArgumentParser], object]

# Defaults that `Deployment` uses when a subcommand does not define these options.
_FALLBACK_DEFAULTS = {
    "kafka": None,
    "cassandra": None,
    "ascii_json": False,
    "keep_history": False,
}
_DEFAULT_HELP = "default %(default)s"
_FILES_HELP = "downloaded dataset, with a subfolder for each language"
_LINES_HELP = "Parquet table of the dataset's JSON lines"
_RELEASES_HELP = "Parquet table of columnar releases"


def build_parser() -> ArgumentParser:
    """Build the CLI parser, which stores the selected function from `commands` in `run`."""
    parser = ArgumentParser(prog="tasklane", description=tasklane.__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    _key_value_option("--conf", "a Spark setting")(parser)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, option_groups in _options_by_command().items():
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler, **_FALLBACK_DEFAULTS)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def _options_by_command() -> dict[Callable, list[OptionAdder]]:
    topic = [_topic_name, _kafka]
    table = [_table_name, _cassandra]
    split = _option("--split", default=schema.DEFAULT_SPLIT, help=_DEFAULT_HELP)
    ascii_json = _option(
        "--ascii-json", action="store_true", help="send what json.dumps writes"
    )
    publisher = [_workspace, *topic, ascii_json, split]
    continuous = _option(
        "--continuous", action="store_true", help="go on until interrupted"
    )
    output = _option(
        "--output", help="a new folder for the result; without it, a preview"
    )
    lines = _required_option("--lines", _LINES_HELP)
    releases = _required_option("--releases", _RELEASES_HELP)
    languages = _option("--languages", nargs="+", help="default all")
    changes_only = _option(
        "--changes-only", action="store_true", help="skip unchanged tasks"
    )
    history = _option(
        "--keep-history", action="store_true", help="log superseded messages too"
    )
    compression = _option(
        "--compression", default="none", help="such as gzip; default none"
    )
    consumer = _option("--consumer", default="ingest", help=_DEFAULT_HELP)
    ranges = _required_option(
        "--ranges", "Parquet table of the offset ranges that consumers logged"
    )
    runs = _required_option("--runs", "Parquet table of the scheduled runs")
    as_of = _option(
        "--as-of", required=True, type=_instant, help="ISO 8601; UTC unless it says"
    )
    before = _option(
        "--before", type=_instant, help="keep all writes from this instant on"
    )
    part_size = _option(
        "--part-size", type=int, help="log responses after about so many prompts"
    )
    report = _option("name", choices=commands.TOPIC_REPORTS)
    query = _option(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of %(choices)s"
    )
    return {
        commands.load_dataset: [
            _workspace,
            lines,
            _required_option("--into", "the new folder"),
        ],
        commands.publish: [*publisher, _dataset],
        commands.publish_files: [
            *publisher,
            _required_option("--files", _FILES_HELP),
            languages,
        ],
        commands.publish_all: [*publisher, releases, changes_only, output],
        commands.publish_strictly: [*publisher, lines, output],
        commands.ingest: [_workspace, *topic, *table, history, continuous],
        commands.daily_run: [*publisher, _dataset, *table, history],
        commands.resume: [_workspace, *topic, *table, ranges, consumer, history],
        commands.backfill: [
            _workspace,
            _topic_name,
            _table_name,
            runs,
            releases,
            history,
        ],
        commands.repair: [*publisher, _table_name, releases, history, output],
        commands.inspect: [_workspace, *topic, continuous],
        commands.tail: [_workspace, *topic],
        commands.archive: [_workspace, *topic, continuous, compression],
        commands.volume: [_workspace, *topic, continuous, output],
        commands.report: [report, _workspace, *topic, output],
        commands.compact_topic: [
            _workspace,
            *topic,
            _required_option("--into", "the other workspace"),
        ],
        commands.load: [
            _workspace,
            *table,
            _required_option("--records", "Parquet export of a table"),
        ],
        commands.upsert: [
            _workspace,
            *table,
            _required_option("--requests", "Parquet table of inserts"),
        ],
        commands.quarantined: [
            _option("kind", choices=commands.QUARANTINE_TABLES),
            _workspace,
            output,
        ],
        commands.salvage: [_workspace, *table],
        commands.restore: [_workspace, *topic, *table, as_of],
        commands.compact: [_workspace, _table_name, before],
        commands.preview: [_workspace, *table],
        commands.complete_first: [_workspace, *table, _model],
        commands.complete: [_workspace, *table, _model, output],
        commands.complete_pending: [_workspace, *table, _model, part_size, output],
        commands.complete_stream: [_workspace, *topic, _model, continuous, output],
        commands.query: [
            query,
            _required_option("--data", "the folder of exported tables"),
            output,
        ],
    }


def _workspace(parser: ArgumentParser) -> None:
    parser.add_argument("--root", required=True, help="the deployment's shared folder")
    parser.add_argument(
        "--namespace", default=schema.DEFAULT_NAMESPACE, help=_DEFAULT_HELP
    )


def _dataset(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--files", help=_FILES_HELP)
    source_group.add_argument("--lines", help=_LINES_HELP)
    source_group.add_argument("--releases", help=_RELEASES_HELP)
    parser.add_argument(
        "--language", default=schema.DEFAULT_LANGUAGE, help=_DEFAULT_HELP
    )


def _topic_name(parser: ArgumentParser) -> None:
    parser.add_argument("--topic", default=schema.DEFAULT_TOPIC, help=_DEFAULT_HELP)


def _kafka(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="use Kafka, not files under --root"
    )
    _key_value_option("--kafka-option", "an option of the Kafka connector")(parser)


def _table_name(parser: ArgumentParser) -> None:
    parser.add_argument("--table", default=schema.DEFAULT_TABLE, help=_DEFAULT_HELP)


def _cassandra(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cassandra", metavar="HOST", help="use Cassandra, not files under --root"
    )
    parser.add_argument(
        "--replicas", type=int, default=1, help="of a new keyspace; default 1"
    )


def _model(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--weights", help="Parquet table of next-token weights")
    source_group.add_argument(
        "--pretrained", help="folder of an ONNX export, or a transformers model"
    )
    parser.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help=_DEFAULT_HELP
    )
    parser.add_argument(
        "--greedy", dest="do_sample", action="store_false", help="do not sample"
    )
    for name in (
        "top_k",
        "temperature",
        "top_p",
        "num_return_sequences",
        "max_length",
        "seed",
    ):
        default = getattr(SAMPLING_SETTINGS, name)
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag, type=type(default), default=default, help=_DEFAULT_HELP
        )


def _option(name: str, **kwargs: object) -> OptionAdder:
    return lambda parser: parser.add_argument(name, **kwargs)


def _required_option(flag: str, help_text: str) -> OptionAdder:
    return _option(flag, required=True, help=help_text)


def _key_value_option(flag: str, help_text: str) -> OptionAdder:
    def setting(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    append_kwargs = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
    return _option(
        flag, type=setting, help=f"{help_text}; may be repeated", **append_kwargs
    )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
