"""Command-line interface with one subcommand per job. A failed job exits with a non-zero status."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from tasklane.cli.deployment import Deployment
from tasklane.cli.parser import build_parser
from tasklane.session import build_session
from tasklane.sources.cassandra import catalog_settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand in its own Spark session."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tasklane").setLevel(logging.INFO)
    catalog_conf = (
        catalog_settings(options.cassandra)
        if getattr(options, "cassandra", None)
        else {}
    )
    spark_conf = {**catalog_conf, **dict(options.conf)}
    with build_session(
        f"tasklane {options.run.__name__}", options.master, spark_conf
    ) as spark:
        options.run(Deployment(spark, options), options)
