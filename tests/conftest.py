"""Shared fixtures: a session-scoped SparkSession and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from tasklane.operators import sliced_window
from tasklane.schema import DEFAULT_NAMESPACE
from tasklane.session import CHECKPOINT_DIR_SETTING, build_session
from tasklane.workspace import Workspace
from tests.support.awkward import write_exports


class RemoteFolder(NamedTuple):
    """A directory that Spark accesses through a URL that local file APIs cannot open."""

    url: str
    on_disk: Path


@pytest.fixture(scope="session")
def remote_folder(tmp_path_factory) -> RemoteFolder:
    return RemoteFolder("viewfs://tests/remote", tmp_path_factory.mktemp("remote"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory, remote_folder) -> Iterator[SparkSession]:
    session = build_session(
        "tasklane-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.hadoop.fs.viewfs.mounttable.tests.link./remote": remote_folder.on_disk.as_uri(),
            # Use a fractional-hour UTC offset to verify that no result depends on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
        log_level="OFF",
    )
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure, monkeypatch) -> None:
    """Spread small inputs across multiple partitions and slices to expose boundary bugs."""
    monkeypatch.setattr(sliced_window, "SLICE_BITS", 1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace.fresh(spark)


@pytest.fixture
def free_default_namespace(spark) -> None:
    """Drop the default namespace, which an earlier test in this session may have created."""
    spark.sql(f"DROP NAMESPACE IF EXISTS {DEFAULT_NAMESPACE} CASCADE")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    if request.param == "awkward":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(f"{request.param}_dir")
