"""Tests for resolving the shared directory used for intermediate data."""

from unittest.mock import Mock

import pytest

from tasklane.session import get_shared_folder


def make_mock_session(master, conf):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master, {}))


def test_local_mode_sets_default_checkpoint_dir():
    spark = make_mock_session("local[2]", {})
    get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()
