"""Tests for how `KafkaTopic` uses the Spark Kafka connector. No broker is required."""

import json
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from tasklane.schema import MESSAGE_SCHEMA
from tasklane.sources.cassandra import CassandraTable
from tasklane.sources.connectors import Connector, MissingConnectorError
from tasklane.sources.exports import REQUEST_SCHEMA
from tasklane.sources.kafka import KafkaTopic
from tests.support.rows import at, make_df, message, messages, request

SERVERS = "broker.invalid:9092"


@pytest.mark.parametrize(
    ("open_topic", "reader", "start"),
    [
        (KafkaTopic.read, "read", "earliest"),
        (KafkaTopic.stream, "readStream", "earliest"),
        (lambda topic: topic.stream_from_latest("unused"), "readStream", "latest"),
    ],
)
def test_connector_rows_are_mapped_to_message_schema(spark, open_topic, reader, start):
    session = Mock(sparkContext=spark.sparkContext)
    load = getattr(session, reader).load
    load.return_value = spark.createDataFrame(
        [(None, b"ping", "edits", 3, 7, at(1), 0)],
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int",
    )
    df = open_topic(
        KafkaTopic(session, SERVERS, "edits", options={"minPartitions": "64"})
    )
    assert df.schema == MESSAGE_SCHEMA
    assert df.collect() == messages(spark, message(7, "ping", 1, 3, "edits")).collect()
    expected = {
        "format": "kafka",
        "kafka.bootstrap.servers": SERVERS,
        "subscribe": "edits",
    }
    expected |= {"startingOffsets": start, "minPartitions": "64"}
    assert expected.items() <= load.call_args.kwargs.items()


def test_latest_version_of_each_task_is_published_last(spark, monkeypatch):
    writes = []

    def fake_save(writer, **options):
        assert (options["format"], options["topic"]) == ("kafka", "human_eval_data")
        writes.append(
            sorted(json.loads(value)["prompt"] for (value,) in writer._df.collect())
        )

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    monkeypatch.setattr(Connector, "require", Mock())
    versions = [(3, "a"), (1, "a"), (2, "a"), (4, "b"), (5, None)]
    rows = [
        request(request_id, 0, task_id, prompt=str(request_id))
        for request_id, task_id in versions
    ]
    KafkaTopic(spark, SERVERS).publish(
        make_df(spark, rows, REQUEST_SCHEMA), order="request_id"
    )
    assert writes == [["1", "2"], ["3", "4", "5"]]


@pytest.mark.parametrize(
    ("method", "reader"), [("read", "read"), ("stream", "readStream")]
)
def test_restart_resumes_each_partition_from_committed_offset(spark, method, reader):
    session = Mock(sparkContext=spark.sparkContext)
    admin = session._jvm.org.apache.kafka.clients.admin.Admin.create
    admin().describeTopics().allTopicNames().get().get().partitions().size.return_value = (
        3
    )
    committed = spark.createDataFrame(
        [("edits", 0, 7), ("edits", 2, 2**40), ("other", 1, 5)],
        "topic string, partition_id long, committed_offset long",
    )
    getattr(KafkaTopic(session, SERVERS, "edits"), method)(committed)
    starting_offsets = getattr(session, reader).load.call_args.kwargs["startingOffsets"]
    assert json.loads(starting_offsets) == {"edits": {"0": 7, "1": -2, "2": 2**40}}
    admin.assert_called_with({"bootstrap.servers": SERVERS})


def test_missing_connector_fails_fast_with_package_name(spark):
    Connector("built in", "org.apache.spark.sql.SparkSession").require(spark)
    with pytest.raises(
        MissingConnectorError, match=f"spark-sql-kafka-0-10_2.13:{spark.version}"
    ):
        KafkaTopic(spark, SERVERS)
    with pytest.raises(MissingConnectorError, match="spark-cassandra-connector"):
        CassandraTable(spark)
