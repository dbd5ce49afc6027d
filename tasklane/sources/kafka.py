"""Kafka-backed topic. Requires Spark's `spark-sql-kafka-0-10` package."""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tasklane.functions.json_text import compact_json
from tasklane.operators.joins import lookup_join
from tasklane.schema import DEFAULT_TOPIC, KEY, MESSAGE_SCHEMA, RECORD_FIELDS
from tasklane.session import checkpoint_dataframe
from tasklane.sources.connectors import KAFKA
from tasklane.sources.topics import Encoder

# Maps each message column to its name in the Kafka connector.
_CONNECTOR_COLUMNS = {
    "topic": "topic",
    "partition_id": "partition",
    "msg_offset": "offset",
    "msg_ts": "timestamp",
    "ts_type": "timestampType",
    "msg_key": "key",
    "msg_value": "value",
}

BATCH_MESSAGES_PER_CORE = 100_000
_EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka `Topic`.

    `servers` is a comma-separated list of bootstrap servers. `options` are passed through to the
    connector unchanged.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    encode: Encoder = compact_json
    options: Mapping[str, str] = field(default_factory=dict)

    has_consecutive_offsets = True

    def __post_init__(self) -> None:
        KAFKA.require(self.spark)

    def publish(self, records: DataFrame, order: str | None = None) -> None:
        """See `Topic.publish`.

        Spark partitions are sent in parallel, so a single write does not preserve order. Rather
        than route all versions of a task ID through one producer, the latest version is sent in a
        second write. Only IDs are shuffled, unless a very large number of records are superseded.
        """
        value = self.encode(RECORD_FIELDS).cast("binary").alias("value")
        if order is None:
            self._send(records.select(value))
            return
        encoded = checkpoint_dataframe(records.select(KEY, order, value))
        latest_versions = encoded.groupBy(KEY).agg(F.max(order).alias(order))
        superseded = checkpoint_dataframe(
            encoded.select(order).join(latest_versions, order, "left_anti")
        )
        for how in ("left_semi", "left_anti"):
            self._send(
                lookup_join(encoded, superseded, [order], how, salts=1).select("value")
            )

    def read(self, committed: DataFrame | None = None) -> DataFrame:
        """See `Topic.read`."""
        options = self._options(
            subscribe=self.name, startingOffsets=self._start(committed)
        )
        return _as_messages(self.spark.read.load(format="kafka", **options))

    def stream(self, committed: DataFrame | None = None) -> DataFrame:
        """See `Topic.stream`. Checkpointed offsets take precedence over `committed`."""
        return self._stream(self._start(committed))

    def stream_from_latest(self, checkpoint: str) -> DataFrame:
        """See `Topic.stream_from_latest`. Checkpointed offsets are restored automatically."""
        return self._stream("latest")

    def _start(self, committed: DataFrame | None) -> str:
        """Build the `startingOffsets` option, which must cover every partition of the topic."""
        if committed is None:
            return "earliest"
        partitions = range(self._partition_count())
        in_topic = (col("topic") == self.name) & (col("partition_id") < len(partitions))
        offsets = dict(
            committed.filter(in_topic)
            .select("partition_id", "committed_offset")
            .collect()
        )
        return json.dumps(
            {self.name: {p: offsets.get(p, _EARLIEST_OFFSET) for p in partitions}}
        )

    def _partition_count(self) -> int:
        admin_config = {
            name.removeprefix("kafka."): value
            for name, value in self._options().items()
            if name.startswith("kafka.")
        }
        admin_class = self.spark._jvm.org.apache.kafka.clients.admin.Admin
        with closing(admin_class.create(admin_config)) as admin:
            descriptions = admin.describeTopics([self.name]).allTopicNames().get()
            return descriptions.get(self.name).partitions().size()

    def _stream(self, starting_offsets: str) -> DataFrame:
        batch_size = (
            self.spark.sparkContext.defaultParallelism * BATCH_MESSAGES_PER_CORE
        )
        options = self._options(
            subscribe=self.name,
            startingOffsets=starting_offsets,
            maxOffsetsPerTrigger=str(batch_size),
        )
        return _as_messages(self.spark.readStream.load(format="kafka", **options))

    def _send(self, payloads: DataFrame) -> None:
        payloads.write.save(
            format="kafka", mode="append", **self._options(topic=self.name)
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def _as_messages(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            col(_CONNECTOR_COLUMNS[column.name])
            .cast(column.dataType)
            .alias(column.name)
            for column in MESSAGE_SCHEMA
        ]
    )
