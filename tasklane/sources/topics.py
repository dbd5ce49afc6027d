"""The message topic interface and an implementation backed by a shared directory."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    timestamp_micros,
)
from pyspark.sql.streaming import DataStreamReader

from tasklane.functions.json_text import compact_json
from tasklane.operators.positions import filter_unread_messages
from tasklane.schema import DEFAULT_TOPIC, MESSAGE_SCHEMA, RECORD_FIELDS
from tasklane.sources.files import Folder
from tasklane.sources.parquet_log import write_rows

# Serializes the named columns to message text: `compact_json`, `ascii_json` or a custom function.
Encoder = Callable[[Sequence[str]], Column]

TIMESTAMP_TYPE_CREATE_TIME = 0
BATCH_BYTES_PER_CORE = 128 * 2**20
# Marker file for a checkpoint that has been advanced to the end of its topic.
_AT_LATEST = "_AT_LATEST"
_PUBLISHED = "published-"
_UNFINISHED = "_unfinished-"


class Topic(Protocol):
    """A log of messages. All reads return DataFrames with `MESSAGE_SCHEMA`."""

    def publish(self, records: DataFrame, order: str | None = None) -> None:
        """Publish each record as a JSON message with no key. Raises if the write fails.

        `order` names a unique integer column. For each task id, the record with the highest value
        becomes the latest message. It can be omitted if task ids are unique.
        """

    @property
    def has_consecutive_offsets(self) -> bool:
        """Whether a gap in a partition's offsets indicates a missing message."""

    def read(self, committed: DataFrame | None = None) -> DataFrame:
        """Batch-read all messages, or one consumer's unread ones (see `get_committed_offsets`)."""

    def stream(self, committed: DataFrame | None = None) -> DataFrame:
        """Like `read`, but streaming. Partitions with no commit start at the earliest offset."""

    def stream_from_latest(self, checkpoint: str) -> DataFrame:
        """Stream from the end of the topic, or resume from `checkpoint` if it has a position."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files: either a broker dump or a substitute for a broker.

    For a dump, all files are read. Otherwise writes are atomic: each goes to a hidden staging
    directory that is renamed on completion, and only renamed directories are read.

    A directory can contain several topics; `name=None` reads them all. By default a micro-batch
    reads `BATCH_BYTES_PER_CORE` of files per core. `batch_limit` overrides this with file source
    options such as `maxFilesPerTrigger`; an empty mapping removes the limit.
    """

    spark: SparkSession
    path: str
    name: str | None = DEFAULT_TOPIC
    encode: Encoder = compact_json
    batch_limit: Mapping[str, int] | None = None
    is_dump: bool = False

    @property
    def has_consecutive_offsets(self) -> bool:
        """See `Topic.has_consecutive_offsets`. Only a broker's offsets are."""
        return self.is_dump

    def create(self) -> FolderTopic:
        """Create the directory if missing, so a stream can start before the first message."""
        Folder(self.spark, self.path).create(_PUBLISHED)
        return self

    def publish(self, records: DataFrame, order: str | None = None) -> None:
        """See `Topic.publish`.

        Each call writes a new partition, using the current time as its id and `order` as the
        offset. Publishing therefore needs no shuffle or coordination between publishers, and each
        offset maps back to its dataset row. Offsets increase but may have gaps.
        """
        now = lit(time.time_ns() // 1000)
        offset = monotonically_increasing_id() if order is None else col(order)
        self.publish_at(
            records, sent_at=timestamp_micros(now), partition=now, offset=offset
        )

    def publish_at(
        self, records: DataFrame, sent_at: Column, partition: Column, offset: Column
    ) -> None:
        """Publish with explicit timestamps and positions. Repeating a call acts as a redelivery."""
        if self.name is None:
            raise ValueError("Name the topic to publish to")
        self.append(
            records.select(
                lit(self.name).alias("topic"),
                partition.cast("long").alias("partition_id"),
                offset.cast("long").alias("msg_offset"),
                sent_at.alias("msg_ts"),
                lit(TIMESTAMP_TYPE_CREATE_TIME).alias("ts_type"),
                lit(None).cast("binary").alias("msg_key"),
                self.encode(RECORD_FIELDS).cast("binary").alias("msg_value"),
            )
        )

    def append(self, messages: DataFrame) -> None:
        """Append serialized messages, preserving their positions, timestamps and payloads."""
        folder = Folder(self.spark, self.path)
        write_id = uuid.uuid4().hex
        write_rows(
            messages.select(*MESSAGE_SCHEMA.names),
            f"{folder.path}/{_UNFINISHED}{write_id}",
        )
        folder.rename(_UNFINISHED + write_id, _PUBLISHED + write_id)

    def read(self, committed: DataFrame | None = None) -> DataFrame:
        """See `Topic.read`."""
        reader = self.spark.read.schema(MESSAGE_SCHEMA)
        return self._load(reader, committed)

    def stream(self, committed: DataFrame | None = None) -> DataFrame:
        """See `Topic.stream`."""
        limit = self.batch_limit
        if limit is None:
            cores = self.spark.sparkContext.defaultParallelism
            limit = {"maxBytesPerTrigger": cores * BATCH_BYTES_PER_CORE}
        # The default `maxFileAge` skips files a week older than the newest, such as a late dump.
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(
            maxFileAge="36500d", **limit
        )
        return self._load(reader, committed)

    def stream_from_latest(self, checkpoint: str) -> DataFrame:
        """See `Topic.stream_from_latest`.

        The file source cannot start from the latest offset, so a no-op query advances a new
        checkpoint past the existing files without reading them. If it fails, the next call retries.
        """
        folder = Folder(self.spark, checkpoint)
        if not folder.has(_AT_LATEST):
            writer = (
                replace(self, batch_limit={})
                .stream()
                .writeStream.trigger(availableNow=True)
            )
            noop_writer = writer.foreachBatch(lambda batch_df, batch_id: None)
            noop_writer.start(checkpointLocation=checkpoint).awaitTermination()
            folder.write(_AT_LATEST, b"")
        return self.stream()

    def _load(
        self, reader: DataFrameReader | DataStreamReader, committed: DataFrame | None
    ) -> DataFrame:
        # A stream fails fast on a missing directory, but would wait on a glob with no matches.
        use_root_path = self.is_dump or not Folder(self.spark, self.path).exists()
        source_path = self.path if use_root_path else f"{self.path}/{_PUBLISHED}*"
        messages = reader.parquet(source_path, recursiveFileLookup=True)
        if self.name is not None:
            messages = messages.filter(col("topic") == self.name)
        return (
            messages
            if committed is None
            else filter_unread_messages(messages, committed)
        )
