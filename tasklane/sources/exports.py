"""Read Parquet exports, stored as one `NAME.parquet` file or directory per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tasklane.schema import DEFAULT_TOPIC, MESSAGE_SCHEMA, RECORD_SCHEMA
from tasklane.sources.topics import FolderTopic

_TEXT = StringType()
_LONG = LongType()
_INSTANT = TimestampType()


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


LINE_SCHEMA = _build_schema(line_id=_LONG, config=_TEXT, split=_TEXT, item_json=_TEXT)
RUN_SCHEMA = _build_schema(
    run_id=_LONG,
    config=_TEXT,
    revision=_LONG,
    started_at=_INSTANT,
    ended_at=_INSTANT,
    run_state=_TEXT,
)
OFFSET_RANGE_SCHEMA = _build_schema(
    consumer=_TEXT,
    batch_id=_LONG,
    topic=_TEXT,
    partition_id=_LONG,
    start_offset=_LONG,
    end_offset=_LONG,
    planned_at=_INSTANT,
    committed_at=_INSTANT,
)
REQUEST_SCHEMA = StructType(
    [*_build_schema(request_id=_LONG, requested_at=_INSTANT), *RECORD_SCHEMA]
)
WEIGHT_SCHEMA = _build_schema(
    context_token=_TEXT, distance=IntegerType(), next_token=_TEXT, weight=DoubleType()
)
SCORE_SCHEMA = _build_schema(
    step_id=_LONG, task_id=_TEXT, token_id=_LONG, logit=DoubleType()
)
RESPONSE_SCHEMA = _build_schema(
    response_id=_LONG,
    task_id=_TEXT,
    responded_at=_INSTANT,
    prompt=_TEXT,
    outputs=ArrayType(_build_schema(generated_text=_TEXT)),
    error_text=_TEXT,
)


@dataclass(frozen=True)
class Exports:
    """Read-only access to the exported tables in `folder`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of an exported table."""
        return f"{self.folder}/{table}.parquet"

    def topic(self, name: str | None = DEFAULT_TOPIC) -> FolderTopic:
        """Return a topic that reads or streams the message dump in place (all topics if None)."""
        return FolderTopic(self.spark, self.path("topic_messages"), name, is_dump=True)

    def all_messages(self) -> DataFrame:
        """Read the messages delivered on all topics, including redeliveries."""
        return self._read("topic_messages", MESSAGE_SCHEMA)

    def offset_ranges(self) -> DataFrame:
        """Read the offset ranges that consumers planned for each micro-batch, committed or not."""
        return self._read("stream_checkpoints", OFFSET_RANGE_SCHEMA)

    def lines(self) -> DataFrame:
        """Read the current dataset as raw JSON lines."""
        return self._read("dataset_lines", LINE_SCHEMA)

    def releases(self) -> DataFrame:
        """Read the columnar releases. The schema is inferred so missing columns can be detected."""
        return self.spark.read.parquet(self.path("dataset_releases"))

    def runs(self) -> DataFrame:
        """Read the publisher's run history."""
        return self._read("scheduled_runs", RUN_SCHEMA)

    def stored_tasks(self) -> DataFrame:
        """Read the snapshot of the keyed table from previous runs."""
        return self._read("stored_tasks", RECORD_SCHEMA)

    def requests(self) -> DataFrame:
        """Read the direct insert requests for the keyed table, including retries."""
        return self._read("insert_requests", REQUEST_SCHEMA)

    def weights(self) -> DataFrame:
        """Read the next-token model weights."""
        return self._read("model_weights", WEIGHT_SCHEMA)

    def token_scores(self) -> DataFrame:
        """Read the next-token scores logged from an external model."""
        return self._read("token_scores", SCORE_SCHEMA)

    def responses(self) -> DataFrame:
        """Read the responses from previous model calls."""
        return self._read("model_responses", RESPONSE_SCHEMA)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
