"""Streaming hourly metrics for each topic's traffic and rejected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tasklane.functions.clock import utc_hour
from tasklane.operators.messages import is_accepted, parse_messages
from tasklane.schema import KEY
from tasklane.sources.parquet_log import ParquetLog
from tasklane.sources.topics import Topic
from tasklane.streaming.runner import batch_key, start_stream

_GROUP_KEYS = ("topic", "hour_start")
_METRIC_COLUMNS = ("row_count", "value_bytes", "rejected")
_SCHEMA = "topic string, hour_start timestamp, row_count long, value_bytes long, rejected long"


class HourlyVolume:
    """A log of hourly partial sums, appended exactly once per micro-batch by a single stream.

    Partial sums can be merged at any time, so the stream needs no state or watermark. Messages
    are counted in their event-time hour, however late they arrive.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = ParquetLog(spark, path, StructType.fromDDL(_SCHEMA))

    def start(
        self, topic: Topic, checkpoint: str, continuous: bool = False
    ) -> StreamingQuery:
        """Start a stream that counts every message in `topic`, including redeliveries."""
        metrics_df = parse_messages(topic.stream(), [KEY]).select(
            "topic",
            utc_hour("msg_ts").alias("hour_start"),
            lit(1).alias("row_count"),
            coalesce(octet_length("msg_value"), lit(0)).alias("value_bytes"),
            when(is_accepted(), 0).otherwise(1).alias("rejected"),
        )
        writer = metrics_df.writeStream.foreachBatch(self._add_batch)
        return start_stream(writer, checkpoint, continuous)

    def read(self) -> DataFrame:
        """Return the current totals, one row per topic and UTC hour with traffic."""
        return _sum_hourly_metrics(self._log.read())

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.append(
            _sum_hourly_metrics(batch_df), once_per=batch_key(batch_df, batch_id)
        )
        self._log.tidy(_sum_hourly_metrics)


def _sum_hourly_metrics(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*_GROUP_KEYS).agg(
        *[F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    )
