"""Record streaming query progress, and replay a topic's history to measure parsing performance."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date
from pyspark.sql.streaming import listener

from tasklane.functions.clock import utc_day
from tasklane.operators.messages import parse_messages
from tasklane.sources.files import Folder
from tasklane.sources.parquet_log import WRITE_OPTIONS
from tasklane.sources.topics import FolderTopic
from tasklane.streaming.runner import (
    BatchHandler,
    cached_batch,
    process_all_available,
    start_stream,
    supervised,
)
from tasklane.workspace import Workspace

_OBSERVATION_NAME = "replayed"
_EVENT_TIMEOUT_SECONDS = 120


class _ProgressListener(listener.StreamingQueryListener):
    def __init__(self, stream_name: str) -> None:
        self.batches: list[listener.StreamingQueryProgress] = []
        self.ended = threading.Event()
        self._stream_name = stream_name
        self._run_id = None

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if event.name == self._stream_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        if event.progress.runId == self._run_id and event.progress.numInputRows:
            self.batches.append(event.progress)

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self.ended.set()


@contextmanager
def recorded_progress(
    spark: SparkSession, stream_name: str
) -> Iterator[list[listener.StreamingQueryProgress]]:
    """Collect progress for each non-empty micro-batch of a query run inside the `with` block.

    Unlike the query's `recentProgress`, the list is never truncated.
    """
    progress_listener = _ProgressListener(stream_name)
    spark.streams.addListener(progress_listener)
    try:
        yield progress_listener.batches
        if not progress_listener.ended.wait(_EVENT_TIMEOUT_SECONDS):
            raise TimeoutError(f"Stream {stream_name} has not reported its end")
    finally:
        spark.streams.removeListener(progress_listener)


def replay_by_day(
    messages: DataFrame, handler: BatchHandler | None = None
) -> DataFrame:
    """Replay `messages` in date order, one UTC day per micro-batch, and return progress metrics.

    Each parsed batch is passed to `handler`, if given. The result has one row per batch, as
    reported by the query: `batch_no`, `msg_day`, `input_rows`, cumulative `total_rows` and
    `duration_ms`.
    """
    spark = messages.sparkSession
    workspace = Workspace.fresh(spark)
    folder = Folder(spark, workspace.root)
    staging_writer = messages.withColumn("day", utc_day("msg_ts")).write.partitionBy(
        "day"
    )
    staging_writer.options(**WRITE_OPTIONS).parquet(workspace.path("waiting"))
    days = folder.find("waiting/day=*")
    pending_days = iter(days)
    replay_topic = FolderTopic(
        spark, workspace.path("released"), None, batch_limit={}, is_dump=True
    )
    replay_topic.create()

    def publish_next_day() -> None:
        if day_path := next(pending_days, None):
            folder.rename(day_path, day_path.replace("waiting/", "released/"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if handler is None:
            batch_df.write.save(format="noop", mode="append")
        else:
            with cached_batch(batch_df):
                handler(batch_df, batch_id)
        # The query blocks on this callback, so it never sees a partially published day.
        publish_next_day()

    epoch_day = F.min(unix_date(utc_day("msg_ts"))).alias("day_no")
    parsed_df = parse_messages(
        replay_topic.stream().observe(_OBSERVATION_NAME, epoch_day)
    )
    writer = parsed_df.writeStream.foreachBatch(process_batch)
    name = f"replay_{workspace.namespace}"
    publish_next_day()
    with recorded_progress(spark, name) as batches:
        query = start_stream(
            writer.queryName(name), workspace.checkpoint(name), continuous=True
        )
        with supervised(query, report=print):
            process_all_available(query)
    # Spark silently drops listener events when overloaded.
    if len(batches) != len(days):
        raise RuntimeError(
            f"The stream has reported {len(batches)} batches for {len(days)} days"
        )
    return _build_progress_df(spark, batches)


def _build_progress_df(
    spark: SparkSession, batches: Sequence[listener.StreamingQueryProgress]
) -> DataFrame:
    epoch_days = [
        batch.observedMetrics[_OBSERVATION_NAME]["day_no"] for batch in batches
    ]
    input_rows = [batch.numInputRows for batch in batches]
    columns = {
        "batch_no": pa.array([batch.batchId for batch in batches], pa.int64()),
        "msg_day": pa.array(epoch_days, pa.date32()),
        "input_rows": pa.array(input_rows, pa.int64()),
        "total_rows": pa.array(accumulate(input_rows), pa.int64()),
        "duration_ms": pa.array([batch.batchDuration for batch in batches], pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))
