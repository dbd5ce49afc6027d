"""Helpers to start, monitor and await streaming queries."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tasklane.session import cached

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]
Reporter = Callable[[str], None]

REPORT_INTERVAL_SECONDS = 10.0

_CACHE_SETTINGS = {
    # Lets AQE coalesce a small batch into fewer partitions, and so fewer output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
    # A task reading the cache from disk holds 100 blocks of this many messages in memory at once.
    "spark.sql.inMemoryColumnarStorage.batchSize": 64,
    "spark.sql.inMemoryColumnarStorage.compressed": False,
}


def start_stream(
    writer: DataStreamWriter, checkpoint: str, continuous: bool
) -> StreamingQuery:
    """Start a query from `checkpoint`. Unless `continuous`, it stops after the available input."""
    if not continuous:
        writer = writer.trigger(availableNow=True)
    return writer.start(checkpointLocation=checkpoint)


@contextmanager
def supervised(
    query: StreamingQuery,
    report_seconds: float = REPORT_INTERVAL_SECONDS,
    report: Reporter = logger.info,
) -> Iterator[None]:
    """Report the stream's status and latest progress at intervals, and stop it on leaving."""
    stop_event = threading.Event()

    def report_periodically() -> None:
        while not stop_event.wait(report_seconds):
            report(_format_status(query))

    reporter = threading.Thread(
        target=report_periodically, name=f"status-{query.id}", daemon=True
    )
    report(_format_status(query))
    reporter.start()
    try:
        yield
    finally:
        stop_event.set()
        reporter.join()
        query.stop()


def await_termination(
    query: StreamingQuery,
    report_seconds: float = REPORT_INTERVAL_SECONDS,
    report: Reporter = logger.info,
) -> None:
    """Block until the query terminates, reporting status periodically. Raises if it fails."""
    with supervised(query, report_seconds, report):
        query.awaitTermination()


def process_all_available(query: StreamingQuery) -> None:
    """Block until a continuous stream has processed everything published before this call."""
    # The first wait can return early due to a trigger that polled the topic before this call.
    query.processAllAvailable()
    query.processAllAvailable()


def stream_id(batch_df: DataFrame) -> str:
    """Return the checkpoint's query id, stable across restarts. Call only from a batch handler."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError("A batch has a key only on the thread of its stream")
    return query_id


def batch_key(batch_df: DataFrame, batch_id: int) -> str:
    """Return an idempotency key for the micro-batch that is stable across replays.

    Batch ids start at 0 for every checkpoint, so the key includes the checkpoint's query id.
    Call only from a batch handler.
    """
    return f"{stream_id(batch_df)}-{batch_id}"


def cached_batch(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache a micro-batch, or a DataFrame derived from it, for reuse across actions.

    Every action on an uncached batch rereads the topic and inflates the query's metrics.
    Call only from a batch handler.
    """
    # A micro-batch uses the query's cloned session, so the caller's session is unaffected.
    for name, value in _CACHE_SETTINGS.items():
        df.sparkSession.conf.set(name, value)
    return cached(df)


def _format_status(query: StreamingQuery) -> str:
    return f"Stream {query.id}: {query.status}; latest progress: {query.lastProgress}"
