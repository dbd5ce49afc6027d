"""Inspect a live topic. Only a bounded preview is collected to the driver."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tasklane.operators.messages import message_text, parse_messages
from tasklane.schema import RECORD_FIELDS
from tasklane.sources.topics import Topic
from tasklane.streaming.runner import BatchHandler, cached_batch, start_stream

PREVIEW_ROWS = 20


def start_inspection(
    topic: Topic,
    checkpoint: str,
    handler: BatchHandler | None = None,
    continuous: bool = False,
    preview_rows: int = PREVIEW_ROWS,
) -> StreamingQuery:
    """Parse the topic from the beginning, previewing each micro-batch and passing it to `handler`.

    No messages are rejected: one that is not a JSON object becomes a record with null fields.
    """
    preview_handler = _make_preview_handler(
        _as_records, handler, preview_rows, cell_width=20
    )
    return start_stream(
        topic.stream().writeStream.foreachBatch(preview_handler), checkpoint, continuous
    )


def start_tail(
    topic: Topic,
    checkpoint: str,
    handler: BatchHandler | None = None,
    continuous: bool = True,
    preview_rows: int = PREVIEW_ROWS,
) -> StreamingQuery:
    """Preview the raw text of newly published messages and pass each micro-batch to `handler`."""
    preview_handler = _make_preview_handler(
        _as_text, handler, preview_rows, cell_width=120
    )
    writer = topic.stream_from_latest(checkpoint).writeStream.foreachBatch(
        preview_handler
    )
    return start_stream(writer, checkpoint, continuous)


def _as_records(messages: DataFrame) -> DataFrame:
    return parse_messages(messages).select("partition_id", "msg_offset", *RECORD_FIELDS)


def _as_text(messages: DataFrame) -> DataFrame:
    return messages.select("partition_id", "msg_offset", message_text().alias("value"))


def _make_preview_handler(
    transform: Callable[[DataFrame], DataFrame],
    handler: BatchHandler | None,
    preview_rows: int,
    cell_width: int,
) -> BatchHandler:
    def preview_and_handle(messages: DataFrame, batch_id: int) -> None:
        # Raw bytes are far cheaper to cache than parsed text.
        with cached_batch(messages):
            batch_df = transform(messages)
            print(f"Batch {batch_id}: {messages.count()} rows")
            batch_df.show(preview_rows, truncate=cell_width)
            if handler is not None:
                handler(batch_df, batch_id)

    return preview_and_handle
