"""The main ingestion job: stream a topic into the keyed table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tasklane.operators.messages import (
    is_accepted,
    parse_messages,
    rejected_messages,
    drop_superseded,
)
from tasklane.operators.writes import build_message_writes
from tasklane.schema import KEY, RECORD_FIELDS
from tasklane.sources.keyed_table import KeyedTable
from tasklane.sources.quarantine import Quarantine
from tasklane.sources.topics import Topic
from tasklane.streaming.runner import (
    batch_key,
    cached_batch,
    start_stream,
    await_termination,
)


@dataclass(frozen=True)
class Ingestion:
    """Parse each message from `topic` and upsert it into `table`, or route it to `quarantine`.

    The table orders writes by message timestamp and position, so arrival order, batch boundaries,
    redeliveries and restarts do not affect the result. Multiple ingestion jobs with separate
    checkpoints can therefore write to the same table.

    Each batch writes only its latest message per task, or all of them if `keep_history` is set.
    Written versions are retained until the table is explicitly compacted.
    """

    topic: Topic
    table: KeyedTable
    quarantine: Quarantine
    checkpoint: str
    keep_history: bool = False

    def run(self, continuous: bool = False, committed: DataFrame | None = None) -> None:
        """Start the stream and await termination. Raises if the topic or table is unreachable."""
        await_termination(self.start(continuous, committed))
        self.table.tidy()

    def start(
        self, continuous: bool = False, committed: DataFrame | None = None
    ) -> StreamingQuery:
        """Create the table if missing and start from the checkpoint, or else the earliest offset.

        `committed` holds a previous consumer's committed offsets; lower offsets are skipped.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._write(batch_df, batch_key(batch_df, batch_id))
            # A bounded run merges small segments once at the end, which is cheaper than per batch.
            if continuous:
                self.table.tidy()

        messages = self.topic.stream(committed)
        self.table.create()
        # Routing needs only the key, so full parsing is deferred to the messages that get written.
        # `keep_history` writes every accepted message, so one full parse covers both steps.
        fields = RECORD_FIELDS if self.keep_history else [KEY]
        writer = parse_messages(messages, fields).writeStream.foreachBatch(write_batch)
        return start_stream(writer, self.checkpoint, continuous)

    def _write(self, parsed_df: DataFrame, idempotency_key: str) -> None:
        if self.keep_history:
            # Only rejected messages still need their raw payload.
            pruned_df = parsed_df.withColumn(
                "msg_value", when(~is_accepted(), col("msg_value"))
            )
        else:
            pruned_df = drop_superseded(parsed_df)
        with cached_batch(pruned_df) as cached_df:
            writes = build_message_writes(
                cached_df.filter(is_accepted()), is_parsed=self.keep_history
            )
            self.table.upsert(
                writes, once_per=idempotency_key, folded=not self.keep_history
            )
            _write_rejects(
                cached_df.filter(~is_accepted()), self.quarantine, idempotency_key
            )


def start_quarantine(
    topic: Topic, quarantine: Quarantine, checkpoint: str, continuous: bool = False
) -> StreamingQuery:
    """Stream only rejected messages into `quarantine`, without touching any keyed table."""

    def write_batch(rejected_df: DataFrame, batch_id: int) -> None:
        with cached_batch(rejected_df):
            _write_rejects(rejected_df, quarantine, batch_key(rejected_df, batch_id))

    writer = rejected_messages(topic.stream()).writeStream.foreachBatch(write_batch)
    return start_stream(writer, checkpoint, continuous)


def _write_rejects(
    rejected_df: DataFrame, quarantine: Quarantine, idempotency_key: str
) -> None:
    """Write a batch's rejected rows, if any, to the quarantine.

    Most batches have none, and checking cached rows is much cheaper than an empty write.
    A replayed batch that is already quarantined is not read; `add` then only runs compaction.
    """
    # Unlike `isEmpty`, `take` scans one partition first and needs no shuffle.
    if quarantine.has_added(idempotency_key) or rejected_df.select("reason").take(1):
        quarantine.add(rejected_df, once_per=idempotency_key)
