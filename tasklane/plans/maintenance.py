"""Load, repair, restore and compact keyed tables and topics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tasklane.functions.records import has_valid_key
from tasklane.operators.messages import (
    get_latest_messages_with_counts,
    get_latest_messages,
)
from tasklane.operators.releases import find_required_repairs
from tasklane.operators.writes import (
    folded_writes,
    build_message_writes,
    build_request_writes,
    build_recovered_writes,
    build_snapshot_writes,
)
from tasklane.schema import DEFAULT_SPLIT, KEY, POSITION
from tasklane.session import cached, checkpoint_dataframe
from tasklane.sources.keyed_table import KeyedTable, ParquetKeyedTable
from tasklane.sources.quarantine import Quarantine
from tasklane.sources.topics import FolderTopic, Topic
from tasklane.streaming.ingest import Ingestion

_MAX_ERROR_EXAMPLES = 5


def load_snapshot(
    records: DataFrame, table: KeyedTable, check_key: bool = True
) -> None:
    """Initialize a table from an export with one record per task and no write timestamps.

    Raises `ValueError` before writing if any task id is null or duplicated. Disable `check_key`
    only for exports produced by a keyed table.
    """
    if check_key:
        key_counts = records.groupBy(KEY).count()
        if invalid_keys := key_counts.filter(
            col(KEY).isNull() | (col("count") > 1)
        ).take(_MAX_ERROR_EXAMPLES):
            examples = ", ".join(repr(row[KEY]) for row in invalid_keys)
            raise ValueError(
                f"Each record needs a task id of its own, unlike {examples}"
            )
    table.create()
    table.upsert(build_snapshot_writes(records), folded=True)


def upsert_requests(
    requests: DataFrame, table: KeyedTable, quarantine: Quarantine
) -> None:
    """Bulk upsert direct insert requests, quarantining any without a task id instead of failing."""
    table.create()
    table.upsert(
        folded_writes(build_request_writes(requests.filter(has_valid_key()))),
        folded=True,
    )
    quarantine.add(
        requests.filter(~has_valid_key()).withColumn("reason", lit("no_key"))
    )


def upsert_recovered(quarantine: Quarantine, table: KeyedTable) -> None:
    """Upsert records that were quarantined only for being array-wrapped or double-encoded.

    They keep their original message timestamps, so they never overwrite records sent later.
    """
    table.create()
    table.upsert(build_recovered_writes(quarantine.log.read()), folded=True)


def restore_as_of(topic: Topic, cutoff: datetime, table: KeyedTable) -> None:
    """Restore the messages sent before `cutoff` into a separate, empty `table`."""
    if cutoff.tzinfo is None:
        raise ValueError("The instant needs a time zone")
    table.create()
    if not table.read().isEmpty():
        raise ValueError(
            "Restore into an empty table; newer records would win over restored ones"
        )
    messages = topic.read().filter(col("msg_ts") < lit(cutoff))
    table.upsert(build_message_writes(get_latest_messages(messages)), folded=True)


def write_compacted_topic(topic: Topic, compacted_topic: FolderTopic) -> DataFrame:
    """Copy each task's latest accepted message unchanged. Ingesting the copy gives the same table.

    Returns the task id, position and `superseded` message count for each copied message.
    """
    with cached(get_latest_messages_with_counts(topic.read())) as latest_messages:
        compacted_topic.append(latest_messages)
        return checkpoint_dataframe(
            latest_messages.select(KEY, *POSITION, "superseded")
        )


def repair_from_releases(
    releases: DataFrame, ingestion: Ingestion, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """Reconcile the table with the latest releases and return each repaired task's `action`.

    Records that are 'added' or 'replaced' are published to the topic so that other consumers also
    receive them. Withdrawn tasks are 'removed' directly, as messages cannot express deletes.
    The repair is idempotent: a rerun or a restart after a crash applies only outstanding changes.
    """
    table = ingestion.table
    if not isinstance(table, ParquetKeyedTable):
        raise TypeError(
            "A repair needs a table in files, as the connector cannot remove rows"
        )
    table.create()
    repairs = checkpoint_dataframe(find_required_repairs(releases, table.read(), split))
    is_removal = col("action") == "removed"
    ingestion.topic.publish(repairs.filter(~is_removal))
    ingestion.run()
    table.remove(repairs.filter(is_removal))
    return repairs.select(KEY, "action")
