"""Add write versions to records from each source so that the keyed table can order them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, struct, unix_micros, when

from tasklane.operators.latest import get_latest_per_key
from tasklane.operators.messages import get_accepted_messages, recover_wrapped_records
from tasklane.schema import (
    KEY,
    MESSAGE_ORDER,
    RECORD_FIELDS,
    TOMBSTONE,
    WRITE_VERSION_COLUMNS,
    WRITE_VERSION_SCHEMA,
)


def build_message_writes(messages: DataFrame, is_parsed: bool = False) -> DataFrame:
    """Build a write for each accepted message, versioned by timestamp, topic, partition and offset.

    Set `is_parsed` only if `parse_messages` has already added all record fields.
    """
    accepted = get_accepted_messages(messages, is_parsed=is_parsed)
    return _with_write_version(accepted, *map(col, MESSAGE_ORDER))


def build_recovered_writes(messages: DataFrame) -> DataFrame:
    """Build a write for each task's latest wrapped record, versioned by its source message.

    Within an array, the task's last element takes precedence.
    """
    latest_records = get_latest_per_key(
        recover_wrapped_records(messages), [KEY], [*MESSAGE_ORDER, "element_no"]
    )
    return _with_write_version(latest_records, *map(col, MESSAGE_ORDER))


def build_request_writes(requests: DataFrame) -> DataFrame:
    """Build a write for each direct insert, versioned by request time and request id."""
    return _with_write_version(
        requests, col("requested_at"), lit("insert"), lit(0), col("request_id")
    )


def build_snapshot_writes(records: DataFrame) -> DataFrame:
    """Build a write for each row of an exported table.

    The write time is null, so these supersede only earlier snapshots, never messages or inserts.
    """
    loaded_at = unix_micros(current_timestamp())
    return _with_write_version(records, lit(None), lit("snapshot"), loaded_at, lit(0))


def build_tombstone_writes(tasks: DataFrame) -> DataFrame:
    """Build a tombstone for each task, versioned by the current timestamp.

    Tombstones survive compaction, so they still supersede older writes that arrive late.
    """
    tombstones = tasks.withColumns(
        {name: lit(None).cast("string") for name in RECORD_FIELDS[1:]}
    )
    return _with_write_version(
        tombstones, current_timestamp(), lit(TOMBSTONE), lit(0), lit(0)
    )


def distinct_writes(writes: DataFrame) -> DataFrame:
    """Deduplicate writes by key and write version."""
    return writes.dropDuplicates([KEY, *WRITE_VERSION_COLUMNS])


def folded_writes(writes: DataFrame, before: datetime | None = None) -> DataFrame:
    """Compact each task's writes older than `before` to the latest one and deduplicate the rest.

    Without a cutoff, one write per task remains. Each task's latest write is always retained.
    """
    if before is None:
        return get_latest_per_key(writes, [KEY], WRITE_VERSION_COLUMNS)
    recent_version = when(
        col("written_at") >= lit(before), struct(*WRITE_VERSION_COLUMNS)
    )
    return get_latest_per_key(writes, [KEY, recent_version], WRITE_VERSION_COLUMNS)


def _with_write_version(records: DataFrame, *version_values: Column) -> DataFrame:
    version_columns = [
        value.cast(field.dataType).alias(field.name)
        for field, value in zip(WRITE_VERSION_SCHEMA, version_values, strict=True)
    ]
    return records.select(*RECORD_FIELDS, *version_columns)
