"""The interface for tables keyed by task ID, and a Parquet-backed implementation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from hashlib import sha256
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tasklane.operators.writes import (
    distinct_writes,
    folded_writes,
    build_tombstone_writes,
)
from tasklane.schema import (
    DEFAULT_NAMESPACE,
    DEFAULT_TABLE,
    KEY,
    RECORD_FIELDS,
    TOMBSTONE,
    WRITE_VERSION_COLUMNS,
    WRITE_SCHEMA,
)
from tasklane.sources.catalog import (
    create_namespace,
    quote_identifier,
    quote_literal,
    read_table,
)
from tasklane.sources.parquet_log import SEGMENT, ParquetLog

_KEY_PROPERTY = "primary_key"
_LOG_PROPERTY = "log_id"
# Name suffix for segments that contain at most one write per task.
_DEDUPLICATED_SUFFIX = "-folded"


class KeyedTable(Protocol):
    """A table with one record per task ID.

    The write with the highest version replaces the entire record, including with nulls.
    """

    def create(self) -> None:
        """Create the namespace and table if they do not exist. Existing data is preserved."""

    def upsert(
        self, writes: DataFrame, once_per: str | None = None, folded: bool = False
    ) -> None:
        """Upsert rows of `WRITE_SCHEMA`. The operation is idempotent and order-independent.

        `once_per` is an idempotency key: the upsert may be skipped if one with that key completed.
        Set `folded` only if `writes` is already deduplicated by task ID, which can avoid a shuffle.
        """

    def read(self) -> DataFrame:
        """Return the current records. Raises if the table does not exist."""

    def tidy(self) -> None:
        """Run table maintenance to keep reads fast, without changing records or dropping writes."""


class ParquetKeyedTable:
    """A merge-on-read `KeyedTable` backed by an append-only log of writes.

    Upsert cost depends on the batch size, not the table size. A read requires one shuffle, or none
    if the log is a single deduplicated segment, as it is after compaction. The log is stored under
    `warehouse`, and the records are exposed to SQL through the catalog view `namespace.name`.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        name: str = DEFAULT_TABLE,
        namespace: str = DEFAULT_NAMESPACE,
    ) -> None:
        self.spark = spark
        self.name = name
        self.namespace = namespace
        self.log = ParquetLog(spark, f"{warehouse}/{namespace}/{name}", WRITE_SCHEMA)
        self._view = quote_identifier(namespace, name)
        self._log_table = quote_identifier(namespace, f"{name}_writes")
        # Hash the path, because the catalog would redact it if it contained a word like "token".
        self._log_id = sha256(self.log.path.encode()).hexdigest()

    def create(self) -> None:
        """See `KeyedTable.create`. Also registers segments from earlier sessions in the catalog."""
        create_namespace(self.spark, self.namespace, self.log.path.rpartition("/")[0])
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self._log_table} ({WRITE_SCHEMA.toDDL()}, {SEGMENT} STRING)
            USING parquet PARTITIONED BY ({SEGMENT}) LOCATION {quote_literal(self.log.path)}
            """)
        version_order = ", ".join(f"{name} DESC" for name in WRITE_VERSION_COLUMNS)
        self.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self._view}
            TBLPROPERTIES ('{_KEY_PROPERTY}' = '{KEY}', '{_LOG_PROPERTY}' = '{self._log_id}') AS
            SELECT {", ".join(RECORD_FIELDS)}
            FROM (
                SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY {version_order}) AS recency
                FROM {self._log_table}
            )
            WHERE recency = 1 AND source <> {quote_literal(TOMBSTONE)}
            """)
        if self._property(_LOG_PROPERTY) != self._log_id:
            raise ValueError(
                f"{self._view} is not kept in {self.log.path}; use another namespace"
            )
        self._sync_catalog()

    def upsert(
        self, writes: DataFrame, once_per: str | None = None, folded: bool = False
    ) -> None:
        """See `KeyedTable.upsert`. The writes become visible to readers atomically."""
        self._attach(
            [self.log.append(writes, once_per, _DEDUPLICATED_SUFFIX if folded else "")]
        )

    def remove(self, tasks: DataFrame) -> None:
        """Soft-delete the given task IDs with tombstones. A newer write restores the task."""
        self.upsert(build_tombstone_writes(tasks))

    def read(self) -> DataFrame:
        """See `KeyedTable.read`. Reads the files directly, so no persistent metastore is needed."""
        if not self.log.segments().live:
            return read_table(self.spark, self.name, self.namespace)
        return self.read_stamped().select(*RECORD_FIELDS)

    def read_stamped(self) -> DataFrame:
        """Return the current records with their write version columns."""
        segments = self.log.segments().live
        writes = self.log.read(segments)
        is_deduplicated = len(segments) == 1 and segments[0].endswith(
            _DEDUPLICATED_SUFFIX
        )
        return (writes if is_deduplicated else folded_writes(writes)).filter(
            col("source") != TOMBSTONE
        )

    def read_history(self) -> DataFrame:
        """Return all writes retained in the log, with redeliveries deduplicated."""
        return distinct_writes(self.log.read())

    def tidy(self) -> None:
        """See `KeyedTable.tidy`. Merges files from small upserts once several have accumulated."""
        if self.log.tidy(distinct_writes):
            self._sync_catalog()

    def compact(self, before: datetime | None = None) -> None:
        """Compact writes older than `before` (default: all writes) to the latest one per task.

        Compaction does not change the records that readers see, and concurrent writes are allowed.
        If the job fails midway, the existing log remains active.
        """
        self.log.rewrite(
            partial(folded_writes, before=before),
            _DEDUPLICATED_SUFFIX if before is None else "",
        )
        self._sync_catalog()

    def describe(self) -> DataFrame:
        """Return one row of metadata per column of the catalog view, with the table's row count."""
        df = read_table(self.spark, self.name, self.namespace)
        primary_key = self._property(_KEY_PROPERTY)
        columns = [
            struct(
                lit(position).alias("column_no"),
                lit(name).alias("column_name"),
                lit(data_type).alias("data_type"),
                lit(name == primary_key).alias("is_key"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        row_count = df.agg(count("*").alias("table_rows"))
        return row_count.select(inline(array(*columns)), "table_rows")

    def _property(self, name: str) -> str:
        return (
            self.spark.sql(f"SHOW TBLPROPERTIES {self._view} ('{name}')").first().value
        )

    def _sync_catalog(self) -> None:
        # List partitions first, so a segment registered by a concurrent writer is not dropped.
        partitions = self.spark.sql(f"SHOW PARTITIONS {self._log_table}").collect()
        registered_segments = {row.partition.partition("=")[2] for row in partitions}
        live_segments = set(self.log.segments().live)
        self._attach(sorted(live_segments - registered_segments))
        if stale_segments := registered_segments - live_segments:
            specs = ", ".join(map(_partition_spec, stale_segments))
            self.spark.sql(f"ALTER TABLE {self._log_table} DROP IF EXISTS {specs}")

    def _attach(self, segments: Sequence[str]) -> None:
        if segments:
            specs = " ".join(map(_partition_spec, segments))
            self.spark.sql(f"ALTER TABLE {self._log_table} ADD IF NOT EXISTS {specs}")


def _partition_spec(segment: str) -> str:
    return f"PARTITION ({SEGMENT} = {quote_literal(segment)})"
