"""Quarantine tables that store rejected rows with their original content and rejection reason."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tasklane.schema import MESSAGE_SCHEMA, POSITION
from tasklane.sources.exports import LINE_SCHEMA, REQUEST_SCHEMA
from tasklane.sources.parquet_log import ParquetLog


@dataclass(frozen=True)
class Quarantine:
    """A log of rejected rows, deduplicated on the `identity` columns."""

    log: ParquetLog
    identity: Sequence[str]

    @classmethod
    def of_messages(cls, spark: SparkSession, path: str) -> Quarantine:
        """Return a quarantine for messages that cannot be written to the keyed table."""
        return cls(
            ParquetLog(spark, path, _with_string_fields(MESSAGE_SCHEMA, "reason")),
            POSITION,
        )

    @classmethod
    def of_lines(cls, spark: SparkSession, path: str) -> Quarantine:
        """Return a quarantine for invalid dataset lines. Later datasets may reuse line ids."""
        schema = _with_string_fields(LINE_SCHEMA, "reason", "missing", "file_path")
        return cls(ParquetLog(spark, path, schema), [*LINE_SCHEMA.names, "file_path"])

    @classmethod
    def of_requests(cls, spark: SparkSession, path: str) -> Quarantine:
        """Return a quarantine for direct inserts that cannot be written to the keyed table."""
        return cls(
            ParquetLog(spark, path, _with_string_fields(REQUEST_SCHEMA, "reason")),
            ["request_id"],
        )

    def add(self, rejected_df: DataFrame, once_per: str | None = None) -> None:
        """Append rejected rows to the quarantine. See `ParquetLog.append` for `once_per`."""
        # The deduplication shuffle also merges each task's few rejects, avoiding many small files.
        self.log.append(self._once_each(rejected_df), once_per)
        self.log.tidy(self._once_each)

    def has_added(self, once_per: str) -> bool:
        """Return whether a write with this idempotency key has been committed."""
        return self.log.completed_segment(once_per) is not None

    def read(self) -> DataFrame:
        """Return the rejected rows with redeliveries deduplicated."""
        return self._once_each(self.log.read())

    def _once_each(self, rejected_df: DataFrame) -> DataFrame:
        return rejected_df.dropDuplicates(list(self.identity))


def _with_string_fields(schema: StructType, *names: str) -> StructType:
    return StructType([*schema, *[StructField(name, StringType()) for name in names]])
