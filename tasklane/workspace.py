"""Storage layout for a deployment's topics, tables, quarantines and checkpoints."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tasklane.functions.json_text import compact_json
from tasklane.schema import DEFAULT_NAMESPACE, DEFAULT_TABLE, DEFAULT_TOPIC
from tasklane.session import get_shared_folder
from tasklane.sources.exports import OFFSET_RANGE_SCHEMA
from tasklane.sources.files import Folder
from tasklane.sources.keyed_table import ParquetKeyedTable
from tasklane.sources.parquet_log import ParquetLog
from tasklane.sources.quarantine import Quarantine
from tasklane.sources.topics import Encoder, FolderTopic


@dataclass(frozen=True)
class Workspace:
    """A root directory accessible to all executors, paired with a catalog namespace."""

    spark: SparkSession
    root: str
    namespace: str = DEFAULT_NAMESPACE

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
    ) -> Workspace:
        """Return the workspace at `root`. The path is made absolute, as the catalog stores it."""
        return cls(spark, Folder(spark, root).absolute_path(), namespace)

    @classmethod
    def fresh(cls, spark: SparkSession, namespace: str | None = None) -> Workspace:
        """Return a new, empty workspace in the cluster's shared directory.

        Uses `namespace` if it does not exist in the catalog yet. Otherwise the run id is appended
        to avoid touching other runs' tables, especially production tables.
        """
        run_id = uuid.uuid4().hex[:12]
        if namespace is None or spark.catalog.databaseExists(namespace):
            namespace = f"{namespace or DEFAULT_NAMESPACE}_{run_id}"
        return cls.at(spark, f"{get_shared_folder(spark)}/tasklane-{run_id}", namespace)

    def path(self, name: str) -> str:
        """Return the directory for the named output."""
        return f"{self.root}/{name}"

    def checkpoint(self, consumer: str) -> str:
        """Return a consumer's checkpoint directory. Streams must not share a checkpoint."""
        return self.path(f"checkpoints/{consumer}")

    def topic(
        self, name: str = DEFAULT_TOPIC, encode: Encoder = compact_json
    ) -> FolderTopic:
        """Return the named topic in this workspace."""
        return FolderTopic(self.spark, self.path(f"topics/{name}"), name, encode)

    def table(self, name: str = DEFAULT_TABLE) -> ParquetKeyedTable:
        """Return the named keyed table in this workspace. The table may not exist yet."""
        return ParquetKeyedTable(self.spark, self.path("tables"), name, self.namespace)

    def offset_ranges(self) -> ParquetLog:
        """Return the log of offset ranges committed by resumed consumers."""
        return ParquetLog(self.spark, self.path("offset_ranges"), OFFSET_RANGE_SCHEMA)

    def rejected_messages(self) -> Quarantine:
        """Return the quarantine for messages rejected during ingestion."""
        return Quarantine.of_messages(self.spark, self.path("quarantine/messages"))

    def rejected_lines(self) -> Quarantine:
        """Return the quarantine for dataset lines rejected during publishing or loading."""
        return Quarantine.of_lines(self.spark, self.path("quarantine/lines"))

    def rejected_requests(self) -> Quarantine:
        """Return the quarantine for direct inserts rejected during a bulk upsert."""
        return Quarantine.of_requests(self.spark, self.path("quarantine/requests"))
