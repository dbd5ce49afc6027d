"""Cassandra-backed keyed table. Requires the Spark Cassandra connector."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, unix_micros

from tasklane.operators.writes import folded_writes
from tasklane.schema import (
    DEFAULT_NAMESPACE,
    DEFAULT_TABLE,
    KEY,
    RECORD_FIELDS,
    RECORD_SCHEMA,
)
from tasklane.sources.catalog import quote_identifier
from tasklane.sources.connectors import CASSANDRA

CATALOG = "cassandra"
_WRITE_TIME = "write_time"


def catalog_settings(host: str) -> dict[str, str]:
    """Return the session settings that register a Cassandra cluster as a Spark catalog."""
    return {
        f"spark.sql.catalog.{CATALOG}": CASSANDRA.entry_class,
        f"spark.sql.catalog.{CATALOG}.spark.cassandra.connection.host": host,
    }


@dataclass(frozen=True)
class CassandraTable:
    """A `KeyedTable` in the Cassandra cluster configured by `catalog_settings`.

    The write time is used as the cell timestamp, so late-arriving writes cannot overwrite newer
    data. Separate upserts with the same timestamp are merged by Cassandra's own tie-breaking rule.
    """

    spark: SparkSession
    name: str = DEFAULT_TABLE
    namespace: str = DEFAULT_NAMESPACE
    replication_factor: int = 1

    def __post_init__(self) -> None:
        CASSANDRA.require(self.spark)

    def create(self) -> None:
        """See `KeyedTable.create`."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(CATALOG, self.namespace)} "
            "WITH DBPROPERTIES "
            f"(class = 'SimpleStrategy', replication_factor = '{self.replication_factor:d}')"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({RECORD_SCHEMA.toDDL()}) "
            f"USING cassandra PARTITIONED BY ({KEY})"
        )

    def upsert(
        self, writes: DataFrame, once_per: str | None = None, folded: bool = False
    ) -> None:
        """See `KeyedTable.upsert`. A retried upsert rewrites the same cells."""
        get_latest_timestamped_records(writes, folded).writeTo(self._table).option(
            "writetime", _WRITE_TIME
        ).append()

    def read(self) -> DataFrame:
        """See `KeyedTable.read`."""
        return self.spark.table(self._table).select(*RECORD_FIELDS)

    def tidy(self) -> None:
        """See `KeyedTable.tidy`. This is a no-op because Cassandra compacts automatically."""

    @property
    def _table(self) -> str:
        return quote_identifier(CATALOG, self.namespace, self.name)


def get_latest_timestamped_records(
    writes: DataFrame, folded: bool = False
) -> DataFrame:
    """Return the latest record per task with its cell timestamp in microseconds (0 if null)."""
    write_time = coalesce(unix_micros("written_at"), lit(0))
    latest_writes = writes if folded else folded_writes(writes)
    return latest_writes.select(*RECORD_FIELDS, write_time.alias(_WRITE_TIME))
