"""Spark connector packages for external systems, and a check that they are on the classpath."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


class MissingConnectorError(RuntimeError):
    """Raised when the session was started without a required connector package."""


@dataclass(frozen=True)
class Connector:
    """A connector's Maven coordinates (with an optional `{spark}` placeholder) and entry class."""

    package: str
    entry_class: str

    def require(self, spark: SparkSession) -> None:
        """Fail fast, before any job runs, if the connector is not on the classpath."""
        if not spark._jvm.org.apache.spark.util.Utils.classIsLoadable(self.entry_class):
            package = self.package.format(spark=spark.version)
            raise MissingConnectorError(
                f"The session lacks {package}; add it with --packages or spark.jars.packages"
            )


KAFKA = Connector(
    "org.apache.spark:spark-sql-kafka-0-10_2.13:{spark}",
    "org.apache.spark.sql.kafka010.KafkaSourceProvider",
)
CASSANDRA = Connector(
    "com.datastax.spark:spark-cassandra-connector_2.13",
    "com.datastax.spark.connector.datasource.CassandraCatalog",
)
