"""Register and look up tables by namespace and name in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasklane.schema import DEFAULT_NAMESPACE, DEFAULT_TABLE, RECORD_SCHEMA
from tasklane.sources.files import Folder


def quote_identifier(*parts: str) -> str:
    """Build a qualified SQL identifier, escaping and backtick-quoting each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {quote_literal(location)}"
    )


def register_export(
    spark: SparkSession,
    path: str,
    table: str = DEFAULT_TABLE,
    namespace: str = DEFAULT_NAMESPACE,
) -> None:
    """Register a Parquet export of a keyed table as an external table, without copying data.

    If the table already exists, it keeps its location and its file listing is refreshed.
    """
    # The catalog resolves relative paths under the namespace and reads a missing path as empty.
    export_dir = Folder(spark, path)
    if not export_dir.exists():
        raise FileNotFoundError(f"There is no export at {export_dir.absolute_path()}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(namespace, table)} ({RECORD_SCHEMA.toDDL()}) "
        f"USING parquet LOCATION {quote_literal(export_dir.absolute_path())}"
    )
    spark.catalog.refreshTable(quote_identifier(namespace, table))


def read_table(
    spark: SparkSession, table: str = DEFAULT_TABLE, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Read a keyed table. Raises `AnalysisException` immediately if it does not exist."""
    return spark.table(quote_identifier(namespace, table))
