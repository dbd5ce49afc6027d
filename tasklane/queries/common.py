"""Setup helpers shared by multiple queries."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame

from tasklane.plans.maintenance import load_snapshot
from tasklane.session import get_shared_folder
from tasklane.sources.catalog import create_namespace, read_table, register_export
from tasklane.sources.exports import Exports
from tasklane.sources.files import Folder
from tasklane.sources.keyed_table import KeyedTable
from tasklane.sources.topics import Topic
from tasklane.streaming.ingest import Ingestion
from tasklane.workspace import Workspace


def build_ingestion(
    workspace: Workspace, topic: Topic, consumer: str = "ingest"
) -> Ingestion:
    """Build an ingestion job from `topic` into the workspace's keyed table and quarantine."""
    return Ingestion(
        topic,
        workspace.table(),
        workspace.rejected_messages(),
        workspace.checkpoint(consumer),
    )


def load_stored_tasks(exports: Exports, table: KeyedTable) -> None:
    """Load the exported keyed table into `table`. Its task ids do not need to be revalidated."""
    load_snapshot(exports.stored_tasks(), table, check_key=False)


def read_stored_table(exports: Exports) -> DataFrame:
    """Register the exported keyed table in place if needed, then read it from the catalog."""
    spark = exports.spark
    path = Folder(exports.spark, exports.path("stored_tasks")).absolute_path()
    namespace = f"export_{sha256(path.encode()).hexdigest()[:16]}"
    create_namespace(
        spark, namespace, f"{get_shared_folder(spark)}/tasklane-{namespace}"
    )
    register_export(spark, path, namespace=namespace)
    return read_table(spark, namespace=namespace)
