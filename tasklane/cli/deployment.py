"""Build the dataset, topic, table and model from a command's options."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tasklane.functions.json_text import ascii_json, compact_json
from tasklane.generation.completion import Model
from tasklane.generation.pretrained import load_pretrained_model
from tasklane.generation.settings import GenerationSettings
from tasklane.generation.weight_table import build_weight_table_model
from tasklane.reports.table import PREVIEW_ROWS
from tasklane.sources.cassandra import CassandraTable
from tasklane.sources.dataset_files import read_split
from tasklane.sources.kafka import KafkaTopic
from tasklane.sources.keyed_table import KeyedTable
from tasklane.sources.topics import Topic
from tasklane.streaming.ingest import Ingestion
from tasklane.workspace import Workspace


class Deployment:
    """Job resources, built lazily so a command only needs options for the resources it uses."""

    def __init__(self, spark: SparkSession, options: Namespace) -> None:
        self.spark = spark
        self._options = options

    @cached_property
    def workspace(self) -> Workspace:
        """The workspace for checkpoints, quarantine tables, and file-backed topics and tables."""
        return Workspace.at(self.spark, self._options.root, self._options.namespace)

    @cached_property
    def dataset(self) -> DataFrame:
        """JSON lines or columnar releases, read from a table or from downloaded files."""
        options = self._options
        if options.files:
            return read_split(
                self.spark, options.files, options.language, options.split
            )
        return self.read(options.lines or options.releases)

    @cached_property
    def topic(self) -> Topic:
        """The Kafka topic if configured, otherwise the workspace's file-backed topic."""
        options = self._options
        encoder = ascii_json if options.ascii_json else compact_json
        if options.kafka:
            kafka_options = dict(options.kafka_option)
            return KafkaTopic(
                self.spark, options.kafka, options.topic, encoder, kafka_options
            )
        return self.workspace.topic(options.topic, encoder)

    @cached_property
    def table(self) -> KeyedTable:
        """The Cassandra table if configured, otherwise the workspace's file-backed table."""
        options = self._options
        if options.cassandra:
            return CassandraTable(
                self.spark, options.table, options.namespace, options.replicas
            )
        return self.workspace.table(options.table)

    @cached_property
    def ingestion(self) -> Ingestion:
        """The stream from the topic to the table, with a checkpoint specific to that pair."""
        options, workspace = self._options, self.workspace
        consumer = f"ingest/{options.topic}/{options.namespace}.{options.table}"
        rejects = workspace.rejected_messages()
        checkpoint = workspace.checkpoint(consumer)
        return Ingestion(
            self.topic, self.table, rejects, checkpoint, options.keep_history
        )

    @cached_property
    def model(self) -> Model:
        """The weight-table model if configured, otherwise the pretrained model."""
        if self._options.weights:
            return build_weight_table_model(self.read(self._options.weights))
        return load_pretrained_model(
            self.spark, self._options.pretrained, self._options.batch_size
        )

    @cached_property
    def settings(self) -> GenerationSettings:
        """The model's generation settings."""
        field_names = [field.name for field in fields(GenerationSettings)]
        return GenerationSettings(
            **{name: getattr(self._options, name) for name in field_names}
        )

    def stream_folders(self, sink_name: str) -> tuple[str, str]:
        """Return the output and checkpoint paths for a stream that reads from the topic."""
        stream_name = f"{sink_name}/{self._options.topic}"
        return self.workspace.path(stream_name), self.workspace.checkpoint(stream_name)

    def read(self, path: str) -> DataFrame:
        """Read the Parquet table at `path`."""
        return self.spark.read.parquet(path)

    def deliver(self, df: DataFrame) -> None:
        """Write `df` as Parquet to `--output` if set, otherwise print its first rows."""
        if self._options.output:
            df.write.parquet(self._options.output)
        else:
            df.show(PREVIEW_ROWS)
