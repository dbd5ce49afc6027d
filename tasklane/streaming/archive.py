"""Archive the raw stream as JSON files and recover records from the archive alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tasklane.operators.messages import get_accepted_messages, message_text
from tasklane.schema import RECORD_FIELDS
from tasklane.sources.topics import Topic
from tasklane.streaming.runner import start_stream


def start_archive(
    topic: Topic,
    path: str,
    checkpoint: str,
    continuous: bool = False,
    compression: str = "none",
) -> StreamingQuery:
    """Start a stream that appends one `{"value": text}` line per message under `path`.

    The output and checkpoint directories are created if missing. Spark's file sink logs the files
    of each committed batch, so output is exactly-once across restarts.
    `compression` is a Spark JSON writer codec, such as 'gzip', and can change between runs.
    """
    values_df = topic.stream().select(message_text().alias("value"))
    writer = values_df.writeStream.outputMode("append").format("json")
    writer = writer.options(path=path, ignoreNullFields=False, compression=compression)
    return start_stream(writer, checkpoint, continuous)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived values from committed batches, one row per line."""
    return spark.read.schema("value string").json(path)


def archived_versions(archive_df: DataFrame) -> DataFrame:
    """Return each distinct archived record, with its occurrence count in `copies`.

    Daily republishing makes most lines exact duplicates, so lines are grouped before parsing.
    """
    line_counts = archive_df.groupBy(col("value").alias("msg_value")).count()
    return (
        get_accepted_messages(line_counts)
        .groupBy(*RECORD_FIELDS)
        .agg(F.sum("count").alias("copies"))
    )
