"""Generate completions for prompts streamed from a topic, deduplicated by task and prompt."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tasklane.functions.records import text_digest
from tasklane.generation.completion import Model, complete_prompts
from tasklane.generation.settings import GREEDY_SETTINGS, GenerationSettings
from tasklane.operators.messages import get_accepted_messages
from tasklane.schema import KEY
from tasklane.sources.parquet_log import ParquetLog
from tasklane.sources.topics import Topic
from tasklane.streaming.runner import batch_key, start_stream, stream_id

_SCHEMA = (
    "task_id string, prompt_digest binary, prompt string, seq int, generated_text string, "
    "stream_id string"
)
_DEDUP_KEYS = [KEY, "prompt_digest"]


class CompletionTable:
    """A table of completions for a topic's prompts, written by one stream at a time.

    The streaming state tracks the task id and digest of every processed prompt, so the cost of a
    batch does not grow with the number of earlier batches. Batches are also anti-joined against
    rows written under other checkpoints, so losing a checkpoint does not create duplicates.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = ParquetLog(spark, path, StructType.fromDDL(_SCHEMA))

    def start(
        self,
        topic: Topic,
        model: Model,
        checkpoint: str,
        settings: GenerationSettings = GREEDY_SETTINGS,
        continuous: bool = False,
    ) -> StreamingQuery:
        """Start completing prompts from accepted messages, skipping those already in the table."""

        def complete_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = lit(stream_id(batch_df))
            other_streams_df = self._log.read().filter(col("stream_id") != query_id)
            new_prompts = batch_df.join(other_streams_df, _DEDUP_KEYS, "left_anti")
            completions = complete_prompts(new_prompts, model, settings).withColumn(
                "stream_id", query_id
            )
            self._log.append(completions, once_per=batch_key(batch_df, batch_id))
            self._log.tidy(lambda df: df.hint("rebalance"))

        prompts = get_accepted_messages(topic.stream(), [KEY, "prompt"]).select(
            KEY, "prompt"
        )
        writer = _deduplicate_prompts(prompts).writeStream.foreachBatch(complete_batch)
        return start_stream(writer, checkpoint, continuous)

    def read(self) -> DataFrame:
        """Return `task_id`, `prompt`, `seq` and `generated_text` for all completions so far."""
        return self._log.read().drop("prompt_digest", "stream_id")


def _deduplicate_prompts(prompts: DataFrame) -> DataFrame:
    """Deduplicate a stream by task id and prompt.

    Spark deduplicates streams only after the shuffle, where a hot key would skew one partition.
    To limit skew, each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    locally_deduped_df = prompts.mapInArrow(deduplicate_batches, prompts.schema)
    hashed_df = locally_deduped_df.withColumn(
        "prompt_digest", text_digest(col("prompt"))
    )
    return hashed_df.dropDuplicates(_DEDUP_KEYS)
