"""Batch inference over the keyed table."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from tasklane.generation.completion import Model, complete_prompts, format_result_line
from tasklane.generation.responses import get_pending_tasks
from tasklane.generation.settings import SAMPLING_SETTINGS, GenerationSettings
from tasklane.reports.table import first_records
from tasklane.schema import KEY
from tasklane.session import checkpoint_dataframe
from tasklane.sources.exports import RESPONSE_SCHEMA
from tasklane.sources.parquet_log import ParquetLog
from tasklane.workspace import Workspace

BATCH_PROMPTS_PER_CORE = 100_000
_LOG_SCHEMA = StructType([*RESPONSE_SCHEMA, StructField("reason", StringType())])


def print_first_completion(
    tasks: DataFrame, model: Model, settings: GenerationSettings = SAMPLING_SETTINGS
) -> DataFrame:
    """Run inference on the first task that has a prompt and print the result, as a smoke test.

    Returns `task_id`, `prompt` and the printed `result`, or no rows if no task has a prompt.
    """
    first_task = first_records(
        tasks.select(KEY, "prompt").filter(col("prompt").isNotNull()), 1
    )
    completions = complete_prompts(first_task, model, settings, partitions=1)
    results = checkpoint_dataframe(
        completions.select(KEY, "prompt", format_result_line())
    )
    for row in results.take(settings.num_return_sequences):
        print(row.result)
    return results


class ResponseLog:
    """A log of model responses stored at `path`, combined with read-only `prior_responses`."""

    def __init__(
        self, spark: SparkSession, path: str, prior_responses: DataFrame | None = None
    ) -> None:
        self._log = ParquetLog(spark, path, _LOG_SCHEMA)
        self._earlier = prior_responses

    def read(self) -> DataFrame:
        """Return all prior and newly logged responses."""
        logged = self._log.read().select(*RESPONSE_SCHEMA.names)
        return logged if self._earlier is None else self._earlier.unionByName(logged)

    def complete_pending(
        self,
        tasks: DataFrame,
        model: Model,
        settings: GenerationSettings = SAMPLING_SETTINGS,
        part_size: int | None = None,
    ) -> DataFrame:
        """Run inference on pending tasks only and log one response per task.

        Each response contains the number of sequences specified in `settings`. All pending tasks
        are processed in batches of about `part_size`, which are logged sequentially, so a failed
        run loses only the batch in progress.

        Returns the new responses, each with the `reason` its task was pending.
        """
        if part_size is None:
            part_size = (
                tasks.sparkSession.sparkContext.defaultParallelism
                * BATCH_PROMPTS_PER_CORE
            )
        if part_size < 1:
            raise ValueError(f"part_size must be positive, not {part_size}")
        responses = self.read()
        next_response_id = responses.agg(
            coalesce(F.max("response_id") + 1, lit(0))
        ).scalar()
        response_id = next_response_id + monotonically_increasing_id()
        pending = get_pending_tasks(tasks, responses).withColumn(
            "response_id", response_id
        )
        segments = [
            self._log.append(_to_responses(complete_prompts(batch, model, settings)))
            for batch in _split_into_batches(checkpoint_dataframe(pending), part_size)
        ]
        return self._log.read(segments)


def _split_into_batches(pending: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Hash-partition pending tasks into batches of about `batch_size` rows.

    Multiple batches are staged as partitioned Parquet so that each scans only its own rows.
    """
    spark = pending.sparkSession
    num_batches = math.ceil(pending.count() / batch_size)
    batched = pending.withColumn("part", pmod(xxhash64(KEY), num_batches))
    if num_batches > 1:
        staging_path = Workspace.fresh(spark).path("pending")
        batched.hint("rebalance", "part").write.partitionBy("part").parquet(
            staging_path
        )
        batched = spark.read.schema(batched.schema).parquet(staging_path)
    return (batched.filter(col("part") == batch_id) for batch_id in range(num_batches))


def _to_responses(completions: DataFrame) -> DataFrame:
    output = struct("seq", struct("generated_text").alias("output"))
    return completions.groupBy("response_id", KEY, "prompt", "reason").agg(
        sort_array(collect_list(output))["output"].alias("outputs"),
        current_timestamp().alias("responded_at"),
        lit(None).cast("string").alias("error_text"),
    )
