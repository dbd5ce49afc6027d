"""Run a user-supplied model over a DataFrame of prompts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    xxhash64,
)

from tasklane.generation.settings import SAMPLING_SETTINGS, GenerationSettings
from tasklane.schema import KEY

RESULT_PREFIX = "Result: "


class Continuation(NamedTuple):
    """The text appended to a prompt and the stop reason: 'end', 'length' or 'no_candidates'."""

    appended: str
    prompt_tokens: int
    new_tokens: int
    stop_reason: str


CONTINUATION_SCHEMA = (
    "appended string, prompt_tokens int, new_tokens int, stop_reason string"
)


class TextModel(Protocol):
    """A model that has been loaded into a Python worker."""

    def generate(
        self, prompts: Sequence[str], seeds: np.ndarray, settings: GenerationSettings
    ) -> Sequence[Continuation]:
        """Generate one continuation per prompt. Randomness should depend only on its 64-bit seed."""


class Model(Protocol):
    """The DataFrame-level model interface used by Spark jobs."""

    def continue_prompts(
        self, requests: DataFrame, settings: GenerationSettings
    ) -> DataFrame:
        """Add the columns of `Continuation` to rows that have a `prompt` and a `seed`."""


class WorkerModel:
    """A `Model` that each Python worker loads once via `load` and runs on batches of prompts."""

    def __init__(self, spark: SparkSession, load: Callable[[], TextModel]) -> None:
        # A worker caches its copy of a broadcast across tasks and frees it once they no longer
        # use it. Storing the loaded model there gives it the same lifetime.
        self._worker_state = spark.sparkContext.broadcast(
            {"load": cloudpickle.dumps(load)}
        )

    def continue_prompts(
        self, requests: DataFrame, settings: GenerationSettings
    ) -> DataFrame:
        """See `Model.continue_prompts`. Only prompts and seeds are passed to Python."""
        worker_state = self._worker_state

        @arrow_udf(CONTINUATION_SCHEMA)
        def generate(prompts: pa.Array, seeds: pa.Array) -> pa.Array:
            state = worker_state.value
            if "model" not in state:
                state["model"] = cloudpickle.loads(state["load"])()
            results = state["model"].generate(
                prompts.to_pylist(), seeds.to_numpy(), settings
            )
            field_types = (pa.string(), pa.int32(), pa.int32(), pa.string())
            return pa.array(
                results, pa.struct(zip(Continuation._fields, field_types, strict=True))
            )

        result_df = requests.withColumn(
            "_result", generate(make_valid_utf8("prompt"), "seed")
        )
        return result_df.select(*requests.columns, "_result.*")


def complete_prompts(
    tasks: DataFrame,
    model: Model,
    settings: GenerationSettings = SAMPLING_SETTINGS,
    partitions: int | None = None,
) -> DataFrame:
    """Generate `settings.num_return_sequences` completions for every non-null `prompt`.

    Adds a zero-based `seq`, `prompt_tokens`, `new_tokens`, `stop_reason` and `generated_text`
    (the original prompt plus its continuation). Each task and sequence gets its own seed.

    Generation is far more expensive than reading, so the sequences are first repartitioned evenly
    into `partitions`, by default the session's shuffle partition count but at least one per core.
    """
    sequence_ids = sequence(lit(0), lit(settings.num_return_sequences - 1))
    requests = (
        tasks.filter(col("prompt").isNotNull())
        .withColumn("seq", explode(sequence_ids))
        .withColumn("seed", xxhash64(lit(settings.seed), KEY, "seq"))
        .repartition(
            partitions or _default_partitions(tasks.sparkSession), "seed", "prompt"
        )
    )
    completions = model.continue_prompts(requests, settings)
    return completions.withColumn("generated_text", concat("prompt", "appended")).drop(
        "seed", "appended"
    )


def format_result_line(generated_text: Column | str = "generated_text") -> Column:
    """Format generated text for printing, or return null if it is null."""
    return concat(lit(RESULT_PREFIX), generated_text).alias("result")


def _default_partitions(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
