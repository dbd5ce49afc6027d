"""Decode with a weight table too large for a single worker, using one join per generated token."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    desc,
    get,
    lit,
    nullif,
    posexplode,
    reverse,
    row_number,
    sort_array,
    struct,
    when,
)

from tasklane.functions.records import text_digest
from tasklane.functions.tokens import token_count, tokenize
from tasklane.generation.completion import Continuation
from tasklane.generation.decoding import sample_ranks, uniform_draws
from tasklane.generation.settings import GenerationSettings
from tasklane.operators.joins import salted_join
from tasklane.session import checkpoint_dataframe

END_TOKEN = "</s>"

# Keep this small: the weights are replicated once per salt. AQE splits skewed partitions further.
_NUM_SALTS = 4


@dataclass(frozen=True)
class DistributedWeightModel:
    """A `Model` with distributed weights. Each iteration adds a token to every active sequence.

    It sums weights in the same order and uses the same sampling functions as the in-memory model,
    so both generate identical output.
    """

    weights: DataFrame

    def continue_prompts(
        self, requests: DataFrame, settings: GenerationSettings
    ) -> DataFrame:
        """See `Model.continue_prompts`. Runs eagerly and checkpoints after every token."""
        context_size = self.weights.agg(F.max("distance")).first()[0] or 0
        sequence_id = text_digest(concat_ws(":", "seed", "prompt"))
        requests = checkpoint_dataframe(requests.withColumn("step_id", sequence_id))
        prompt_tokens = token_count(col("prompt"))
        sequences = requests.select(
            "step_id",
            "seed",
            F.slice(reverse(tokenize(col("prompt"))), 1, context_size).alias("context"),
            lit("").alias("appended"),
            prompt_tokens.alias("prompt_tokens"),
            lit(0).alias("new_tokens"),
            when(prompt_tokens >= settings.max_length, "length").alias("stop_reason"),
        ).distinct()

        finished = sequences.filter(_has_stopped())
        for _ in range(settings.max_length):
            active = sequences.filter(~_has_stopped())
            if active.isEmpty():
                break
            sequences = checkpoint_dataframe(
                self._add_token(active, settings, context_size)
            )
            finished = finished.unionByName(sequences.filter(_has_stopped()))
        results = finished.select("step_id", *Continuation._fields)
        return requests.join(results, "step_id").drop("step_id")

    def _add_token(
        self, sequences: DataFrame, settings: GenerationSettings, context_size: int
    ) -> DataFrame:
        contexts = sequences.select(
            "step_id", posexplode("context").alias("place", "context_token")
        ).withColumn("distance", col("place") + 1)
        weights_by_distance = sort_array(collect_list(struct("distance", "weight")))[
            "weight"
        ]
        scores = (
            salted_join(
                contexts, self.weights, ["context_token", "distance"], salts=_NUM_SALTS
            )
            .groupBy("step_id", col("next_token").alias("token_id"))
            .agg(
                aggregate(weights_by_distance, lit(0.0), lambda acc, x: acc + x).alias(
                    "logit"
                )
            )
        )
        token = col("token_id")
        output_token = nullif(token, lit(END_TOKEN))
        new_tokens = col("new_tokens") + output_token.isNotNull().cast("int")
        stop_reason = (
            when(token.isNull(), "no_candidates")
            .when(token == END_TOKEN, "end")
            .when(col("prompt_tokens") + new_tokens >= settings.max_length, "length")
        )
        return _with_sampled_token(sequences, scores, settings).select(
            "step_id",
            "seed",
            F.slice(array_prepend("context", token), 1, context_size).alias("context"),
            concat_ws(" ", "appended", output_token).alias("appended"),
            "prompt_tokens",
            new_tokens.alias("new_tokens"),
            stop_reason.alias("stop_reason"),
        )


def _with_sampled_token(
    sequences: DataFrame, scores: DataFrame, settings: GenerationSettings
) -> DataFrame:
    """Add a `token_id` sampled from each sequence's top-k candidates, or null if it has none."""

    @arrow_udf("long")
    def sample_rank_udf(
        logits: pa.Array, seeds: pa.Array, positions: pa.Array
    ) -> pa.Array:
        counts = logits.value_lengths().fill_null(0).to_numpy()
        padded = np.full((len(counts), counts.max(initial=1)), -np.inf)
        padded[np.arange(padded.shape[1]) < counts[:, None]] = (
            logits.flatten().to_numpy()
        )
        draws = uniform_draws(seeds.to_numpy(), positions.to_numpy())
        return pa.array(sample_ranks(padded, draws, settings))

    rank_window = Window.partitionBy("step_id").orderBy(desc("logit"), "token_id")
    top_k = (
        scores.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= settings.candidates)
        .groupBy("step_id")
        .agg(
            sort_array(collect_list(struct("rank_no", "token_id", "logit"))).alias(
                "best"
            )
        )
    )
    rank = sample_rank_udf(
        "best.logit", "seed", col("prompt_tokens") + col("new_tokens")
    )
    return sequences.join(top_k, "step_id", "left").withColumn(
        "token_id", get("best.token_id", rank)
    )


def _has_stopped() -> Column:
    return col("stop_reason").isNotNull()
