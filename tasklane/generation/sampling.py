"""Temperature, top-k and top-p sampling over a DataFrame of next-token scores.

Scores have the columns `step_id`, `token_id` and `logit`, and are unique by step and token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    lit,
    max_by,
    min_by,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tasklane.generation.settings import SAMPLING_SETTINGS, GenerationSettings

_FRACTION_BITS = 53


def filter_top_k_top_p(
    scores: DataFrame, settings: GenerationSettings = SAMPLING_SETTINGS
) -> DataFrame:
    """Return the candidates eligible for sampling, with a one-based `rank_no` and `probability`.

    Null, NaN and infinite logits are treated as masked. Ties are broken by lowest `token_id`. The
    top-k limit is applied before the only shuffle, so steps with many tokens do not cause skew.
    """
    step_window = Window.partitionBy("step_id")
    rank_window = step_window.orderBy(desc("logit"), "token_id")
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    # Subtract the step's max logit so the exponentials cannot overflow or all underflow to zero.
    weight = exp(
        (col("logit") - F.max("logit").over(step_window)) / settings.temperature
    )
    preceding_mass = F.sum("_weight").over(preceding_window) / F.sum("_weight").over(
        step_window
    )
    return (
        scores.filter(F.abs("logit") < float("inf"))
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= settings.candidates)
        .withColumn("_weight", weight)
        .withColumn("_mass_before", coalesce(preceding_mass, lit(0.0)))
        .filter(col("_mass_before") < settings.top_p)
        .withColumn("probability", col("_weight") / F.sum("_weight").over(step_window))
        .drop("_weight", "_mass_before")
    )


def sample_tokens(
    scores: DataFrame,
    settings: GenerationSettings = SAMPLING_SETTINGS,
    sample_index: int = 0,
) -> DataFrame:
    """Sample one `token_id` per step, along with `best_token_id` and the candidate count `kept`.

    The random value is a hash of the seed, the step and `sample_index`, so it is deterministic
    regardless of row order, partitioning or task retries.
    """
    rank_window = Window.partitionBy("step_id").orderBy("rank_no")
    preceding_mass = F.sum("probability").over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_reached = coalesce(preceding_mass, lit(0.0)) <= _uniform(
        settings.seed, sample_index
    )
    return (
        filter_top_k_top_p(scores, settings)
        .withColumn("reached_rank", when(is_reached, col("rank_no")))
        .groupBy("step_id")
        .agg(
            F.max("rank_no").alias("kept"),
            min_by("token_id", "rank_no").alias("best_token_id"),
            max_by("token_id", "reached_rank").alias("token_id"),
        )
    )


def _uniform(seed: int, sample_index: int) -> Column:
    bits = xxhash64(lit(seed), lit(sample_index), "step_id")
    return shiftrightunsigned(bits, 64 - _FRACTION_BITS) / float(2**_FRACTION_BITS)
