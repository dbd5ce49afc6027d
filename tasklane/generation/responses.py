"""Query the model response log. Rows with the same `response_id` are duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count_if,
    length,
    lit,
    nullif,
    posexplode,
    substr,
    when,
)

from tasklane.functions.records import text_digest
from tasklane.functions.tokens import remove_whitespace
from tasklane.generation.completion import format_result_line
from tasklane.schema import KEY

_MATCH_CATEGORIES = ("canonical", "buggy", "blank", "unmatched")


def format_result_lines(responses: DataFrame) -> DataFrame:
    """Return one printable `result` per generated sequence, with a zero-based `seq` index."""
    return (
        responses.select("response_id", KEY, "outputs")
        .dropDuplicates(["response_id"])
        .select(
            "response_id",
            KEY,
            posexplode("outputs.generated_text").alias("seq", "text"),
        )
        .select("response_id", "seq", KEY, format_result_line("text"))
    )


def get_pending_tasks(tasks: DataFrame, responses: DataFrame) -> DataFrame:
    """Return `task_id`, `prompt` and `reason` for tasks whose current prompt has no completion.

    The reason is 'new' if the task was never submitted, 'failed' if this prompt was submitted but
    returned no text, and 'changed' if only other prompts were submitted.
    """
    prompt_digest = text_digest(col("prompt"))
    has_text = array_size(array_compact("outputs.generated_text")) > 0
    answer_counts = responses.groupBy(KEY, prompt_digest.alias("prompt_digest")).agg(
        count_if(has_text).alias("answers")
    )
    call_counts = responses.groupBy(KEY).agg(F.count("*").alias("calls"))
    reason = (
        when(col("calls").isNull(), "new")
        .when(col("answers").isNull(), "changed")
        .when(col("answers") == 0, "failed")
    )
    return (
        tasks.filter(col("prompt").isNotNull())
        .select(KEY, "prompt", prompt_digest.alias("prompt_digest"))
        .join(answer_counts, [KEY, "prompt_digest"], "left")
        .filter(coalesce("answers", lit(0)) == 0)
        .join(call_counts, KEY, "left")
        .select(KEY, "prompt", reason.alias("reason"))
    )


def count_solution_matches(tasks: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the canonical, buggy, blank and unmatched completions for each task.

    A completion is the generated text with any echoed prompt removed. Whitespace is ignored.
    Completions are pre-aggregated by digest before the join with the solutions, and the digest is
    part of the join key, so a task with many responses does not cause partition skew.
    """
    text, prompt = col("text"), col("prompt")
    after_prompt = substr(text, length(prompt) + 1)
    completion = when(text.startswith(prompt), after_prompt).otherwise(text)
    completion_counts = (
        responses.select("*", posexplode("outputs.generated_text").alias("seq", "text"))
        .filter(text.isNotNull())
        .select("response_id", "seq", KEY, _code_digest(completion).alias("digest"))
        .distinct()
        .groupBy(KEY, "digest")
        .count()
    )
    solutions = (
        tasks.select(
            KEY,
            _code_digest(col("canonical_solution")).alias("canonical"),
            _code_digest(col("buggy_solution")).alias("buggy"),
        )
        .withColumn("buggy", nullif("buggy", "canonical"))
        .unpivot(KEY, ["canonical", "buggy"], "solution", "digest")
    )
    is_blank = col("digest") == _code_digest(lit(""))
    category = when(is_blank, "blank").otherwise(coalesce("solution", lit("unmatched")))

    def sum_or_zero(count: Column) -> Column:
        return coalesce(F.sum(count), lit(0))

    return (
        completion_counts.join(solutions, [KEY, "digest"], "full")
        .groupBy(KEY)
        .agg(
            F.count("solution").alias("solutions"),
            sum_or_zero(col("count")).alias("completions"),
            *[
                sum_or_zero(when(category == name, col("count"))).alias(name)
                for name in _MATCH_CATEGORIES
            ],
        )
        .filter(col("solutions") > 0)
        .drop("solutions")
    )


def _code_digest(code: Column) -> Column:
    return text_digest(remove_whitespace(code))
