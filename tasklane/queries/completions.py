"""Prompt completion queries. `model` defaults to a model built from the exported weights table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tasklane.generation import responses, sampling
from tasklane.generation.completion import Model, complete_prompts, format_result_line
from tasklane.generation.settings import (
    GREEDY_SETTINGS,
    SAMPLING_SETTINGS,
    GenerationSettings,
)
from tasklane.generation.weight_table import build_weight_table_model
from tasklane.plans.inference import ResponseLog, print_first_completion
from tasklane.plans.runs import run_release_pipeline
from tasklane.queries.common import build_ingestion
from tasklane.queries.tables import read_prompts
from tasklane.reports.table import token_budgets
from tasklane.schema import DEFAULT_LANGUAGE, KEY
from tasklane.sources.exports import Exports
from tasklane.streaming.completions import CompletionTable
from tasklane.streaming.runner import await_termination
from tasklane.workspace import Workspace


def complete_first_prompt(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Complete the keyed table's first prompt, print the result and return it."""
    prompts = read_prompts(spark, data_dir)
    return print_first_completion(
        prompts, model or _load_exported_model(spark, data_dir)
    )


def complete_all_prompts(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    settings: GenerationSettings = SAMPLING_SETTINGS,
) -> DataFrame:
    """Sample completions for every stored prompt, with prompt and generated token counts."""
    model = model or _load_exported_model(spark, data_dir)
    completions = complete_prompts(read_prompts(spark, data_dir), model, settings)
    return completions.select(
        KEY, "seq", "prompt_tokens", "new_tokens", "generated_text"
    )


def complete_greedy(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Complete every stored prompt with greedy decoding, so results are comparable across runs."""
    model = model or _load_exported_model(spark, data_dir)
    completions = complete_prompts(
        read_prompts(spark, data_dir), model, GREEDY_SETTINGS
    )
    return completions.select(KEY, "generated_text", "new_tokens", "stop_reason")


def complete_many_sequences(
    spark: SparkSession, data_dir: str, model: Model | None = None, sequences: int = 3
) -> DataFrame:
    """Sample several independent completions per stored prompt and format them for printing."""
    model = model or _load_exported_model(spark, data_dir)
    settings = GenerationSettings(num_return_sequences=sequences)
    completions = complete_prompts(read_prompts(spark, data_dir), model, settings)
    return completions.select(KEY, "seq", format_result_line())


def complete_pending_prompts(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Resume inference: complete only the prompts that are new, have changed or have failed."""
    previous_responses = Exports(spark, data_dir).responses()
    response_log = ResponseLog(
        spark, Workspace.fresh(spark).path("responses"), previous_responses
    )
    model = model or _load_exported_model(spark, data_dir)
    new_responses = response_log.complete_pending(read_prompts(spark, data_dir), model)
    return new_responses.select(KEY, "reason", inline("outputs"))


def stream_complete_prompts(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Complete the topic's prompts as they arrive, deduplicated by task and prompt."""
    workspace = Workspace.fresh(spark)
    completions = CompletionTable(spark, workspace.path("completions"))
    model = model or _load_exported_model(spark, data_dir)
    topic = Exports(spark, data_dir).topic()
    await_termination(completions.start(topic, model, workspace.checkpoint("complete")))
    return completions.read().drop("seq")


def dataset_to_completions(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Run the end-to-end pipeline: publish a release, ingest it and complete its prompts."""
    workspace = Workspace.fresh(spark)
    ingestion = build_ingestion(workspace, workspace.topic())
    model = model or _load_exported_model(spark, data_dir)
    releases = Exports(spark, data_dir).releases()
    return run_release_pipeline(releases, ingestion, model, language).drop("seq")


def prompt_token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored prompt's remaining token budget under the length limit."""
    return token_budgets(Exports(spark, data_dir).stored_tasks())


def filter_candidates(
    spark: SparkSession, data_dir: str, settings: GenerationSettings = SAMPLING_SETTINGS
) -> DataFrame:
    """Return the logged candidate tokens that pass top-k/top-p filtering, with probabilities."""
    candidates = sampling.filter_top_k_top_p(
        Exports(spark, data_dir).token_scores(), settings
    )
    return candidates.select("step_id", "token_id", "rank_no", "probability")


def sample_next_token(
    spark: SparkSession, data_dir: str, settings: GenerationSettings = SAMPLING_SETTINGS
) -> DataFrame:
    """Reproducibly sample one token for each logged decoding step."""
    return sampling.sample_tokens(Exports(spark, data_dir).token_scores(), settings)


def format_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the model's logged responses as one printable line per sequence."""
    return responses.format_result_lines(Exports(spark, data_dir).responses())


def match_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each task's canonical solution matches, buggy solution matches and blank responses."""
    exports = Exports(spark, data_dir)
    return responses.count_solution_matches(exports.stored_tasks(), exports.responses())


def _load_exported_model(spark: SparkSession, data_dir: str) -> Model:
    return build_weight_table_model(Exports(spark, data_dir).weights())
