"""Format pairs of chosen and rejected conversations for preference training, in Spark SQL only.

The longest common prefix of turns becomes the prompt and is rendered once. The remaining turns on
each side form its completion, with a loss mask marking the spans the model is trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_size,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

SIDES = ("chosen", "rejected")
_LAST_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: opening, role, separator, text, closing. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render the turns as a single string."""
        texts = transform(
            turns, lambda turn: concat(self._header(turn), self._body(turn))
        )
        return array_join(texts, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as code point spans in the output of `render`.

        Each span covers the text and closing delimiter of a turn whose role is in `trained_roles`.
        """

        def make_state(length: Column, spans: Column) -> Column:
            return struct(length.alias("length"), spans.alias("spans"))

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._header(turn))
            end = start + F.length(self._body(turn))
            span = struct(start.alias("start"), end.alias("end"))
            updated_spans = array_append(acc["spans"], span)
            is_trained = turn["role"].isin(*self.trained_roles)
            return make_state(
                end, when(is_trained, updated_spans).otherwise(acc["spans"])
            )

        empty_spans = array().cast("array<struct<start: int, end: int>>")
        return aggregate(turns, make_state(lit(0), empty_spans), add_turn)["spans"]

    def has_markup(self, turn: Column) -> Column:
        """Check whether a turn's text contains the template's opening or closing delimiter."""
        tokens = [
            token.strip() for token in (self.opening, self.closing) if token.strip()
        ]
        return exists(
            lit(tokens).cast("array<string>"), lambda token: turn.text.contains(token)
        )

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.separator))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.closing))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Apply `format_paired_turns` to separate chosen and rejected tables with no `side` column."""
    chosen_turns, rejected_turns = (
        turns.select("conv_id", lit(side).alias("side"), "turn", "role", "text")
        for side, turns in zip(SIDES, (chosen, rejected))
    )
    return format_paired_turns(
        chosen_turns.union(rejected_turns), template, turns_per_part
    )


def format_paired_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Pair conversations by `conv_id`, and split each pair after its longest common turn prefix.

    The input has one row per turn per side: `conv_id`, `side` (`chosen` or `rejected`), `turn`,
    `role` and `text`. Turns match if their number, role and text are equal. The result has
    `conv_id`, `part`, `n_prompt_turns`, `prompt`, `chosen`, `chosen_mask`, `rejected`,
    `rejected_mask`, and `has_markup`, which flags texts containing the template's delimiters.
    Co-located sides are paired before the shuffle, so shuffle compression removes the cost of the
    duplicate prompt.

    Turn numbers in [0, `turns_per_part`) form part 0, which is usually the only part. Longer
    conversations are split across rows, so none has to fit in a single task. The full prompt and
    completions are then the concatenation of the parts, and mask offsets are relative to each part.

    Rows are deduplicated. Turns with the same number are ordered by role and text, and turns with
    a null number sort last in part 0. A null role defaults to the template's `missing_role`, and a
    null text to an empty string. Identical conversations and missing sides have empty completions.
    Rows with a null `conv_id` or an unknown `side` are dropped, and other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs at least one turn")
    contents = _render_turns(turns, template)
    turn_number = zeroifnull(nullif(col("content.turn"), lit(_LAST_TURN)))
    part = call_function("div", turn_number, lit(turns_per_part))
    parts = contents.groupBy("conv_id", part.alias("part")).agg(
        *(
            sort_array(collect_set(when(col("side") == side, col("content")))).alias(
                side
            )
            for side in SIDES
        )
    )
    joined = parts.join(
        _get_parts_after_divergence(parts).hint("merge"), ["conv_id", "part"], "left"
    )
    prefix_length = when(col("fork").isNull(), _common_prefix_length()).otherwise(0)
    completion_cols = []
    for side in SIDES:
        completion_turns = F.slice(side, col("n_prompt_turns") + 1, array_size(side))
        completion_cols.append(template.render(completion_turns).alias(side))
        completion_cols.append(template.mask(completion_turns).alias(f"{side}_mask"))
    return joined.withColumn("n_prompt_turns", prefix_length).select(
        "conv_id",
        "part",
        "n_prompt_turns",
        template.render(F.slice("chosen", 1, col("n_prompt_turns"))).alias("prompt"),
        *completion_cols,
        exists(concat(*SIDES), template.has_markup).alias("has_markup"),
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    content = struct(
        coalesce(col("turn").cast("long"), lit(_LAST_TURN)).alias("turn"),
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    valid_turns = turns.filter(col("conv_id").isNotNull() & col("side").isin(*SIDES))
    return valid_turns.select("conv_id", "side", content.alias("content"))


def _common_prefix_length() -> Column:
    matches = zip_with(*SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected))
    return (array_position(array_append(matches, False), False) - 1).cast("int")


def _get_parts_after_divergence(parts: DataFrame) -> DataFrame:
    """Return the parts after `fork`, the first part where the chosen and rejected sides differ."""
    differing_part = when(col("chosen") != col("rejected"), col("part"))
    flags = parts.select("conv_id", "part", differing_part.alias("differing"))
    first_diff = F.min("differing").over(Window.partitionBy("conv_id").orderBy("part"))
    return flags.select("conv_id", "part", first_diff.alias("fork")).filter(
        col("part") > col("fork")
    )
