"""Mix sources to target weights and interleave them evenly, using only built-in Spark functions.

Each source's documents are reshuffled for every epoch, concatenated and split into fixed-size
blocks. Slot n of the schedule maps to the point n times the golden ratio, modulo one, and is
assigned to the source whose cumulative weight interval contains that point. A source's k-th slot
holds its k-th block. The golden-ratio sequence has low discrepancy, so every contiguous range of
slots approximates the target mix, not just the full schedule.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from tasklane.functions.tokens import token_count
from tasklane.llm.frames import hash_slice, checkpoint_and_free_shuffles, with_offsets
from tasklane.operators.joins import lookup_join, range_join

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a training mix. Sizes are in words.

    `documents` has each input row's `doc_id`, `text_hash`, `source` and `size`, and its source's
    `source_size` and `target`. `pieces` defines the training order: each row places `n_words` words
    of a document, starting at `first_word`, at `block_offset` in the block scheduled for `slot`.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with the number of words `taken` from each, including repeats."""
        words_taken = self.pieces.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
        joined = self.documents.join(words_taken.hint("merge"), "row_id", "left")
        return joined.fillna({"taken": 0}).drop("row_id", "source_no")


def cyclic_weights(weights: Sequence[float]) -> Callable[[Column], Column]:
    """Return a function that cycles `weights` over the sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        index = (
            row_number().over(_all_sources_window().orderBy(source.asc_nulls_last()))
            - 1
        )
        return get(lit([float(weight) for weight in weights]), index % len(weights))

    return get_weight


def plan_mix(
    docs: DataFrame,
    weight_fn: Callable[[Column], Column],
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate `budget` times the corpus word count across sources, weighted by `weight_fn`.

    Each target is capped at `max_epochs` times the source size, and the excess is redistributed to
    the other sources by weight. A source contributes exactly its rounded target, so its last block
    may be partial. Sources with a null or non-positive weight contribute nothing. The mix is
    deterministic for a given seed.

    Words are delimited by ASCII whitespace. Null and empty texts have size 0, and a long text spans
    multiple blocks. A null source is treated as a regular source. Duplicate rows and rows with a
    null id count as separate documents. Other columns are ignored.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "The budget cannot be negative, and epochs and blocks must be positive"
        )
    doc_sizes = checkpoint_and_free_shuffles(
        docs.select(
            monotonically_increasing_id().alias("row_id"),
            "doc_id",
            xxhash64("text").alias("text_hash"),
            # Wrap the source in a struct to make the join key null-safe.
            struct("source").alias("origin"),
            coalesce(token_count(col("text")), lit(0)).cast("long").alias("size"),
        )
    )
    sources = checkpoint_and_free_shuffles(
        _with_slots(
            _with_targets(doc_sizes, weight_fn, budget, max_epochs), block_words
        )
    )
    stats = sources.agg(F.sum("n_slots"), F.max("n_docs")).first()
    n_slots, max_source_docs = (value or 0 for value in stats)
    targets = sources.select("origin", "source_no", "source_size", "target")
    documents = (
        lookup_join(doc_sizes, targets, ["origin"])
        .select("*", "origin.source")
        .drop("origin")
    )
    blocks = _split_into_blocks(documents, max_source_docs, block_words, seed)
    pieces = blocks.join(
        _build_schedule(sources, n_slots).hint("merge"), ["source_no", "block"]
    )
    return MixPlan(documents, pieces.drop("source_no", "block"))


def mix_documents(
    docs: DataFrame,
    weight_fn: Callable[[Column], Column],
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as `plan_mix` samples its text.

    Texts are never truncated: one that crosses its source's target is included if at least half of
    it fits. Texts without words are never sampled, and duplicate rows are sampled equally often.
    """
    usage = (
        plan_mix(docs, weight_fn, budget, max_epochs, seed=seed)
        .usage()
        .filter(col("size") > 0)
    )
    repeat_counts = usage.groupBy(
        struct("doc_id", "source", "text_hash").alias("identity")
    ).agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times"))
    join_key = struct("doc_id", "source", xxhash64("text").alias("text_hash"))
    keyed_docs = docs.select(join_key.alias("identity"), struct("*").alias("row"))
    joined = keyed_docs.join(repeat_counts.hint("merge"), "identity")
    return joined.select(inline(array_repeat("row", col("times"))))


def _all_sources_window() -> WindowSpec:
    """Return a single-partition window, which is safe with only one row per source."""
    return Window.partitionBy(lit(0))


def _with_targets(
    doc_sizes: DataFrame,
    weight_fn: Callable[[Column], Column],
    budget: float,
    max_epochs: int,
) -> DataFrame:
    """Return one row per source with its `target` word count, computed by water-filling.

    Sources reach their caps in order of cap-to-weight ratio. Treating any prefix of that order as
    capped gives a candidate level (words per unit weight) for the rest; the true level is the max.
    """
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    weight = col("weight")
    cap = col("cap")
    window = _all_sources_window()
    with_caps = sources.withColumn(
        "weight", greatest(weight_fn(col("origin.source")), lit(0.0))
    )
    with_caps = with_caps.withColumn(
        "cap", (weight > 0).cast("long") * max_epochs * col("source_size")
    )
    cap_window = window.orderBy(try_divide(cap, weight), "origin")
    preceding_caps = F.sum(cap).over(cap_window) - cap
    remaining_weight = (
        F.sum(weight).over(window) - F.sum(weight).over(cap_window) + weight
    )
    word_budget = budget * F.sum("source_size").over(window)
    with_levels = with_caps.withColumn(
        "level", try_divide(word_budget - preceding_caps, remaining_weight)
    )
    return with_levels.withColumn(
        "target", least(cap, weight * F.max("level").over(window))
    )


def _quota() -> Column:
    return F.round("target").cast("long")


def _with_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Number the sources and assign each a contiguous range of points, one per block."""
    window = _all_sources_window().orderBy("origin")
    n_slots = ceil(_quota() / block_words)
    return sources.withColumns(
        {
            "source_no": row_number().over(window),
            "n_slots": n_slots,
            "first_point": F.sum(n_slots).over(window) - n_slots,
        }
    )


def _golden_stride(n_slots: int) -> int:
    """Return the coprime stride nearest `n_slots` / golden ratio, so each point is visited once."""
    nearest = round(n_slots * _INVERSE_GOLDEN_RATIO)
    candidates = (nearest + sign * distance for distance in count() for sign in (1, -1))
    return next(stride for stride in candidates if math.gcd(stride, n_slots) == 1)


def _build_schedule(sources: DataFrame, n_slots: int) -> DataFrame:
    """Map each `slot` to a `source_no` and a `block`, its rank among that source's slots."""
    point = col("id").cast("decimal(19, 0)") * _golden_stride(n_slots) % max(n_slots, 1)
    points = sources.sparkSession.range(n_slots).select(
        col("id").alias("slot"), point.cast("long").alias("point")
    )
    assigned_slots = range_join(
        points,
        sources.select("source_no", "first_point", "n_slots"),
        on=[],
        point=col("point"),
        between=(col("first_point"), col("first_point") + col("n_slots") - 1),
        bin_bits=4,
        distinct_points=True,
    ).select("source_no", "slot")
    slot_bucket = shiftright("slot", (n_slots.bit_length() + 1) // 2)
    return with_offsets(
        assigned_slots, "block", lit(1), ["source_no"], ["slot"], slot_bucket
    )


def _split_into_blocks(
    documents: DataFrame, max_source_docs: int, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source once per epoch needed to meet its quota, then split it into blocks."""
    n_epochs = ceil(try_divide(_quota(), col("source_size")))
    doc_epochs = (
        documents.filter((col("size") > 0) & (_quota() > 0))
        .withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
        .withColumn("draw", xxhash64("doc_id", "text_hash", "epoch", lit(seed)))
    )
    shuffled = with_offsets(
        doc_epochs,
        "offset",
        col("size"),
        keys=["source_no", "epoch"],
        order=["draw", "doc_id", "row_id"],
        slice_of_order=hash_slice(col("draw"), max_source_docs),
    )
    start = col("epoch") * col("source_size") + col("offset")
    end = least(start + col("size"), _quota())
    spanned_blocks = sequence(
        floor(start / block_words), floor((end - 1) / block_words)
    )
    block_start = col("block") * block_words
    piece_start = greatest(start, block_start)
    return (
        shuffled.filter(start < end)
        .withColumn("block", explode(spanned_blocks))
        .select(
            *("source_no", "block", "source", "row_id", "doc_id", "epoch"),
            (piece_start - block_start).alias("block_offset"),
            (piece_start - start).alias("first_word"),
            (least(end, block_start + block_words) - piece_start).alias("n_words"),
        )
    )
