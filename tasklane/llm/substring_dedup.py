"""Substring deduplication: remove passages that occur more than once in the corpus.

A count-min sketch selects candidate duplicate windows, and only those are counted exactly. The
count is partially aggregated before the shuffle, and only the few false positives are joined back
to the documents. A very common passage therefore never concentrates in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count

from tasklane.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    distinct,
    flatten_list_array,
    counts_to_group_ids,
    ranges,
)
from tasklane.llm.count_min import find_candidate_repeats
from tasklane.llm.frames import select_texts_with_id, checkpoint_and_free_shuffles
from tasklane.llm.words import TokenizedTexts, rolling_hashes, iter_text_chunks

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<first_word: long, n_words: long>>, kept_text binary"
)


def remove_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. A window is
    `window_words` consecutive words of one text, identified by a 128-bit fingerprint. All
    occurrences are removed, including the first and any repeats within the same text. Duplicates
    are detected on the original input.

    For each row of `docs`, return `doc_id`, `n_words`, `n_removed`, the `removed` runs of words and
    `kept_text`, which omits those runs and their trailing whitespace but is otherwise unchanged.
    Null text has no words and stays null. Texts shorter than a window are unchanged, and long texts
    are not truncated. Duplicate rows count as repeats of each other. Rows with a null `doc_id` are
    dropped, and other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    texts_df = select_texts_with_id(docs)
    candidates_df = checkpoint_and_free_shuffles(
        find_candidate_repeats(texts_df, window_words)
    )
    # Both consumers of this join reuse the same exchange, so the texts are shuffled only once.
    with_candidates_df = texts_df.join(candidates_df.hint("merge"), "doc_id", "left")
    false_positives_df = (
        with_candidates_df.mapInArrow(
            partial(_fingerprint_windows, window_words),
            "high long, low long, doc_id long",
        )
        .groupBy("high", "low")
        .agg(count("*").alias("occurrences"), F.max("doc_id").alias("doc_id"))
        .filter(col("occurrences") == 1)
        .groupBy("doc_id")
        .agg(collect_list("low").alias("cleared"))
    )
    verified_df = with_candidates_df.join(
        false_positives_df.hint("merge"), "doc_id", "left"
    )
    deduplicated_df = verified_df.mapInArrow(
        partial(_remove_repeated_windows, window_words), _RESULT_SCHEMA
    )
    return deduplicated_df.withColumn("kept_text", col("kept_text").cast("string"))


def _get_candidate_starts(
    chunk: pa.RecordBatch, words: TokenizedTexts, window_words: int
) -> np.ndarray:
    """Return the start indices of candidate windows. Rows with the same id share positions."""
    positions, counts = flatten_list_array(chunk["positions"])
    row_ids = counts_to_group_ids(counts)
    in_bounds = positions + window_words <= words.counts[row_ids]
    return distinct((words.bounds[row_ids] + positions)[in_bounds])


def _fingerprint_windows(
    window_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(
        batch.filter(batch["positions"].is_valid()) for batch in batches
    ):
        words = TokenizedTexts.of(chunk["text"])
        starts = _get_candidate_starts(chunk, words, window_words)
        high, low = (
            rolling_hashes(words.hashes(seed), starts, window_words) for seed in (0, 1)
        )
        doc_ids = chunk["doc_id"].to_numpy()[words.text_numbers()[starts]]
        yield pa.record_batch(
            {"high": high.view(np.int64), "low": low.view(np.int64), "doc_id": doc_ids}
        )


def _remove_repeated_windows(
    window_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        starts = _get_candidate_starts(chunk, words, window_words)
        low = rolling_hashes(words.hashes(1), starts, window_words).view(np.int64)
        repeated_starts = starts[~np.isin(low, flatten_list_array(chunk["cleared"])[0])]
        row_ids, run_starts, run_ends = _merge_windows(
            words, repeated_starts, window_words
        )
        runs = pa.StructArray.from_arrays(
            [run_starts - words.bounds[row_ids], run_ends - run_starts],
            ["first_word", "n_words"],
        )
        kept_texts = _remove_runs(words, row_ids, run_starts, run_ends)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(
                    row_ids, run_ends - run_starts, len(chunk)
                ).astype(np.int64),
                "removed": to_list_array(
                    runs, np.bincount(row_ids, minlength=len(chunk))
                ),
                "kept_text": pc.if_else(chunk["text"].is_valid(), kept_texts, None),
            }
        )


def _merge_windows(
    words: TokenizedTexts, starts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent windows per text. Return each run's row, start and end."""
    row_ids = words.text_numbers()[starts]
    is_new_run = np.ones(len(starts), bool)
    is_new_run[1:] = (np.diff(starts) > width) | (np.diff(row_ids) > 0)
    return (
        row_ids[is_new_run],
        starts[is_new_run],
        starts[np.roll(is_new_run, -1)] + width,
    )


def _remove_runs(
    words: TokenizedTexts,
    row_ids: np.ndarray,
    run_starts: np.ndarray,
    run_ends: np.ndarray,
) -> pa.Array:
    text_ends = words.offsets[1:] - 1
    next_word_starts = np.append(words.starts, words.offsets[-1])[run_ends]
    removed_sizes = (
        np.minimum(next_word_starts, text_ends[row_ids]) - words.starts[run_starts]
    )
    keep_mask = np.ones(words.offsets[-1], bool)
    keep_mask[text_ends] = False
    keep_mask[ranges(words.starts[run_starts], removed_sizes)] = False
    sizes = (
        text_ends
        - words.offsets[:-1]
        - np.bincount(row_ids, removed_sizes, len(text_ends))
    )
    buffers = [
        counts_to_offsets(sizes).astype(np.int32),
        words.data[: len(keep_mask)][keep_mask],
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
    )
