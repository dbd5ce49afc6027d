"""Word-level and document-level language identification, including for code-switched text.

A conditional random field (CRF) scores each word by its affixes, byte n-grams and lexicon entry,
and learns transition scores for switching language. Corpora are labelled per document rather than
per word, so the CRF is trained on runs of words spliced together from different documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    col,
    count,
    greatest,
    length,
    lit,
    pmod,
    regexp_instr,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from tasklane.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    assign_buckets,
    ranges,
    mix64,
    is_run_start,
)
from tasklane.llm.crf import LinearChainCRF, Features, forward_backward
from tasklane.llm.frames import is_bottom_k_candidate, checkpoint_and_free_shuffles
from tasklane.llm.lexicon import Lexicon, tokenize_letters
from tasklane.llm.words import TokenizedTexts, map_texts
from tasklane.operators.joins import lookup_join

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
_AFFIX_BYTES, _GRAM_BYTES = (1, 2, 3, 4), (2, 3)
_N_FEATURES = 2**17
_MEAN_RUN_WORDS = 16
_RESULT_TYPE = (
    "struct<lang: string, score: double, "
    "spans: array<struct<start: long, end: long, lang: string>>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A CRF language identifier, taking about 0.5 MB per language. `languages` may be empty."""

    languages: tuple[str, ...] = ()
    lexicon: Lexicon | None = None
    chain: LinearChainCRF | None = None

    def identify(self, text: Column) -> Column:
        """Return a struct of the text's overall `lang`, its `score` and per-language `spans`.

        `lang` is the language with the highest expected fraction of words, with ties broken
        alphabetically, and `score` is that fraction. Spans are end-exclusive code point offsets.
        Null texts and texts with no letters get `und`, a score of 0 and no spans, as does every
        text if the model is untrained.
        """
        unknown = struct(lit(UNDETERMINED), lit(0.0), array()).cast(_RESULT_TYPE)
        if not self.languages:
            return unknown
        prediction = map_texts(self._label, _RESULT_TYPE, text)
        return when(text.rlike(_LETTER_PATTERN), prediction).otherwise(unknown)

    def _label(self, texts: pa.Array) -> pa.Array:
        words = tokenize_letters(texts)
        features, word_indices = _extract_features(words, self.lexicon)
        emissions = self.chain.emissions(features)[word_indices]
        marginals, _ = forward_backward(emissions, self.chain.transitions, words.counts)
        text_indices = words.text_numbers()
        expected_counts = np.column_stack(
            [np.bincount(text_indices, probs, len(texts)) for probs in marginals.T]
        )
        scores = (expected_counts / np.maximum(words.counts, 1)[:, None]).round(9)
        languages = pa.array(self.languages, pa.string())
        spans = _labels_to_spans(words, marginals.argmax(axis=1), languages)
        return pa.StructArray.from_arrays(
            [languages.take(scores.argmax(axis=1)), scores.max(axis=1), spans],
            ["lang", "score", "spans"],
        )


def fit_language_model(
    docs: DataFrame,
    max_texts: int = 400,
    excerpt_chars: int = 1500,
    max_words: int = 2**18,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns of `docs`. Other columns are ignored.

    The lexicon is built from the full texts, including duplicates, and holds up to `max_words` of
    the most frequent words. The CRF is fitted on a sample collected to the driver: up to
    `max_texts` distinct texts per language, each reduced to an excerpt of `excerpt_chars`
    characters. Both the texts and the excerpt offsets are chosen by hash. Rows with a null `lang`
    or no letters are skipped. Raises `ValueError` for more than `MAX_LANGUAGES` languages, since
    the model has to fit in each worker's memory.
    """
    training_docs = docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    hashed_docs = training_docs.select("lang", "text", xxhash64("text").alias("draw"))
    lang_counts = checkpoint_and_free_shuffles(
        hashed_docs.groupBy("lang").agg(
            count("*").alias("n_rows"), approx_count_distinct("draw").alias("n_texts")
        )
    )
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"One model cannot learn more than {MAX_LANGUAGES} languages")
    rows_per_lang = dict(sorted(lang_counts.select("lang", "n_rows").collect()))
    if not rows_per_lang:
        return LanguageModel()
    label = (array_position(lit(list(rows_per_lang)), col("lang")) - 1).alias("label")
    lexicon = Lexicon.learn(
        training_docs.select(label, "text"), list(rows_per_lang.values()), max_words
    )
    sample = _sample_per_language(
        hashed_docs, lang_counts, max_texts, excerpt_chars
    ).select(label, "draw", "excerpt")
    return LanguageModel(
        tuple(rows_per_lang),
        lexicon,
        _fit_crf(sample.toArrow(), lexicon, len(rows_per_lang)),
    )


def _fit_crf(sample: pa.Table, lexicon: Lexicon, n_labels: int) -> LinearChainCRF:
    sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    words = tokenize_letters(sample["excerpt"].combine_chunks())
    features, word_indices = _extract_features(words, lexicon)
    permutation = _shuffle_word_runs(words)
    labels = sample["label"].to_numpy()[words.text_numbers()[permutation]]
    return LinearChainCRF.fit(
        features, word_indices[permutation], labels, (n_labels, _N_FEATURES)
    )


def _extract_features(
    words: TokenizedTexts, lexicon: Lexicon
) -> tuple[Features, np.ndarray]:
    """Return the hashed features of the distinct words and each token's index into them."""
    hashes, first_indices, word_indices = np.unique(
        words.hashes(), return_index=True, return_inverse=True
    )
    starts = words.starts[first_indices]
    ends = words.ends[first_indices]
    ones = np.ones(len(hashes), np.int64)
    feature_groups = [(lexicon.look_up(hashes), ones)]
    for size in _AFFIX_BYTES:
        affix_lengths = np.minimum(ends - starts, size)
        feature_groups += [
            (words.read(offsets, affix_lengths), ones)
            for offsets in (starts, ends - affix_lengths)
        ]
    for size in _GRAM_BYTES:
        counts = np.maximum(ends - starts - size + 1, 0)
        feature_groups.append((words.read(ranges(starts, counts), size), counts))
    bounds = counts_to_offsets(sum(counts for _, counts in feature_groups))
    feature_indices = np.empty(bounds[-1], np.int64)
    write_offsets = bounds[:-1].copy()
    for group_id, (values, counts) in enumerate(feature_groups):
        feature_hashes = mix64(values + (group_id << 56))
        feature_indices[ranges(write_offsets, counts)] = assign_buckets(
            feature_hashes, _N_FEATURES
        )
        write_offsets += counts
    return Features(feature_indices, bounds), word_indices


def _sample_per_language(
    hashed_docs: DataFrame, lang_counts: DataFrame, max_texts: int, excerpt_chars: int
) -> DataFrame:
    """Sample each language's lowest-hash texts, filtering out most others before the shuffle."""
    first_letter = regexp_instr("text", lit(_LETTER_PATTERN))
    start = pmod("draw", greatest(length("text") - excerpt_chars + 1, lit(1))) + 1
    sampled_excerpt, fallback_excerpt = (
        substring("text", pos, excerpt_chars) for pos in (start, first_letter)
    )
    excerpt = when(sampled_excerpt.rlike(_LETTER_PATTERN), sampled_excerpt).otherwise(
        fallback_excerpt
    )
    return (
        lookup_join(hashed_docs, lang_counts, ["lang"])
        .filter(is_bottom_k_candidate(col("draw"), max_texts, col("n_texts")))
        .select("lang", "draw", excerpt.alias("excerpt"))
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= max_texts)
    )


def _shuffle_word_runs(words: TokenizedTexts) -> np.ndarray:
    """Split each text into short runs of words and return a permutation that shuffles the runs."""
    rng = np.random.default_rng(0)
    text_indices = words.text_numbers()
    run_starts = np.flatnonzero(
        is_run_start(text_indices)
        | (rng.random(len(text_indices)) < 1 / _MEAN_RUN_WORDS)
    )
    order = rng.permutation(len(run_starts))
    return ranges(
        run_starts[order], np.diff(run_starts, append=len(text_indices))[order]
    )


def _labels_to_spans(
    words: TokenizedTexts, labels: np.ndarray, languages: pa.Array
) -> pa.Array:
    """Merge consecutive words with the same label into a list of spans for each text."""
    text_indices = words.text_numbers()
    is_span_start = is_run_start(text_indices) | is_run_start(labels)
    continuation_offsets = np.flatnonzero(words.data >> 6 == 2)
    text_starts, starts, ends = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            words.offsets[text_indices[is_span_start]],
            words.starts[is_span_start],
            words.ends[np.roll(is_span_start, -1)],
        )
    )
    spans = pa.StructArray.from_arrays(
        [
            starts - text_starts,
            ends - text_starts,
            languages.take(labels[is_span_start]),
        ],
        ["start", "end", "lang"],
    )
    return to_list_array(
        spans, np.bincount(text_indices[is_span_start], minlength=len(words.counts))
    )
