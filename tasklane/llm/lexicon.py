"""Build a lexicon that maps each frequent word in a corpus to its dominant language."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, lit, log2, max_by, struct

from tasklane.llm.arrays import distinct
from tasklane.llm.frames import checkpoint_and_free_shuffles
from tasklane.llm.words import TokenizedTexts, iter_text_chunks

MIN_TEXTS = 3

_IS_WORD_BYTE = np.isin(
    np.arange(256), [*string.ascii_letters.encode(), *range(128, 256)]
)
_CONFIDENCE_THRESHOLD = 0.9
# Rates are fixed-point multiples of this unit, so their sum does not depend on summation order.
_RATE_UNIT = 2.0**-48
_BINS_PER_DOUBLING = 16


def tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into runs of lowercased ASCII letters and non-ASCII characters."""
    return TokenizedTexts.of(pc.ascii_lower(texts), _IS_WORD_BYTE)


@dataclass(frozen=True)
class Lexicon:
    """Sorted word hashes, each with an entry encoding its dominant label and a confidence flag.

    The entry is 1 + 2 * label, plus 1 if the word is rare under other labels. The last hash is a
    maximum-value sentinel with entry 0, the entry used for all unknown words.
    """

    hashes: np.ndarray
    entries: np.ndarray

    @classmethod
    def learn(
        cls, texts: DataFrame, texts_per_label: list[int], max_words: int
    ) -> Lexicon:
        """Build a lexicon from each full `text` and its `label`, an index into `texts_per_label`.

        Keeps up to `max_words` words with the highest document frequency, which must be at least
        `MIN_TEXTS`. A word's dominant label is the one with the largest fraction of texts
        containing it, with ties broken by the lowest label.
        """
        rate = F.round(col("n") / get(lit(texts_per_label), "label") / _RATE_UNIT).cast(
            "long"
        )
        dominant_label = max_by("label", struct(rate, -col("label")))
        is_confident = F.max(rate) > _CONFIDENCE_THRESHOLD * F.sum(rate)
        word_counts = checkpoint_and_free_shuffles(
            texts.mapInArrow(
                _count_document_frequencies, "hash long, label long, n long"
            )
            .groupBy("hash", "label")
            .agg(F.sum("n").alias("n"))
            .groupBy("hash")
            .agg(
                F.sum("n").alias("n"),
                (1 + 2 * dominant_label + is_confident.cast("int")).alias("entry"),
            )
            .filter(col("n") >= MIN_TEXTS)
        )
        vocab = (
            _select_most_frequent(word_counts, max_words)
            .select("hash", col("entry").cast("short"))
            .toArrow()
        )
        hashes = vocab["hash"].to_numpy().view(np.uint64)
        entries = vocab["entry"].to_numpy()
        order = np.argsort(hashes)
        return cls(
            np.append(hashes[order], ~np.uint64(0)), np.append(entries[order], 0)
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry for each word hash, or 0 for unknown words."""
        indices = np.searchsorted(self.hashes, hashes)
        return self.entries[indices] * (self.hashes[indices] == hashes)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each (word, label) pair within each chunk."""
    for chunk in iter_text_chunks(batches):
        words = tokenize_letters(chunk["text"])
        encoded = pa.array(words.hashes().view(np.int64)).dictionary_encode()
        vocab_size = max(len(encoded.dictionary), 1)
        text_word_keys = distinct(
            words.text_numbers() * vocab_size + encoded.indices.to_numpy()
        )
        labels = (
            chunk["label"].to_numpy().astype(np.int64)[text_word_keys // vocab_size]
        )
        pairs, counts = np.unique(
            labels * vocab_size + text_word_keys % vocab_size, return_counts=True
        )
        yield pa.record_batch(
            {
                "hash": encoded.dictionary.take(pairs % vocab_size),
                "label": pairs // vocab_size,
                "n": counts,
            }
        )


def _select_most_frequent(word_counts: DataFrame, max_words: int) -> DataFrame:
    """Keep the highest log-frequency bins that fit entirely within `max_words`.

    There are only about a thousand bins, so this avoids a global sort of the words.
    """
    frequency_bin = floor(log2("n") * _BINS_PER_DOUBLING)
    remaining = max_words
    for bin_id, n_words in sorted(
        word_counts.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        remaining -= n_words
        if remaining < 0:
            return word_counts.filter(frequency_bin > bin_id)
    return word_counts
