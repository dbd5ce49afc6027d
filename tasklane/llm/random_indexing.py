"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), in one corpus pass.

Every term has a fixed, sparse, random index vector. Its context vector is the sum of the index
vectors of adjacent terms over all its occurrences, so terms with similar contexts get similar
vectors. Each word maps to two terms: its spelling, hashed into a fixed vocabulary, and its word
shape. Shapes generalise over the long tail of rare words that dominates low-quality text.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tasklane.llm.arrays import (
    to_list_array,
    assign_buckets,
    flatten_list_array,
    mix64,
    is_run_start,
)
from tasklane.llm.words import TokenizedTexts, rolling_hashes, iter_text_chunks

DIMENSIONS = 48
_NON_ZEROS = 4

# Bytes not listed here (other symbols) fall into an additional default class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
    b".,;:",
    b"!?",
    b"\"'()[]-",
)
_CLASS_OF_BYTE = sum(
    class_id * np.isin(np.arange(256), list(class_bytes))
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, start=1)
)
_LENGTH_STEPS = (4, 7, 13)
_SHAPE_AXES = (*[len(_BYTE_CLASSES) + 1] * 3, len(_LENGTH_STEPS) + 1, 2)
_N_SPELLINGS = 2**13
_N_TERMS = _N_SPELLINGS + int(np.prod(_SHAPE_AXES))
_SUMS_PER_ROW = 16 * DIMENSIONS


@dataclass(frozen=True)
class WordVectors:
    """A matrix with `DIMENSIONS` rows and one column per term. Its size is fixed at 2.4 MB."""

    by_dimension: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame) -> WordVectors:
        """Learn vectors from the contexts in `text`. Integer sums make the result deterministic."""
        schema = "row int, sums array<long>"
        partial_sums = docs.select("text").mapInArrow(_sum_contexts, schema)
        totals = (
            partial_sums.repartition("row").mapInArrow(_merge_sums, schema).toArrow()
        )
        contexts = _sum_batches(totals.to_batches()).reshape(_N_TERMS, DIMENSIONS)
        vectors = contexts / np.maximum(
            np.linalg.norm(contexts, axis=1, keepdims=True), 1
        )
        # Add each term's own index vector to distinguish terms with identical contexts.
        for indices, signs in zip(*_build_index_vectors()):
            vectors[np.arange(_N_TERMS), indices] += signs / np.sqrt(_NON_ZEROS)
        return cls(np.ascontiguousarray(vectors.T, np.float32))

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean spelling vector, mean shape vector and log word count."""
        words = TokenizedTexts.of(texts)
        has_words = words.counts > 0
        sums = [
            np.add.reduceat(dimension.take(terms), words.bounds[:-1][has_words])
            for terms in _extract_terms(words)
            for dimension in self.by_dimension
        ]
        means = np.zeros((len(texts), len(sums)))
        means[has_words] = np.transpose(sums / words.counts[has_words])
        return np.column_stack([means, np.log1p(words.counts)])


def _build_index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and signs of the non-zero entries in each term's index vector."""
    hashes = mix64(np.arange(_NON_ZEROS * _N_TERMS)).reshape(_NON_ZEROS, _N_TERMS)
    return assign_buckets(hashes, DIMENSIONS), np.where(hashes & 1, 1, -1)


def _extract_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the spelling and shape term ids of each word.

    A shape encodes the classes of the first, middle and last bytes, the length bucket, and whether
    the word starts a trigram that occurs more than once in the same text.
    """
    hashes = words.hashes()
    starts = words.window_starts(3)
    trigram_keys = rolling_hashes(hashes, starts, 3) + words.text_numbers()[
        starts
    ].view(np.uint64)
    order = np.argsort(trigram_keys)
    is_first = is_run_start(trigram_keys[order])
    is_repeated = np.zeros(len(hashes), np.int64)
    is_repeated[starts[order]] = ~(is_first & np.roll(is_first, -1))
    byte_offsets = words.starts, (words.starts + words.ends - 1) // 2, words.ends - 1
    byte_classes = [_CLASS_OF_BYTE[words.data[offsets]] for offsets in byte_offsets]
    length_buckets = np.digitize(words.ends - words.starts, _LENGTH_STEPS)
    shapes = np.ravel_multi_index(
        (*byte_classes, length_buckets, is_repeated), _SHAPE_AXES
    )
    return assign_buckets(hashes, _N_SPELLINGS), _N_SPELLINGS + shapes


def _sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(_N_TERMS * DIMENSIONS, np.int64)
    nonzero_entries = list(zip(*_build_index_vectors()))
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        bigram_starts = words.window_starts(2)
        for terms in _extract_terms(words):
            left = terms[bigram_starts]
            right = terms[bigram_starts + 1]
            for offsets, neighbours in (left * DIMENSIONS, right), (
                right * DIMENSIONS,
                left,
            ):
                for indices, signs in nonzero_entries:
                    np.add.at(sums, offsets + indices[neighbours], signs[neighbours])
    yield _sums_to_batch(sums)


def _merge_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _sums_to_batch(_sum_batches(batches))


def _sums_to_batch(sums: np.ndarray) -> pa.RecordBatch:
    """Pack the sums into a record batch of indexed rows, omitting all-zero rows."""
    rows = sums.reshape(-1, _SUMS_PER_ROW)
    row_indices = np.flatnonzero(rows.any(axis=1)).astype(np.int32)
    list_array = to_list_array(
        rows[row_indices].ravel(), np.full(len(row_indices), _SUMS_PER_ROW)
    )
    return pa.record_batch({"row": row_indices, "sums": list_array})


def _sum_batches(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    totals = np.zeros(_N_TERMS * DIMENSIONS, np.int64).reshape(-1, _SUMS_PER_ROW)
    for batch in batches:
        sums = flatten_list_array(batch["sums"])[0].reshape(-1, _SUMS_PER_ROW)
        np.add.at(totals, batch["row"].to_numpy(), sums)
    return totals
