"""A next-token model defined by a weight table.

A row (`context_token`, `distance`, `next_token`, `weight`) matches when its context token occurs
`distance` tokens back, where 1 is the last token. A matching row makes its next token a candidate
and adds its weight to that token's score. Text is tokenized on ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tasklane.generation.completion import Model, WorkerModel
from tasklane.generation.decoding import DecoderCache, NextTokenModel
from tasklane.generation.joined_weights import END_TOKEN, DistributedWeightModel

MAX_WORKER_BYTES = 128 * 2**20
# Per-row memory overhead while a worker loads the table, excluding the two token strings.
_BYTES_PER_ROW = 200
_SCORES_PER_BATCH = 2**18
_NO_CONTEXT = np.iinfo(np.int64).max


def build_weight_table_model(
    weights: DataFrame, max_worker_bytes: int = MAX_WORKER_BYTES
) -> Model:
    """Build an in-memory model if the table's estimated size fits a worker, else use joins."""
    weights = weights.filter(col("distance") > 0)
    row_bytes = (
        octet_length("context_token") + octet_length("next_token") + _BYTES_PER_ROW
    )
    if (weights.agg(F.sum(row_bytes)).first()[0] or 0) > max_worker_bytes:
        return DistributedWeightModel(weights)
    return WorkerModel(
        weights.sparkSession, partial(InMemoryWeightModel, weights.toArrow())
    )


class InMemoryWeightModel(NextTokenModel):
    """A weight table stored as arrays sorted by context key, so each key's rows are contiguous."""

    def __init__(self, weights: pa.Table) -> None:
        table = weights.to_pydict()
        # Candidates come first, in byte order, so sorting by ID matches sorting by token bytes.
        candidates = sorted({END_TOKEN, *table["next_token"]})
        self._words = candidates + sorted(
            set(table["context_token"]).difference(candidates)
        )
        self._ids = {
            word.encode(): token_id for token_id, word in enumerate(self._words)
        }
        self._unknown = len(self._words)
        self._candidate_count = len(candidates)
        self.end_tokens = [self._ids[END_TOKEN.encode()]]
        self.batch_size = max(1, _SCORES_PER_BATCH // len(candidates))

        context_tokens, next_tokens = (
            np.array([self._ids[word.encode()] for word in table[name]], dtype=np.int64)
            for name in ("context_token", "next_token")
        )
        distances = np.array(table["distance"], dtype=np.int64)
        context_keys = self._context(context_tokens, distances)
        order = np.argsort(context_keys)
        self._distances = np.unique(distances)
        self.reach = distances.max(initial=1)
        self._next_tokens = next_tokens[order]
        self._weights = np.array(table["weight"])[order]
        # Append a sentinel larger than any key so that binary search results stay in bounds.
        self._contexts, self._starts, self._counts = np.unique(
            np.append(context_keys[order], _NO_CONTEXT),
            return_index=True,
            return_counts=True,
        )

    def encode(self, prompt: str) -> list[int]:
        """See `NextTokenModel.encode`."""
        # bytes.split() uses ASCII whitespace only; str.split() also splits on Unicode whitespace.
        return [self._ids.get(word, self._unknown) for word in prompt.encode().split()]

    def score(self, tokens: np.ndarray, cache: DecoderCache) -> np.ndarray:
        """See `NextTokenModel.score`."""
        distances = self._distances[self._distances <= tokens.shape[1]]
        context_keys = self._context(tokens[:, -distances], distances)
        key_indices = np.searchsorted(self._contexts, context_keys)
        counts = np.where(
            self._contexts[key_indices] == context_keys, self._counts[key_indices], 0
        )
        rows = _concat_ranges(self._starts[key_indices].ravel(), counts.ravel())
        sequence_indices = np.repeat(np.arange(len(tokens)), counts.sum(axis=1))
        flat_indices = (
            sequence_indices * self._candidate_count + self._next_tokens[rows]
        )
        scores = np.full((len(tokens), self._candidate_count), -np.inf)
        scores.ravel()[flat_indices] = np.bincount(flat_indices, self._weights[rows])[
            flat_indices
        ]
        return scores

    def decode(self, prompt: Sequence[int], new_tokens: Sequence[int]) -> str:
        """See `NextTokenModel.decode`."""
        return " ".join(["", *[self._words[token_id] for token_id in new_tokens]])

    def _context(self, token: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Encode (token, distance) as one integer key. Padding and unknown tokens match no row."""
        return distance * (self._unknown + 1) + token


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    return np.repeat(starts - (counts.cumsum() - counts), counts) + np.arange(
        counts.sum()
    )
