"""Binary vector quantization and Hamming radius search.

Codes are learned with iterative quantization (Gong and Lazebnik, 2011) and searched with
multi-index hashing (Norouzi, Punjani and Fleet, 2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tasklane.llm.arrays import counts_to_offsets, ranges

SUBSTRING_BITS = 16
_ROTATION_STEPS = 30
_CALIBRATION_QUERIES = 300


@dataclass(frozen=True)
class BinaryQuantizer:
    """Quantizes vectors by centering, rotating and taking the sign of each coordinate."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_substrings: int) -> BinaryQuantizer:
        """Learn the rotation that minimizes the quantization error on the sample."""
        mean = sample.mean(axis=0)
        centered = sample - mean
        shape = sample.shape[1], num_substrings * SUBSTRING_BITS
        cross_covariance = np.random.default_rng(0).normal(size=shape)
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
            cross_covariance = centered.T @ np.sign(centered @ rotation)
        return cls(mean, rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 16-bit substrings."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1).view(
            np.uint16
        )

    def radius_for(self, sample: np.ndarray, k: int, recall: float) -> int:
        """Estimate the Hamming radius that achieves the target k-NN `recall` on the sample.

        Nearest neighbors are closer in the full table than in a sample, so this tends to
        overestimate the radius.
        """
        codes, distances = self.encode(sample), [0]
        for query_index in range(min(len(sample), _CALIBRATION_QUERIES)):
            neighbors = np.argsort(euclidean_distances(sample, sample[query_index]))[
                1 : k + 1
            ]
            distances.extend(hamming_distances(codes[neighbors], codes[query_index]))
        return int(np.quantile(distances, recall, method="higher"))


class _SubstringTable:
    """An inverted index from the values of one substring to row indices."""

    def __init__(self, substrings: np.ndarray) -> None:
        self._rows = np.argsort(substrings)
        self._sizes = np.bincount(substrings, minlength=2**SUBSTRING_BITS).astype(
            np.int32
        )
        self._starts = counts_to_offsets(self._sizes).astype(np.int32)
        # Most probes hit empty buckets. Unlike the arrays above, this mask fits in the CPU cache.
        self._is_filled = self._sizes > 0

    def probe(self, buckets: np.ndarray) -> np.ndarray:
        """Return the indices of all rows in the given buckets."""
        non_empty = buckets.compress(self._is_filled.take(buckets))
        return self._rows.take(
            ranges(self._starts.take(non_empty), self._sizes.take(non_empty))
        )


class MultiIndex:
    """An index of binary codes with one hash table per substring."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        self._tables = [_SubstringTable(substrings) for substrings in codes.T]
        bit_counts = np.bitwise_count(np.arange(2**SUBSTRING_BITS))
        self._flips = np.argsort(bit_counts, kind="stable")
        self._flips_below = counts_to_offsets(np.bincount(bit_counts))

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Return the row indices of all codes at most `radius` bits away from `query`.

        `radius` + 1 is split into per-substring thresholds. By the pigeonhole principle, a match
        is below the threshold in at least one substring, so each table is probed only at distances
        below its threshold.
        """
        is_candidate = np.zeros(len(self._codes), bool)
        base_threshold, remainder = divmod(radius + 1, len(self._tables))
        for i, table in enumerate(self._tables):
            threshold = min(base_threshold + (i < remainder), SUBSTRING_BITS + 1)
            is_candidate[
                table.probe(self._flips[: self._flips_below[threshold]] ^ query[i])
            ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            hamming_distances(self._codes.take(candidates, axis=0), query) <= radius
        ]


def hamming_distances(codes: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each row of `codes` to `query`."""
    distances = np.zeros(len(codes), np.int32)
    for substrings, query_substring in zip(codes.T, query):
        distances += np.bitwise_count(substrings ^ query_substring)
    return distances


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each row of `vectors` to `query`."""
    return np.sqrt(np.square(vectors - query).sum(axis=1))
