"""NumPy and Arrow helpers for code that runs on the executors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom uint64 values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition uint64 hashes into equal-width buckets. Requires `num_buckets` < 2**32."""
    return ((hashes >> 32) * num_buckets >> 32).view(np.int64)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of `counts[i]` values that start at `starts[i]` and advance by `step`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + np.arange(
        0, step * offsets[-1], step
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first value and each value that differs from the previous."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def to_list_array(
    values: np.ndarray | pa.Array, counts: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. Null lists are treated as empty."""
    return (
        pc.list_flatten(lists).to_numpy(),
        pc.list_value_length(lists).fill_null(0).to_numpy(),
    )


def collect_lists_by_group(
    key_column: str, keys: np.ndarray, /, **columns: np.ndarray
) -> pa.RecordBatch:
    """Group by `keys` and collect `columns` into lists, with each distinct key in `key_column`."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(is_run_start(keys[order]))
    counts = np.diff(group_starts, append=len(keys))
    lists = {
        column: to_list_array(values[order], counts)
        for column, values in columns.items()
    }
    return pa.record_batch({key_column: keys[order[group_starts]], **lists})
