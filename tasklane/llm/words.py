"""Vectorized word tokenization and hashing, operating directly on Arrow buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tasklane.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
    mix64,
    is_run_start,
)

# Intermediate arrays use roughly 50 times as much memory as the chunk's text.
CHUNK_BYTES = 2 * 2**20

IS_NON_WHITESPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into words. Null texts have no words.

    Word i is `data[starts[i]:ends[i]]`. Text t starts at byte `offsets[t]`, spans word indices
    `bounds[t]` to `bounds[t + 1]`, and is padded with one trailing space.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_byte: np.ndarray = IS_NON_WHITESPACE
    ) -> TokenizedTexts:
        """Tokenize `texts` into maximal runs of bytes flagged in the `is_word_byte` table."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        non_null = texts.cast(pa.large_binary()).fill_null(empty)
        padded = pc.binary_join_element_wise(non_null, empty, space)
        offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
        data = np.pad(np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), (0, 8))
        boundaries = np.flatnonzero(
            np.diff(is_word_byte.take(data[:-8]), prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return counts_to_group_ids(self.counts)

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read each range of up to eight bytes as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[lengths]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each full word. Different seeds give independent hashes."""
        block_counts = (self.ends - self.starts + 7) // 8
        starts = ranges(self.starts, block_counts, step=8)
        remaining = np.repeat(self.ends, block_counts) - starts
        position_salts = (remaining + (seed << 32)).view(np.uint64) * GOLDEN_GAMMA
        block_hashes = mix64(
            self.read(starts, np.minimum(remaining, 8)) ^ position_salts
        )
        return np.add.reduceat(block_hashes, counts_to_offsets(block_counts)[:-1])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every `width`-word window that fits within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Hash the windows of `widths` word hashes at `starts`. Cost is independent of window width."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), GOLDEN_GAMMA).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(len(hashes), inverse).cumprod()
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `CHUNK_BYTES` of `text` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            is_run_start(counts_to_offsets(sizes)[:-1] // CHUNK_BYTES)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply `func` to chunks of `text` in an Arrow UDF. It must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = [
            chunk["text"]
            for chunk in iter_text_chunks([pa.record_batch({"text": texts})])
        ]
        return pa.concat_arrays([func(chunk) for chunk in chunks or [texts]])

    return arrow_udf(apply_in_chunks, result_type)(text)
