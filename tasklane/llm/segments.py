"""Per-set pigeonhole filter for the Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

Similar sets differ in at most d elements. Hash-partition the element universe into segments and
allocate d + 1 units among them: a segment with one unit must match exactly, and one with two may
differ by a single element. Under any allocation, at least one segment satisfies its condition, so
units can be allocated to minimize the number of candidates without introducing false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tasklane.llm.arrays import (
    counts_to_offsets,
    assign_buckets,
    distinct,
    counts_to_group_ids,
    ranges,
    mix64,
    is_run_start,
)
from tasklane.llm.words import TokenizedTexts, rolling_hashes

_COLUMNS_AT_ONCE = 4096


@dataclass(frozen=True)
class SegmentScheme:
    """Partitioning scheme for finding shingle sets with at least `percent` Jaccard similarity.

    Shingles are `shingle_words` words long. Band b contains the sets whose size has bit length b.
    A pair is compared in the smaller set's band, so each set is indexed in its own band (where it
    is resident) and may also probe lower bands.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be 1 to 100 percent"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A short text forms one shingle."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        widths = np.clip(words.counts, 1, self.shingle_words)
        counts = words.counts - widths + 1
        starts = ranges(words.bounds[:-1], counts)
        shingles = rolling_hashes(words.hashes(), starts, np.repeat(widths, counts))
        return map(distinct, np.split(shingles, counts_to_offsets(counts)[1:-1]))

    def bands(self, size: int) -> range:
        """Return the bands a set of this size must probe for matches. An empty set has none."""
        min_partner_size = -(-size * self.percent // 100)
        return range(max(min_partner_size.bit_length(), 1), size.bit_length() + 1)

    def segment_count(self, band: int) -> int:
        """Return the band's segment count, with 20% extra so the most common can be skipped."""
        return (2**band - 1) * (100 - self.percent) // self.percent * 6 // 5 + 2

    def units(self, size: int, band: int, larger_partners: bool = False) -> int:
        """Return the maximum size of the symmetric difference with a similar set, plus one."""
        if size.bit_length() > band:
            partner_size = 2**band - 1
        else:
            partner_size = size * 100 // self.percent if larger_partners else size
        return (size + partner_size) * (100 - self.percent) // (100 + self.percent) + 1

    def empty_signatures(self, band: int) -> np.ndarray:
        """Return the signature of the empty subset for each segment in the band."""
        return mix64(np.arange(self.segment_count(band)) + (band << 40))

    def split(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment and the signature of each segment's subset.

        Signatures are additive: subtracting a shingle gives the signature of the subset without it.
        """
        signatures = self.empty_signatures(band)
        segments = assign_buckets(shingles, len(signatures))
        np.add.at(signatures, segments, shingles)
        return segments, signatures

    def similar(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of the pairs whose exact Jaccard similarity meets the threshold.

        Intersection sizes are computed by multiplying incidence matrices. Shingles that occur in
        exactly the same sets are collapsed into one weighted column to keep the matrices small.
        """
        sizes = np.array(list(map(len, sets)))
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        set_ids = counts_to_group_ids(sizes)[order]
        starts = np.flatnonzero(is_run_start(shingles[order]))
        counts = np.diff(starts, append=len(order))
        membership_hashes = np.add.reduceat(mix64(set_ids), starts)
        _, columns, weights = np.unique(
            membership_hashes, return_index=True, return_counts=True
        )
        intersections = np.zeros((len(sets), len(sets)))
        for offset in range(0, len(columns), _COLUMNS_AT_ONCE):
            chunk = columns[offset : offset + _COLUMNS_AT_ONCE]
            incidence = np.zeros((len(sets), len(chunk)))
            incidence[
                set_ids[ranges(starts[chunk], counts[chunk])],
                counts_to_group_ids(counts[chunk]),
            ] = 1
            intersections += (
                incidence * weights[offset : offset + len(chunk)] @ incidence.T
            )
        return 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )


def allocate_units(
    exact_costs: np.ndarray, near_costs: np.ndarray, units: int
) -> np.ndarray:
    """Greedily allocate 0, 1 or 2 units to each segment, lowest cost first.

    The cost of a segment's first unit is the number of candidates whose subset matches exactly.
    The cost of its second is the number whose subset differs by one element.
    """
    costs = np.concatenate([exact_costs, np.maximum(exact_costs, near_costs)])
    cheapest = np.argsort(costs, kind="stable")[:units]
    return np.bincount(cheapest % len(exact_costs), minlength=len(exact_costs))
