"""Find candidate repeated word windows in a corpus with a sharded count-min sketch.

A fixed-width sketch saturates as the corpus grows, until every window appears repeated. This one
is hash-partitioned, with a shard count that scales with the corpus, and is never collected or
broadcast. Each partition emits sparse sketches of its texts as keys and counts. One task per shard
merges these sketches into rows of counters and estimates the counts of that shard's windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tasklane.llm.arrays import (
    assign_buckets,
    distinct,
    flatten_list_array,
    collect_lists_by_group,
    mix64,
)
from tasklane.llm.frames import compute_shard_count
from tasklane.llm.words import TokenizedTexts, rolling_hashes, iter_text_chunks

# These settings give a false positive rate of about 1% for unique windows.
SKETCH_DEPTH = 3
COUNTERS_PER_KEY = 4
TEXT_BYTES_PER_SHARD = 4 * 2**20

_SKETCH_SCHEMA = "shard long, keys array<int>, counts array<byte>, doc_ids array<long>, positions array<int>"


def find_candidate_repeats(texts: DataFrame, window_words: int) -> DataFrame:
    """Return, per `doc_id`, the word `positions` of windows estimated to occur at least twice.

    The sketch never underestimates a count, so there are no false negatives.
    """
    shards = compute_shard_count(texts, octet_length("text"), TEXT_BYTES_PER_SHARD)

    def process_shard(sketches: pa.Table) -> pa.Table:
        return _find_shard_candidates(sketches, shards)

    return (
        texts.mapInArrow(
            partial(_sketch_partition, window_words, shards), _SKETCH_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(
            process_shard, "shard long, doc_ids array<long>, positions array<int>"
        )
        .groupBy("shard")
        .applyInArrow(_group_positions_by_document, "doc_id long, positions array<int>")
    )


def estimate_counts(keys: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Merge sparse sketches into `SKETCH_DEPTH` rows of counters and return each key's minimum."""
    estimates = np.full(len(keys), np.inf)
    hashes = keys
    for _ in range(SKETCH_DEPTH):
        hashes = mix64(hashes)
        buckets = assign_buckets(hashes, width)
        np.minimum(estimates, np.bincount(buckets, counts)[buckets], out=estimates)
    return estimates


def _sketch_partition(
    window_words: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sketch each chunk of texts. A key's first occurrence stores its count, capped at two.

    Later occurrences get a count of zero and need no estimate. They are sharded by document ID
    instead, so that a window present in every text does not cause shard skew.
    """
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        starts = words.window_starts(window_words)
        rows = words.text_numbers()[starts]
        doc_ids = chunk["doc_id"].to_numpy()[rows]
        hashes = rolling_hashes(words.hashes(), starts, window_words)
        _, first_indices, occurrences = np.unique(
            hashes, return_index=True, return_counts=True
        )
        counts = np.zeros(len(hashes), np.int8)
        counts[first_indices] = np.minimum(occurrences, 2)
        yield collect_lists_by_group(
            "shard",
            assign_buckets(np.where(counts > 0, hashes, mix64(doc_ids)), shards),
            keys=hashes.astype(np.int32),
            counts=counts,
            doc_ids=doc_ids,
            positions=(starts - words.bounds[rows]).astype(np.int32),
        )


def _find_shard_candidates(sketches: pa.Table, shards: int) -> pa.Table:
    """Return one shard's candidate repeats, collected into lists by document shard."""
    keys, counts, doc_ids, positions = (
        flatten_list_array(sketches[name])[0]
        for name in ("keys", "counts", "doc_ids", "positions")
    )
    is_candidate = counts == 0
    nonzero = np.flatnonzero(counts)
    width = int(COUNTERS_PER_KEY * len(nonzero))
    is_candidate[nonzero] = estimate_counts(keys[nonzero], counts[nonzero], width) > 1
    doc_ids = doc_ids[is_candidate]
    positions = positions[is_candidate]
    doc_shards = assign_buckets(mix64(doc_ids), shards)
    return pa.table(
        collect_lists_by_group(
            "shard", doc_shards, doc_ids=doc_ids, positions=positions
        )
    )


def _group_positions_by_document(answers: pa.Table) -> pa.Table:
    """Collect distinct positions per document, so duplicate rows do not inflate the lists."""
    doc_ids, positions = (
        flatten_list_array(answers[name])[0] for name in ("doc_ids", "positions")
    )
    unique_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    packed_keys = distinct(doc_indices << 32 | positions)
    return pa.table(
        collect_lists_by_group(
            "doc_id",
            unique_ids[packed_keys >> 32],
            positions=packed_keys.astype(np.int32),
        )
    )
