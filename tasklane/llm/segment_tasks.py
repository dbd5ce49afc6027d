"""Executor-side functions for the Jaccard similarity join, and their output schemas.

A placement is a (set, band) pair, identified by a 64-bit hash of both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tasklane.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    assign_buckets,
    flatten_list_array,
    collect_lists_by_group,
    is_run_start,
)
from tasklane.llm.segments import SegmentScheme, allocate_units
from tasklane.llm.words import CHUNK_BYTES, iter_text_chunks

Batches = Iterable[pa.RecordBatch]

# Sentinel holder for a signature shared by multiple placements.
_MULTIPLE_HOLDERS = 0
_LONG_LIST_TYPE = pa.list_(pa.int64())
_PLACEMENT_TYPE = pa.struct(
    {"placement": pa.int64(), "band": pa.int32(), "units": pa.int64()}
)

SUMMARY_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "set_key": pa.binary(),
        "n_shingles": pa.int64(),
        "placements": pa.list_(_PLACEMENT_TYPE),
    }
)
SIGNATURES_SCHEMA = pa.schema(
    {"shard": pa.int64(), "signatures": _LONG_LIST_TYPE, "holders": _LONG_LIST_TYPE}
)
COUNTS_SCHEMA = pa.schema(
    {"shard": pa.int64(), "placements": _LONG_LIST_TYPE, "counts": _LONG_LIST_TYPE}
)
PRIVATE_COUNTS_SCHEMA = pa.schema({"placement": pa.int64(), "n_private": pa.int64()})
SHINGLES_SCHEMA = pa.schema({"set_key": pa.binary(), "shingles": _LONG_LIST_TYPE})
POSTING_SCHEMA = pa.schema(
    {
        "signature": pa.int64(),
        "placement": pa.int64(),
        "segment": pa.int32(),
        "deleted": pa.bool_(),
        "resident": pa.bool_(),
    }
)
PROBES_SCHEMA = pa.schema(
    {
        "set_key": pa.binary(),
        "n_shingles": pa.int64(),
        "leader": pa.int64(),
        "longest_list": pa.int64(),
        "probes": _LONG_LIST_TYPE,
        "entries": _LONG_LIST_TYPE,
    }
)
LINKS_SCHEMA = pa.schema(
    {
        "set_key": pa.binary(),
        "doc_id": pa.int64(),
        "root": pa.int64(),
        "n_links": pa.int64(),
    }
)


def summarise(scheme: SegmentScheme, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the size, 128-bit key and placements of each document's shingle set."""
    for chunk in iter_text_chunks(batches):
        rows = []
        for doc_id, shingles in zip(
            chunk["doc_id"].tolist(), scheme.shingle_sets(chunk["text"])
        ):
            key, size = _set_key(shingles), len(shingles)
            placements = [
                (
                    _placement_key(key, band),
                    band,
                    scheme.units(size, band, larger_partners=True),
                )
                for band in scheme.bands(size)
            ]
            rows.append((doc_id, key, size, placements))
        yield pa.record_batch(list(zip(*rows)), schema=SUMMARY_SCHEMA)


def sign(
    scheme: SegmentScheme, shards: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield the signatures of non-empty segments and their holders, grouped into `shards` shards.

    Signatures are deduplicated within each chunk, so one common to all texts does not cause skew.
    """
    for chunk in iter_text_chunks(batches):
        parts = []
        for shingles in scheme.shingle_sets(chunk["text"]):
            key = _set_key(shingles)
            for band in scheme.bands(len(shingles)):
                segments, segment_signatures = scheme.split(shingles, band)
                non_empty = segment_signatures[segments[is_run_start(segments)]].view(
                    np.int64
                )
                parts.append(
                    (non_empty, np.full(len(non_empty), _placement_key(key, band)))
                )
        if parts:
            signatures, holders = _merge_holders(*map(np.concatenate, zip(*parts)))
            shard_ids = assign_buckets(signatures.view(np.uint64), shards)
            yield collect_lists_by_group(
                "shard", shard_ids, signatures=signatures, holders=holders
            )


def tally(shards: int, shard: pa.Table) -> pa.Table:
    """Count the signatures in a shard that are unique to each placement, resharded by placement."""
    _, holders = _merge_holders(
        *(flatten_list_array(shard[name])[0] for name in ("signatures", "holders"))
    )
    placements, counts = np.unique(
        holders[holders != _MULTIPLE_HOLDERS], return_counts=True
    )
    shard_ids = assign_buckets(placements.view(np.uint64), shards)
    return pa.table(
        collect_lists_by_group("shard", shard_ids, placements=placements, counts=counts)
    )


def add_tallies(shard: pa.Table) -> pa.Table:
    """Sum each placement's private (unshared) signature counts across all shards."""
    placements, group_ids = np.unique(
        flatten_list_array(shard["placements"])[0], return_inverse=True
    )
    totals = np.bincount(group_ids, flatten_list_array(shard["counts"])[0]).astype(
        np.int64
    )
    return pa.table([placements, totals], schema=PRIVATE_COUNTS_SCHEMA)


def shingle(scheme: SegmentScheme, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle set and its key."""
    for chunk in iter_text_chunks(batches):
        sets = list(scheme.shingle_sets(chunk["text"]))
        list_array = to_list_array(
            np.concatenate(sets).view(np.int64), list(map(len, sets))
        )
        yield pa.record_batch(
            [list(map(_set_key, sets)), list_array], schema=SHINGLES_SCHEMA
        )


def post(scheme: SegmentScheme, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each placement's postings: every segment's full subset and its 1-deletion variants."""
    parts, buffered_bytes = [], 0
    for batch in batches:
        for key, shingles in zip(
            batch["set_key"].tolist(), _to_shingle_sets(batch["shingles"])
        ):
            for band in scheme.bands(len(shingles)):
                segments, signatures = scheme.split(shingles, band)
                indices = np.arange(len(signatures) + len(shingles))
                parts.append(
                    (
                        np.concatenate(
                            [signatures, signatures[segments] - shingles]
                        ).view(np.int64),
                        np.full(len(indices), _placement_key(key, band)),
                        np.concatenate([indices[: len(signatures)], segments]),
                        indices >= len(signatures),
                        np.full(len(indices), band == len(shingles).bit_length()),
                    )
                )
            buffered_bytes += shingles.nbytes
            if buffered_bytes >= CHUNK_BYTES:
                yield from _concat_to_batch(parts, POSTING_SCHEMA)
                parts, buffered_bytes = [], 0
    yield from _concat_to_batch(parts, POSTING_SCHEMA)


def plan_probes(scheme: SegmentScheme, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Plan index probes by allocating each placement's units according to posting list lengths.

    `probes` are the keys the placement looks up, and `entries` are the keys it is indexed under. A
    full subset is keyed by its signature, and a deletion variant by its signature's bitwise
    complement. `leader` is the minimum placement that shares a non-empty subset with this one;
    similar sets usually have the same leader. `longest_list` is the maximum number of candidates
    returned by any single probe.
    """
    for batch in batches:
        structs = batch["postings"].flatten()
        postings = np.rec.fromarrays(
            [values.to_numpy(zero_copy_only=False) for values in structs.flatten()],
            names=[field.name for field in structs.type],
        ).view(np.ndarray)
        ends = counts_to_offsets(batch["postings"].value_lengths().to_numpy())[1:-1]
        placement_columns = (
            batch.select(["set_key", "placement", "n_shingles", "band"])
            .to_pydict()
            .values()
        )
        rows = [
            (key, size, *_plan_probes(scheme, placement, size, band, row_postings))
            for key, placement, size, band, row_postings in zip(
                *placement_columns, np.split(postings, ends)
            )
        ]
        yield pa.record_batch(list(zip(*rows)), schema=PROBES_SCHEMA)


def verify(scheme: SegmentScheme, tile: pa.Table) -> pa.Table:
    """Verify candidate pairs between a block and its probing sets, without emitting each pair.

    The larger set of a similar pair always finds the smaller, so links are counted only in that
    direction to avoid double counting. For each linked set, return the number of documents it links
    to in this tile and, as `root`, the minimum document id reachable through those links.
    """
    is_probe = tile["seeks"].to_numpy()
    doc_ids = tile["doc_id"].to_numpy()
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.uint64)
    sort_keys = (
        sizes * len(tile) + pc.rank(tile["set_key"], tiebreaker="dense").to_numpy()
    )
    is_candidate = is_probe[:, None] & ~is_probe & (sort_keys[:, None] > sort_keys)
    adjacency = scheme.similar(_to_shingle_sets(tile["shingles"])) & (
        is_candidate | is_candidate.T
    )
    roots = doc_ids
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots
    n_links = adjacency @ tile["copies"].to_numpy()
    return pa.table(
        [tile["set_key"], doc_ids, roots, n_links], schema=LINKS_SCHEMA
    ).filter(n_links > 0)


def _merge_holders(
    signatures: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate signatures, pairing each with its sole holder or `_MULTIPLE_HOLDERS`."""
    order = np.argsort(signatures)
    run_starts = np.flatnonzero(is_run_start(signatures[order]))
    min_holders, max_holders = (
        ufunc.reduceat(holders[order], run_starts) for ufunc in (np.minimum, np.maximum)
    )
    return signatures[order[run_starts]], np.where(
        min_holders == max_holders, min_holders, _MULTIPLE_HOLDERS
    )


def _plan_probes(
    scheme: SegmentScheme, placement: int, size: int, band: int, postings: np.ndarray
) -> tuple[int, int, np.ndarray, np.ndarray]:
    signatures = postings["signature"]
    segments = postings["segment"]
    is_deletion = postings["deleted"]
    is_resident = band == size.bit_length()
    n_exact = np.where(is_deletion, 0, postings["n_whole"] - is_resident)
    n_near = np.where(is_deletion, postings["n_whole"], postings["n_deleted"])
    costs = [
        np.bincount(segments, counts, scheme.segment_count(band))
        for counts in (n_exact, n_near)
    ]
    units = allocate_units(*costs, scheme.units(size, band))[segments]
    is_exact_probe = (units >= 1) & (n_exact > 0)
    is_near_probe = (units == 2) & (n_near > 0)
    is_non_empty = signatures != scheme.empty_signatures(band)[segments]
    keys = np.where(is_deletion, ~signatures, signatures)
    return (
        postings["leader"][is_non_empty].min(initial=placement),
        max(
            n_exact[is_exact_probe].max(initial=0), n_near[is_near_probe].max(initial=0)
        ),
        np.concatenate([keys[is_exact_probe], ~keys[is_near_probe]]),
        keys if is_resident else keys[:0],
    )


def _set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _placement_key(set_key: bytes, band: int) -> int:
    return xxhash.xxh3_64_intdigest(set_key, band) - 2**63


def _to_shingle_sets(list_array: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    values, counts = flatten_list_array(list_array)
    return np.split(values.view(np.uint64), counts_to_offsets(counts)[1:-1])


def _concat_to_batch(
    parts: list[tuple[np.ndarray, ...]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    if parts:
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*parts)], schema=schema
        )
