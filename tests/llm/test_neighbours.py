"""Tests for multi-index hashing against a brute-force scan of all vectors."""

import math

import numpy as np
import pytest

from tasklane.llm import neighbours
from tasklane.llm.binary_codes import MultiIndex, hamming_distances
from tasklane.llm.neighbours import find_nearest_neighbours
from tests.llm.corpus import table, collect_sorted_tuples, with_conflicting_columns
from tests.llm.plain import compute_recall


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<float>")
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 7, 16, 20, 48])
def test_probing_finds_all_codes_within_radius(radius):
    rng = np.random.default_rng(radius)
    bit_flips = rng.random((3000, 48)) < rng.random((3000, 1)) / 2
    codes = np.packbits(bit_flips, axis=1).view(np.uint16) ^ np.uint16(12345)
    index = MultiIndex(codes)
    for code in codes[:20]:
        expected = np.flatnonzero(hamming_distances(codes, code) <= radius)
        assert index.within(code, radius).tolist() == expected.tolist()


def test_recall_across_blocks_with_heavily_duplicated_vector(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1)) + 3).astype(
        np.float32
    )
    vectors[rng.random(3000) < 1 / 3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings = make_embeddings_df(spark, rows)
    result = find_nearest_neighbours(embeddings, embeddings.filter("vec_id % 5 = 0"))
    assert compute_recall(collect_sorted_tuples(result), rows, range(0, 3000, 5)) > 0.95


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    rows = [
        (1, [1, 1]),
        (1, [1, 1]),
        (4, [1, 2]),
        (3, [2, 1]),
        (3, [9, 9]),
        (2, [4, 5]),
    ]
    embeddings = make_embeddings_df(
        spark, [*rows, (None, [1, 1]), *enumerate(invalid_vectors, start=10)]
    )
    result = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert collect_sorted_tuples(result) == [
        (1, 1, 3, 1.0),
        (1, 2, 4, 1.0),
        (1, 3, 2, 5.0),
    ]


def test_empty_and_single_row_inputs(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1])])
    for embeddings, queries in (
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert collect_sorted_tuples(find_nearest_neighbours(embeddings, queries)) == []
