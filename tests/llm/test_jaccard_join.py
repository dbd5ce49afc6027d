"""Tests that the Jaccard join exactly matches a brute-force all-pairs comparison."""

import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tasklane.llm import jaccard_join as module
from tasklane.llm import segments
from tasklane.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tasklane.llm.segments import SegmentScheme, allocate_units
from tests.llm.corpus import (
    BLANK_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    collect_sorted_tuples,
)
from tests.llm.plain import jaccard_groups


def make_near_duplicates(rng):
    """Generate variants on both sides of the similarity threshold and the size band boundaries."""
    boilerplate = random_words(rng, 60)
    texts = [boilerplate + random_words(rng, rng.randrange(1, 16)) for _ in range(30)]
    for size in (1, 3, 6, 9, 13, 20, 36, 68, 132, 260, 520):
        base = random_words(rng, size)
        texts += [
            apply_random_edits(rng, base, rng.randrange(size // 30 + 2))
            for _ in range(12)
        ]
        texts += [base[: size - size * step // 20] for step in range(6)]
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 45)])
def test_groups_and_link_counts_match_reference(
    spark, monkeypatch, many_partitions, width, percent
):
    monkeypatch.setattr(module, "BLOCK_SETS", 5)
    rng = random.Random(percent)
    texts = make_near_duplicates(rng)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = jaccard_join(documents(spark, rows), width, percent)
    assert collect_sorted_tuples(result) == jaccard_groups(rows, width, percent)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(0)
    captured = []
    original_fn = module._sought_blocks
    monkeypatch.setattr(
        module,
        "_sought_blocks",
        lambda p: captured.append(original_fn(p)) or captured[0],
    )
    base = random_words(rng, 150)
    rows = [
        (n, " ".join([*base[: n % 150], str(n), *base[n % 150 :]])) for n in range(3000)
    ]
    rows.append((-1, " ".join(base[:135])))
    result = collect_sorted_tuples(
        jaccard_join(documents(spark, rows)).drop("n_shingles")
    )
    assert result == [(doc_id, -1, 3000) for doc_id in range(-1, 3000)]
    assert captured[0].count() < 2 * len(rows)


def test_edge_case_rows(spark):
    long_text = random_words(random.Random(0), 100_000)
    rows = [
        *enumerate(BLANK_TEXTS),
        *[
            (3, "a b c d e f g h"),
            (4, "A  b\tc d e f g h\ni"),
            (5, "a b c d e f g h x y"),
        ],
        *[(6, "Éa"), (7, "éa"), (8, "ÉA"), (9, "twice"), (9, "twice"), (None, "twice")],
        *[
            (10, " ".join(long_text)),
            (11, " ".join(["new start"] * 3000 + long_text[9000:])),
        ],
    ]
    docs = documents(spark, rows)
    assert collect_sorted_tuples(jaccard_join(docs)) == [
        *[
            (0, 0, 0, 0),
            (1, 0, 1, 0),
            (2, 0, 2, 0),
            (3, 4, 3, 1),
            (4, 5, 3, 1),
            (5, 6, 5, 0),
        ],
        *[(6, 1, 6, 1), (7, 1, 7, 0), (8, 1, 6, 1), (9, 1, 9, 1), (9, 1, 9, 1)],
        *[(10, 99_996, 10, 1), (11, 91_002, 10, 1)],
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in collect_sorted_tuples(deduplicated)] == [
        None,
        0,
        1,
        2,
        3,
        5,
        6,
        7,
        9,
        10,
    ]


def test_duplicate_ids_keep_row_with_max_text(spark):
    rows = [(1, None, "z"), (1, "b", "x"), (1, "b", "y"), (1, "a", "z")]
    deduplicated = drop_near_duplicates(documents(spark, rows, ", source string"))
    assert collect_sorted_tuples(deduplicated.select("doc_id", "text", "source")) == [
        (1, "b", "y")
    ]


def test_empty_input(spark):
    assert collect_sorted_tuples(jaccard_join(documents(spark, []))) == []


@given(st.integers(1, 10**6), st.integers(1, 100))
def test_units_never_exceed_segment_count(size, percent):
    scheme = SegmentScheme(percent=percent)
    for band in scheme.bands(size):
        max_units = scheme.units(size, band, larger_partners=True)
        assert scheme.units(size, band) <= max_units <= scheme.segment_count(band)


@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1), st.integers(1, 100)
)
def test_verification_matches_exact_jaccard(sets, percent):
    with patch.object(segments, "_COLUMNS_AT_ONCE", 3):
        result = SegmentScheme(percent=percent).similar(
            [np.array(sorted(elements)) for elements in sets]
        )
    for row, left in zip(result.tolist(), sets, strict=True):
        assert row == [
            100 * len(left & right) >= percent * len(left | right) for right in sets
        ]


def test_unit_allocation_prefers_deletions_over_hot_segment():
    exact_costs = np.array([0, 900, 1, 5])
    deletion_costs = np.array([2, 0, 800, 0])
    assert allocate_units(exact_costs, deletion_costs, 5).tolist() == [2, 0, 1, 2]


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="similarity"):
        SegmentScheme(percent=0)
