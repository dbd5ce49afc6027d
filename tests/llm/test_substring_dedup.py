"""Tests that substring deduplication is exact even when the count-min sketch overestimates."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tasklane.llm import count_min
from tasklane.llm.frames import select_texts_with_id
from tasklane.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import BLANK_TEXTS, documents, random_words, collect_sorted_tuples
from tests.llm.plain import remove_repeated_spans, split_words
from tests.support.plans import physical_plan


@pytest.mark.parametrize("counters_per_key", [count_min.COUNTERS_PER_KEY, 0.01])
def test_retained_words_match_reference(
    spark, monkeypatch, many_partitions, counters_per_key
):
    monkeypatch.setattr(count_min, "COUNTERS_PER_KEY", counters_per_key)
    rng = random.Random(3)
    passages = [random_words(rng, size) for size in (20, 34, 35, 36, 80)]
    texts = [
        [
            word
            for _ in range(3)
            for word in rng.choice(passages) + random_words(rng, n % 40)
        ]
        for n in range(60)
    ]
    texts.append(random_words(rng, 100_000) + passages[2])
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    result = remove_repeated_passages(documents(spark, rows).repartition(5)).collect()
    assert sorted(
        (r.doc_id, r.n_words, split_words(r.kept_text)) for r in result
    ) == remove_repeated_spans(rows)
    assert all(r.n_removed == r.n_words - len(split_words(r.kept_text)) for r in result)


def test_edge_case_rows(spark):
    rows = [
        *enumerate(BLANK_TEXTS),
        *[
            (3, " é\ta b  c\nend\n"),
            (4, "a b c"),
            (5, "A b c"),
            (6, "x x x x y"),
            (7, "a b"),
        ],
        *[(8, "p q r"), (8, "p q r"), (8, "other text under one id"), (None, "A b c")],
    ]
    assert collect_sorted_tuples(
        remove_repeated_passages(documents(spark, rows), window_words=3)
    ) == [
        *[(doc_id, 0, 0, [], text) for doc_id, text in enumerate(BLANK_TEXTS)],
        (3, 5, 3, [(1, 3)], " é\tend\n"),
        (4, 3, 3, [(0, 3)], ""),
        (5, 3, 0, [], "A b c"),
        (6, 5, 4, [(0, 4)], "y"),
        (7, 2, 0, [], "a b"),
        *[(8, 3, 3, [(0, 3)], "")] * 2,
        (8, 5, 0, [], "other text under one id"),
    ]


def test_empty_input(spark):
    assert collect_sorted_tuples(remove_repeated_passages(documents(spark, []))) == []


def test_sketch_filters_out_most_unique_windows(spark):
    text = " ".join(random_words(random.Random(0), 20_000))
    candidates = count_min.find_candidate_repeats(
        select_texts_with_id(documents(spark, [(1, text)])), 35
    )
    assert len(candidates.first().positions) < 400


def test_duplicate_rows_list_each_candidate_position_once(spark):
    texts = select_texts_with_id(documents(spark, [(1, "a b c d")] * 1000))
    assert collect_sorted_tuples(count_min.find_candidate_repeats(texts, 3)) == [
        (1, [0, 1])
    ]


def test_texts_are_shuffled_once(spark, sample_dir):
    result = remove_repeated_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    result.collect()
    assert "ReusedExchange [doc_id" in physical_plan(result)


@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_sketch_never_underestimates_counts(keys, width):
    estimates = count_min.estimate_counts(
        np.array(keys, int), np.ones(len(keys)), width
    )
    assert all(estimate >= Counter(keys)[key] for key, estimate in zip(keys, estimates))
