"""Tests that source mixing meets its targets throughout the schedule."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import when

from tasklane.llm.mixing import cyclic_weights, mix_documents, plan_mix
from tests.llm.corpus import BLANK_TEXTS, documents, collect_sorted_tuples

WEIGHT_FN = cyclic_weights([5, 2, 1])


def make_documents_with_source(spark, rows):
    return documents(spark, rows, ", source string")


@pytest.fixture(scope="module")
def docs(spark):
    """Build sources of 1000, 2000, 6000 and 1000 words, with weights 5, 2, 1 and 5."""
    rng, rows = random.Random(0), []
    for source, n_pairs in ("B", 10), ("a", 20), ("é", 60), (None, 10):
        for size in rng.choices(range(100), k=n_pairs):
            rows.append((len(rows), "word " * size, source))
            rows.append((len(rows), "word " * (100 - size), source))
    return make_documents_with_source(spark, rows)


def test_budget_above_source_caps_is_fully_redistributed(docs):
    usage = plan_mix(docs, WEIGHT_FN, budget=1.2, block_words=64).usage().collect()
    targets = {"B": 2000, "a": 4000, "é": 4000, None: 2000}
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert {
        s: sum(row.taken for row in usage if row.source == s) for s in targets
    } == targets
    assert len(usage) == 200 and all(row.taken <= 2 * row.size for row in usage)


def test_blocks_are_full_and_sources_are_evenly_interleaved(docs, many_partitions):
    blocks = defaultdict(list)
    for chunk in (
        plan_mix(docs, WEIGHT_FN, 1.2, block_words=8)
        .pieces.orderBy("block_offset")
        .collect()
    ):
        assert chunk.block_offset == sum(
            previous.n_words for previous in blocks[chunk.slot]
        )
        blocks[chunk.slot].append(chunk)
    assert sorted(blocks) == list(range(1500))
    block_counts = Counter()
    for slot, chunks in sorted(blocks.items()):
        (source,) = {chunk.source for chunk in chunks}
        assert sum(chunk.n_words for chunk in chunks) == 8
        block_counts[source] += 1
        assert (
            abs(block_counts[source] - (slot + 1) / (3 if source in ("a", "é") else 6))
            < 5
        )


def test_schedule_depends_on_seed_not_partitioning(docs):
    def collect_schedule(df, seed):
        return collect_sorted_tuples(
            plan_mix(df, WEIGHT_FN, seed=seed).pieces.drop("row_id")
        )

    assert (
        collect_schedule(docs, 0)
        == collect_schedule(docs.repartition(7), 0)
        != collect_schedule(docs, 1)
    )


def test_edge_case_rows(spark):
    rows = [(n, text, "blank") for n, text in enumerate(BLANK_TEXTS)]
    rows += [
        (3, "x y", None),
        (3, "x y", None),
        (None, "x y", None),
        (4, "unwanted", "spam"),
    ]
    docs = make_documents_with_source(spark, [*rows, (5, "long " * 100_000, "book")])

    def get_weight(source):
        return when(source.isNull() | (source != "spam"), 1.0)

    usage = (
        plan_mix(docs, get_weight, budget=1.4).usage().select("doc_id", "size", "taken")
    )
    assert collect_sorted_tuples(usage) == [
        *[
            (None, 1, 2),
            (0, 0, 0),
            (1, 0, 0),
            (2, 0, 0),
            (3, 2, 4),
            (3, 2, 4),
            (4, 1, 0),
        ],
        (5, 100_000, 139_998),
    ]
    mixed = mix_documents(docs, get_weight, budget=1.4)
    repeat_counts = {None: 2, 3: 2, 5: 1}
    assert mixed.columns == docs.columns
    assert collect_sorted_tuples(mixed) == [
        row
        for row in collect_sorted_tuples(docs)
        for _ in range(repeat_counts.get(row[0], 0))
    ]


def test_empty_input(spark):
    assert (
        collect_sorted_tuples(
            mix_documents(make_documents_with_source(spark, []), WEIGHT_FN)
        )
        == []
    )
