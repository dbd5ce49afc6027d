"""End-to-end tests for the corpus pipeline, with test cases injected into the sample documents."""

import shutil
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import BLANK_TEXTS, documents, sample_rows
from tests.llm.plain import jaccard_groups, find_contamination, split_words


@pytest.fixture
def run_on(spark, sample_dir, tmp_path):
    def run_pipeline(rows):
        docs = documents(spark, rows, ", source string")
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        for name in ("labels", "benchmark"):
            shutil.copyfile(
                f"{sample_dir}/{name}.parquet", tmp_path / f"{name}.parquet"
            )
        result = corpus_pipeline.run(spark, str(tmp_path))
        assert result.columns == [*docs.columns, "shard", "slot"]
        return result.collect()

    return run_pipeline


def test_applies_all_stages(run_on, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    quality_by_id = dict(sample_rows(sample_dir, "labels", "doc_id", "quality"))
    benchmark_items = sample_rows(sample_dir, "benchmark", "item_id", "text")
    high_quality_texts = [
        text
        for doc_id, text, _ in rows
        if quality_by_id.get(doc_id) and len(text) > 2000
    ]
    reversed_texts = [
        " ".join(reversed(split_words(text))) for text in high_quality_texts
    ]
    injected_rows = [
        *[(-9, reversed_texts[0], None)] * 2,
        *[
            (-8, reversed_texts[0] + " More.", None),
            (-7, f"{reversed_texts[1]} {benchmark_items[0][1]}", None),
        ],
        *[(None, reversed_texts[2], None), (-6, " ".join(reversed_texts[3:40]), None)],
        *[(-5 + n, text, None) for n, text in enumerate(BLANK_TEXTS)],
    ]
    result = run_on(rows + injected_rows)

    repeat_counts = Counter(row.doc_id for row in result)
    assert {doc_id for doc_id, _, _ in injected_rows} & repeat_counts.keys() <= {
        -9,
        -6,
        None,
    }
    assert set(repeat_counts.values()) == {1, 2} and len(repeat_counts) > len(rows) / 2
    assert sum(quality_by_id.get(doc_id) == 0 for doc_id in repeat_counts) <= 2
    output_docs = list(
        {row.doc_id: row.text for row in result if row.doc_id is not None}.items()
    )
    assert all(
        n_links == 0 for *_, n_links in jaccard_groups(output_docs)
    ) and not find_contamination(output_docs, benchmark_items)
    shard_sizes = Counter(row.shard for row in result)
    assert sorted((row.shard, row.slot) for row in result) == [
        (shard, slot) for shard in range(40) for slot in range(shard_sizes[shard])
    ]


def test_empty_corpus(run_on):
    assert run_on([]) == []
