"""Tests for the corpus queries on the sample tables."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from tasklane.llm import queries, sql
from tests.llm.corpus import sample_rows, table, collect_sorted_tuples
from tests.llm.plain import compute_recall, split_words
from tests.support.compare import assert_matches_sql
from tests.support.plans import physical_plan


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(sample_rows(sample_dir, "documents", "doc_id", "text"))


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
    ],
    ids=["groups", "contamination", "passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), sample_dir, statement)


def test_secret_findings(spark, tmp_path):
    # These credentials are fake.
    rows = [(1, f"é token: {'ab' * 16} pwd = 'm@de-Up!42'"), (2, None)]
    table(spark, rows, "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    base_spans = "assign:2:41,hex:9:41"
    assert collect_sorted_tuples(queries.secret_findings(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},literal:49:59",
        ),
        (2, 0, 0, 0, sha256().hexdigest(), ""),
    ]


def test_secret_findings_span_full_matches_sorted_by_start_offset(spark, tmp_path):
    # These credentials are fake.
    spans_by_text = {
        '😀 "my_API_Key" : "AKIAMADEUPMADEUP"': "assign:6:34,access:18:34",
        f"{'0' * 31}apikey=abcdefgh": "hex:0:32,assign:31:46",
        "passwd=abcdefg passwd=abcdefgh": "assign:15:30",
    }
    docs = table(spark, enumerate(spans_by_text), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.secret_findings(spark, str(tmp_path)).select(
        "doc_id", "base_sha256", "spans"
    )
    assert collect_sorted_tuples(result) == [
        (n, sha256(spans.encode()).hexdigest(), spans)
        for n, spans in enumerate(spans_by_text.values())
    ]


def test_source_mix(spark, sample_dir, texts):
    result = queries.source_mix(spark, sample_dir)
    source_by_id = dict(sample_rows(sample_dir, "documents", "doc_id", "source"))
    word_counts = Counter()
    rows = result.collect()
    for row in rows:
        assert row.taken <= 2 * row.size == 2 * len(split_words(texts[row.doc_id]))
        word_counts[source_by_id[row.doc_id], row.target] += row.taken
    assert all(
        abs(n_words - target) <= 0.5 for (_, target), n_words in word_counts.items()
    )
    assert sum(target for _, target in word_counts) == pytest.approx(
        1.5 * sum(r.size for r in rows)
    )
    assert len(rows) == len(texts) and not re.search(
        "Python|Arrow|Loop", physical_plan(result)
    )


def test_quality_scores(spark, sample_dir, texts):
    rows = queries.quality_scores(spark, sample_dir).collect()
    labels = dict(sample_rows(sample_dir, "labels", "doc_id", "quality"))
    assert {row.doc_id: row.held_out for row in rows} == {
        n: assign_fold(n, 4) == 2 for n in texts
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(correct) > 0.95 * len(correct)


def test_embedding_neighbours(spark, sample_dir):
    rows = sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    result = collect_sorted_tuples(queries.embedding_neighbours(spark, sample_dir))
    assert compute_recall(result, rows, range(0, len(rows), 100)) >= 0.9


def test_document_shards(spark, sample_dir, texts):
    rows = queries.document_shards(spark, sample_dir).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        n: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for n, text in texts.items()
    }
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}


def test_document_languages(spark, sample_dir):
    rows = queries.document_languages(spark, sample_dir).collect()
    labels = dict(sample_rows(sample_dir, "documents", "doc_id", "lang"))
    assert {row.doc_id: row.held_out for row in rows} == {
        n: assign_fold(n, 5) == 0 for n in labels
    }
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) > 0.97 * len(correct) and all(
        0 <= row.score <= 1 for row in rows
    )
