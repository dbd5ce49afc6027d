"""Tests for the quality classifier, using synthetic high- and low-quality text."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tasklane.llm.network import MLPClassifier
from tasklane.llm.quality import drop_low_quality, fit_quality_model
from tasklane.llm.random_indexing import WordVectors
from tests.llm.corpus import BLANK_TEXTS, documents, table, collect_sorted_tuples

VOCABULARY = [
    prefix + suffix
    for prefix in "bdfgklmnprst"
    for suffix in ("an", "ile", "owing", "e")
]


def prose(rng, size=60):
    return " ".join(rng.choices(VOCABULARY, k=size)) + "."


def junk(rng, size=60):
    return " ".join(f"{word.upper()}$$$" for word in rng.choices(VOCABULARY, k=size))


def make_labels_df(spark, rows):
    return table(spark, rows, "doc_id long, quality int")


def collect_scores(model, docs):
    return [
        score
        for _, score in collect_sorted_tuples(
            docs.select("doc_id", model.score(col("text")))
        )
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    rows = [
        (n, (prose if n % 2 else junk)(rng, rng.randrange(20, 2000)))
        for n in range(120)
    ]
    return documents(spark, [*rows, *rows[:9], (None, "no id"), (200, None), (201, "")])


@pytest.fixture(scope="module")
def model(spark, corpus):
    edge_case_labels = [
        (0, 1),
        (2, 0),
        (3, None),
        (4, 7),
        (None, 1),
        (200, 1),
        (201, 1),
        (999, 0),
    ]
    return fit_quality_model(
        corpus,
        make_labels_df(spark, [(n, n % 2) for n in range(120)] + edge_case_labels),
        100,
    )


def test_unseen_and_edge_case_rows(spark, model):
    rng = random.Random(1)
    high_quality = [(3, prose(rng))] * 2 + [(None, prose(rng))]
    low_quality = [
        *enumerate(BLANK_TEXTS),
        (4, junk(rng)),
        (5, f"{prose(rng, 2000)} {junk(rng, 100_000)}"),
    ]
    docs = documents(spark, high_quality + low_quality)
    assert collect_sorted_tuples(
        drop_low_quality(docs, model)
    ) == collect_sorted_tuples(documents(spark, high_quality))
    assert collect_scores(model, docs)[1:4] == [0, 0, 0]


def test_single_class_training_falls_back_to_class_prior(spark):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, None)])
    assert collect_scores(
        fit_quality_model(docs, make_labels_df(spark, [(1, 1), (2, 1)])), docs
    ) == [0.75, 0.75, 0]


def test_empty_inputs(spark):
    untrained_model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert collect_scores(untrained_model, documents(spark, [])) == []
    assert collect_scores(untrained_model, documents(spark, [(1, "a")])) == [0.5]


def test_word_vectors_are_independent_of_partitioning(corpus, model):
    retrained_vectors = WordVectors.learn(corpus.repartition(5))
    assert np.array_equal(retrained_vectors.by_dimension, model.vectors.by_dimension)


def test_mlp_learns_nonlinear_rule_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features.prod(axis=1)))
    network = MLPClassifier.fit(
        features[:8000], (rng.random(8000) < true_probs[:8000]).astype(int)
    )
    assert (
        np.abs(network.probabilities(features[8000:]) - true_probs[8000:]).mean() < 0.04
    )
    assert network.calibrated(features, rng.integers(2, size=12_000)).temperature > 4
