"""Tests for language identification, using two synthetic languages."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tasklane.llm.crf import forward_backward
from tasklane.llm.language import fit_language_model
from tests.llm.corpus import BLANK_TEXTS, documents, collect_sorted_tuples

SYLLABLES = {"ka": "ka ki to mu ra".split(), "schö": "schö berg ün stra pf".split()}


def generate_text(rng, lang, n_words):
    """Generate text in `lang` where every fifth word is common to both languages."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join("an" if pos % 5 == 2 else word for pos, word in enumerate(words))


def predict_languages(spark, model, rows):
    return collect_sorted_tuples(
        documents(spark, rows).select("doc_id", model.identify(col("text")))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, lang, 80), lang)
        for n, lang in enumerate(["ka"] * 300 + ["schö"] * 20)
    ]
    rows += [
        *rows[:5],
        (None, "ka ki", None),
        (400, None, "never"),
        (401, "12 34", "never"),
    ]
    rows.append((402, "1 " * 5000 + "kaki", "ka"))
    return fit_language_model(documents(spark, rows, ", lang string"), max_texts=30)


def test_detects_language_switches_and_labels_shared_words_by_context(spark, model):
    rng = random.Random(1)
    parts = [
        generate_text(rng, "schö", 10),
        generate_text(rng, "ka", 60),
        generate_text(rng, "schö", 10),
    ]
    text = ". ".join(parts)
    ((_, prediction),) = predict_languages(spark, model, [(1, text)])
    spans = [(span.lang, text[span.start : span.end]) for span in prediction.spans]
    assert spans == list(zip(["schö", "ka", "schö"], parts))
    assert (prediction.lang, prediction.score) == ("ka", pytest.approx(0.75, abs=0.02))
    assert (
        np.diag(model.chain.transitions) > model.chain.transitions.min(axis=1) + 1
    ).all()


def test_edge_case_rows(spark, model):
    rng = random.Random(2)
    long_text = f"{generate_text(rng, 'ka', 5000)} {generate_text(rng, 'schö', 45_000)}"
    non_alpha_rows = list(enumerate([*BLANK_TEXTS, "12 + 3 € 😀"]))
    rows = [
        *non_alpha_rows,
        (4, "KAKI"),
        (4, "KAKI"),
        (5, long_text),
        (6, "漢字"),
        (None, "bergpf"),
    ]
    results = predict_languages(spark, model, rows)
    assert results[1:5] == [(doc_id, ("und", 0, [])) for doc_id, _ in non_alpha_rows]
    langs = [prediction.lang for _, prediction in results]
    assert (langs[0], langs[5:8]) == ("schö", ["ka", "ka", "schö"]) and langs[
        8
    ] in SYLLABLES
    assert model.languages == ("ka", "schö")


def test_empty_inputs(spark, model):
    assert predict_languages(spark, model, []) == []
    untrained_model = fit_language_model(documents(spark, [], ", lang string"))
    assert predict_languages(spark, untrained_model, [(1, "ka")]) == [
        (1, ("und", 0, []))
    ]


def test_fits_on_single_word_corpus(spark):
    single_word_model = fit_language_model(
        documents(spark, [(1, "ka", "ka")], ", lang string")
    )
    assert predict_languages(spark, single_word_model, [(1, "to")]) == [
        (1, ("ka", 1, [(0, 2, "ka")]))
    ]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(
            spark.range(1000).selectExpr("'text' AS text", "string(id) AS lang")
        )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 3])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise([0, *lengths.cumsum()]):
        positions = np.arange(start, end)
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        scores = [
            emissions[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
            for p in paths
        ]
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(emissions, transitions, lengths),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)
