"""Tests that lexicon entries match hand-computed values."""

import pyarrow as pa
import pytest

from tasklane.llm.lexicon import Lexicon, tokenize_letters
from tests.llm.corpus import table


def entries(spark, rows, n_texts, words, max_words=100):
    lexicon = Lexicon.learn(
        table(spark, rows, "label long, text string"), n_texts, max_words
    )
    return lexicon.look_up(tokenize_letters(pa.array([words])).hashes()).tolist()


def test_classifies_words_by_document_frequency_per_label(spark):
    rows = [(0, "The both"), (0, "the both die")] * 4 + [(1, "der both die")] * 3
    rows += [(0, "rare rare rare both")]
    assert entries(spark, rows, [9, 3], "the der die both rare unseen") == [
        2,
        4,
        3,
        1,
        0,
        0,
    ]


def test_long_text_is_not_truncated(spark):
    assert entries(spark, [(0, "word " * 500_000 + "last")] * 3, [3], "last") == [2]


@pytest.mark.parametrize(
    "max_words, expected", [(0, [0, 0, 0]), (2, [2, 0, 0]), (3, [2, 2, 2])]
)
def test_keeps_most_frequent_words_without_splitting_ties(spark, max_words, expected):
    rows = [(0, "a b c")] * 3 + [(0, "a")]
    assert entries(spark, rows, [4], "a b c", max_words) == expected


@pytest.mark.parametrize("rows", [[], [(0, None), (0, ""), (0, "1 2")]])
def test_empty_vocabulary_treats_all_words_as_unknown(spark, rows):
    assert entries(spark, rows, [3], "a") == [0]
