"""Test vectorised tokenization and hashing against a pure Python reference."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tasklane.llm import words as words_module
from tasklane.llm.words import TokenizedTexts, rolling_hashes, iter_text_chunks
from tests.llm.plain import split_words

TEXTS = st.lists(
    st.none() | st.text("ab\0é😀 \x1c \t\n\v\f\r", max_size=60), max_size=6
)


def assert_hashes_one_to_one(hashes, values):
    assert (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts.of(pa.array(["cut off", *texts], pa.string())[1:])
    words = [
        bytes(tokenized.data[start:end]).decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert words == [word for text in texts for word in split_words(text)]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    assert_hashes_one_to_one(tokenized.hashes(), words)


@given(
    st.lists(
        st.sampled_from(["a", "b", "a" * 9, "a" * 8 + "b", "b" + "a" * 8]), max_size=80
    )
)
def test_rolling_hashes_match_iff_windows_are_equal(words):
    tokenized = TokenizedTexts.of(pa.array([" ".join(words)]))
    starts = tokenized.window_starts(3)
    windows = [tuple(words[start : start + 3]) for start in starts]
    assert_hashes_one_to_one(rolling_hashes(tokenized.hashes(), starts, 3), windows)


def test_chunking_does_not_split_rows(monkeypatch):
    monkeypatch.setattr(words_module, "CHUNK_BYTES", 4)
    batch = pa.record_batch({"text": ["abc", None, "de", "a very long text", "", "f"]})
    chunks = [chunk["text"].tolist() for chunk in iter_text_chunks([batch[:0], batch])]
    assert chunks == [["abc", None, "de"], ["a very long text"], ["", "f"]]
