"""Tokenize text on ASCII whitespace only: the space character and U+0009 to U+000D."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_size, lit, regexp_extract_all, translate

_WHITESPACE = " \t\n\v\f\r"


def tokenize(text: Column) -> Column:
    """Split `text` on whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(f"[^{_WHITESPACE}]+"), 0)


def token_count(text: Column) -> Column:
    """Count the tokens in `text`, or return null if it is null."""
    return array_size(tokenize(text))


def remove_whitespace(text: Column) -> Column:
    """Remove all whitespace from `text`."""
    return translate(text, _WHITESPACE, "")
