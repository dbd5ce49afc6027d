"""Validate and compare task records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tasklane.schema import KEY, VALUE_FIELDS


def has_valid_key() -> Column:
    """Check whether the row's task id is a valid primary key. Never returns null."""
    return col(KEY).isNotNull() & (col(KEY) != "")


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of `text`, so equality checks can avoid shuffling the full text."""
    return unhex(sha2(text, 256))


def content_digest() -> Column:
    """Return the SHA-256 of the record's non-key fields. Null and '' hash differently."""
    lengths = [coalesce(octet_length(name), lit(-1)) for name in VALUE_FIELDS]
    return text_digest(concat_ws(",", *lengths, *VALUE_FIELDS))


def fingerprint() -> Column:
    """Return a struct of content hashes, about a tenth of the record's size.

    `digest` detects whether two records differ; the short per-field hashes show in which fields.
    """
    field_hashes = [xxhash64(name).alias(name) for name in VALUE_FIELDS]
    return struct(content_digest().alias("digest"), *field_hashes)


def differing_fields(left: Column, right: Column) -> Column:
    """Return the fields that differ between two fingerprints, comma-separated in schema order."""
    return concat_ws(
        ",", *[when(~left[name].eqNullSafe(right[name]), name) for name in VALUE_FIELDS]
    )
