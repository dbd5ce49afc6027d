"""Parse and serialize the JSON text in messages and dataset lines.

All parsers follow the same rules: keys are case-sensitive, duplicate keys resolve to the last
value, non-string values become compact JSON text, and any content after the first complete
value is ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    contains,
    explode,
    from_json,
    get,
    lit,
    lower,
    make_valid_utf8,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    # Spark accepts single quotes and NaN by default; neither is valid JSON.
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # The default limit ignores skipped strings, so validity would depend on the selected fields.
    "maxStringLen": str(2**31 - 1),
}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_LEADING_WHITESPACE_PATTERN = r"\A[ \t\r\n]*+"

CORRUPT_RECORD_FIELD = "_unparsed"


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def decode_for_parsing(value: Column) -> Column:
    """Decode bytes to text that parses the same as `decode_utf8` output, at much lower cost.

    The parser replaces invalid bytes as it reads. The number of replacements differs only for
    encoded surrogates, which start with 0xED, so only values with that byte are repaired first.
    """
    may_have_surrogates = contains(value.cast("binary"), lit(b"\xed"))
    return when(may_have_surrogates, decode_utf8(value)).otherwise(value.cast("string"))


def prevent_pushdown(expression: Column) -> Column:
    """Prevent predicate pushdown from copying an expensive expression into downstream filters.

    The optimizer pushes filters through projections by substitution, but not through a
    generator. Use the result directly in a `select` or `withColumn`.
    """
    return explode(array(expression))


def is_blank(text: Column) -> Column:
    """Check whether `text` is null, empty or only JSON whitespace."""
    return text.isNull() | text.rlike(_LEADING_WHITESPACE_PATTERN + r"\z")


def starts_with_array_or_string(text: Column) -> Column:
    """Check whether `text` starts like a JSON array or a JSON string."""
    return text.rlike(_LEADING_WHITESPACE_PATTERN + r'["\[]')


def parse_object(text: Column, names: Sequence[str]) -> Column:
    """Parse the named fields of a JSON object into a struct, or return null for blank text.

    The extra field `CORRUPT_RECORD_FIELD` is set if the text is not a complete JSON object. The
    other fields may then hold partial results and must not be used.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*names, CORRUPT_RECORD_FIELD)]
    )
    return from_json(
        text,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD},
    )


def parse_members(text: Column) -> Column:
    """Parse a JSON object into a map, keeping order and duplicate keys; null for other input."""
    return from_json(text, "map<string, string>", _STRICT_JSON_OPTIONS)


def parse_elements(text: Column) -> Column:
    """Parse a JSON array into an array of strings; null for other input."""
    return from_json(text, "array<string>", _STRICT_JSON_OPTIONS)


def parse_string(text: Column) -> Column:
    """Parse a JSON string literal into its value; null for other input."""
    literal = regexp_extract(
        text, _LEADING_WHITESPACE_PATTERN + r'("(?:[^"\\]++|\\.)*+")', 1
    )
    return get(parse_elements(concat(lit("["), literal, lit("]"))), 0)


def mark_strings(text: Column) -> Column:
    """Prefix every string in a JSON text with a space to distinguish it from other types.

    The parsers return both "5" and 5 as the text 5. A space after each quote distinguishes them
    and keeps the syntax valid: after a closing quote it is just whitespace. Unicode-escaped
    quotes also get a space, otherwise unmarking could remove one from the original text.
    """
    marked = replace(text, lit('"'), lit('" '))
    escapes_marked = regexp_replace(marked, r"(?<!\\)(?:\\\\)*+\\u0022", "$0 ")
    return when(text.contains(r"\u0022"), escapes_marked).otherwise(marked)


def unmark_string(marked: Column) -> Column:
    """Restore a key or string value parsed from the output of `mark_strings`."""
    return replace(substr(marked, lit(2)), lit('" '), lit('"'))


def value_kind(marked: Column) -> Column:
    """Return the JSON type of a value parsed from the output of `mark_strings`."""
    first_char = substring(marked, 1, 1)
    return (
        when(marked.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def compact_json(names: Sequence[str]) -> Column:
    """Serialize the named columns as a JSON object without whitespace, keeping null fields."""
    return to_json(struct(*names), _KEEP_NULLS_OPTIONS)


def ascii_json(names: Sequence[str]) -> Column:
    """Serialize the named string columns as a JSON object, matching `json.dumps` byte for byte.

    Unlike `compact_json`, this format has spaces after separators, lowercase hex digits and
    escapes for everything outside printable ASCII.
    """
    text = to_json(
        struct(*names),
        {**_KEEP_NULLS_OPTIONS, "writeNonAsciiCharacterAsCodePoint": "true"},
    )
    # Quotes inside values are escaped and no word follows a closing quote, so only keys match.
    text = regexp_replace(text, r',("\w+":)', ", $1 ")
    text = overlay(text, lit(" "), len(f'{{"{names[0]}":') + 1, 0)
    # DEL is the only non-printable character that Spark does not escape.
    text = replace(text, lit("\x7f"), lit(r"\u007f"))
    # Binding the text to a lambda argument evaluates it once, however often it is referenced.
    return transform(array(text), _lowercase_unicode_escapes)[0]


def _lowercase_unicode_escapes(text: Column) -> Column:
    escape_pattern = r"(?:\\u.{4})++"
    text_pattern = r"(?:[^\\]++|\\[^u])++"
    parts = regexp_extract_all(text, lit(f"{escape_pattern}|{text_pattern}"), 0)
    lowercased = transform(
        parts, lambda p: when(p.startswith(r"\u"), lower(p)).otherwise(p)
    )
    return when(text.contains(r"\u"), array_join(lowercased, "")).otherwise(text)
