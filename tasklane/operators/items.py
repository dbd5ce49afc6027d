"""Shape dataset items, given as JSON lines or as columns, into task records.

An item must name every required field, though its value may be null. An optional field that is
absent becomes '', while one that is null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    col,
    concat,
    get,
    lit,
    map_keys,
    map_values,
    reverse,
    size,
    struct,
    when,
)

from tasklane.functions import json_text
from tasklane.schema import (
    DEFAULT_LANGUAGE,
    DEFAULT_SPLIT,
    OPTIONAL_FIELDS,
    RECORD_FIELDS,
    REQUIRED_FIELDS,
)

LINE_COLUMNS = ("line_id", "config", "split")
_SOURCE_FIELD_NAMES = {name: OPTIONAL_FIELDS.get(name, name) for name in RECORD_FIELDS}


class MissingColumnsError(ValueError):
    """A columnar dataset lacks columns that every record needs."""


def select_split(
    dataset: DataFrame, language: str = DEFAULT_LANGUAGE, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """The rows of one language and split. Both compare exactly."""
    return dataset.filter((col("config") == language) & (col("split") == split))


def format_columns(items: DataFrame) -> DataFrame:
    """Shape columnar items into records. Other columns are kept, ahead of the record's.

    Raises `MissingColumnsError` at once, before any job runs, if a required column is absent.
    """
    columns = items.columns
    missing = [name for name in REQUIRED_FIELDS if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"The dataset lacks required columns: {', '.join(missing)}"
        )
    others = [
        name
        for name in columns
        if name not in {*RECORD_FIELDS, *_SOURCE_FIELD_NAMES.values()}
    ]
    record = [
        (col(source) if source in columns else lit("")).alias(name)
        for name, source in _SOURCE_FIELD_NAMES.items()
    ]
    return items.select(*others, *record)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a line's top-level `members`, the required names that are `missing`, and `reason`.

    The reason is null for a valid line, else 'empty', 'malformed' (no complete JSON object) or
    'missing_fields'.
    """
    text = col("item_json")
    members = col("members")
    no_object = when(json_text.is_blank(text), "empty").otherwise("malformed")
    reason = when(members.isNull(), no_object).when(
        size("missing") > 0, "missing_fields"
    )
    return (
        lines.withColumn(
            "members", json_text.prevent_pushdown(json_text.parse_members(text))
        )
        .withColumn(
            "missing", array_except(lit(list(REQUIRED_FIELDS)), map_keys(members))
        )
        .withColumn("reason", reason)
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """The lines that cannot be formatted, with their text, `reason` and `missing` names."""
    invalid = validate_lines(lines).filter(col("reason").isNotNull())
    missing = array_join("missing", ",").alias("missing")
    return invalid.select(*LINE_COLUMNS, "reason", missing, "item_json")


def format_lines(lines: DataFrame) -> DataFrame:
    """The valid lines as records, after the line's own id, language and split."""
    return _with_record_fields(validate_lines(lines).filter(col("reason").isNull()))


def format_lines_with_rejects(lines: DataFrame) -> DataFrame:
    """All lines as `format_lines` gives them, and `reject`, which is null for the valid ones.

    It holds the `reason`, the `missing` names, the text, and the `file_path` if lines have one.
    A null line that comes from a file stands for all of that file, which is 'unreadable'.
    """
    path = (
        col("file_path") if "file_path" in lines.columns else lit(None).cast("string")
    )
    is_unreadable = path.isNotNull() & col("item_json").isNull()
    reject = struct(
        when(is_unreadable, "unreadable").otherwise(col("reason")).alias("reason"),
        array_join("missing", ",").alias("missing"),
        "item_json",
        path.alias("file_path"),
    )
    is_invalid = col("reason").isNotNull()
    return _with_record_fields(
        validate_lines(lines), when(is_invalid, reject).alias("reject")
    )


def _with_record_fields(checked: DataFrame, *others: Column) -> DataFrame:
    def field(name: str) -> Column:
        place = array_position("names", _SOURCE_FIELD_NAMES[name]).cast("int")
        return get("texts", place - 1).alias(name)

    # A search finds the first match, so the members are listed from the last, then the defaults.
    default_names = list(OPTIONAL_FIELDS.values())
    defaults = [""] * len(OPTIONAL_FIELDS)
    listed = {
        "names": concat(reverse(map_keys("members")), lit(default_names)),
        "texts": concat(reverse(map_values("members")), lit(defaults)),
    }
    return checked.withColumns(listed).select(
        *LINE_COLUMNS, *map(field, RECORD_FIELDS), *others
    )
