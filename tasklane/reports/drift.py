"""Detect schema drift in messages that parsing would silently ignore."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    col,
    explode,
    get,
    lit,
    map_keys,
    map_values,
    reverse,
    transform,
    when,
)

from tasklane.functions import json_text
from tasklane.operators.offset_bitmaps import message_count, build_offset_bitmaps
from tasklane.schema import MESSAGE_ORDER, RECORD_FIELDS


def field_kinds(messages: DataFrame) -> DataFrame:
    """Count JSON objects by top-level field and value type (`kind`), with first/last seen times.

    A record field missing from an object has the kind 'absent'. Messages are aggregated by shape
    first, so only the distinct shapes are exploded into fields.
    """
    record_fields = lit(list(RECORD_FIELDS))
    field_name = col("field_name")
    position = array_position("names", field_name).cast("int")
    kind = when(position > 0, get("kinds", position - 1)).otherwise("absent")
    return (
        _count_object_shapes(messages)
        .withColumn("field_name", explode(array_union("names", record_fields)))
        .groupBy(
            field_name,
            kind.alias("kind"),
            field_name.isin(*RECORD_FIELDS).alias("declared"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            *_first_last_seen_columns("first_seen", "last_seen"),
        )
    )


def _count_object_shapes(messages: DataFrame) -> DataFrame:
    """Count JSON objects by their `names` and `kinds` arrays, both in reverse member order."""
    text = json_text.decode_for_parsing(col("msg_value"))
    members = json_text.parse_members(json_text.mark_strings(text))
    objects = (
        messages.select(
            *MESSAGE_ORDER, json_text.prevent_pushdown(members).alias("members")
        )
        .filter(col("members").isNotNull())
        .select(
            *MESSAGE_ORDER,
            map_keys("members").alias("names"),
            transform(map_values("members"), json_text.value_kind).alias("kinds"),
        )
    )
    shape_columns = ["names", "kinds"]
    return (
        build_offset_bitmaps(
            objects, shape_columns, *_first_last_seen_columns("msg_ts", "msg_ts")
        )
        .groupBy(*shape_columns)
        .agg(
            message_count().alias("messages"),
            *_first_last_seen_columns("first_seen", "last_seen"),
        )
        .withColumn("names", reverse(transform("names", json_text.unmark_string)))
        .withColumn("kinds", reverse("kinds"))
    )


def _first_last_seen_columns(
    first_column: str, last_column: str
) -> tuple[Column, Column]:
    return F.min(first_column).alias("first_seen"), F.max(last_column).alias(
        "last_seen"
    )
