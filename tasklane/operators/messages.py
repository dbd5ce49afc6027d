"""Parse messages into records and assign rejection reasons to invalid ones.

Decoding and parsing support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    is_valid_utf8,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
    zip_with,
)

from tasklane.functions import json_text
from tasklane.operators.latest import get_latest_per_key
from tasklane.operators.offset_bitmaps import message_count, build_offset_bitmaps
from tasklane.schema import KEY, MESSAGE_ORDER, MESSAGE_SCHEMA, POSITION, RECORD_FIELDS


def message_text() -> Column:
    """Return the message value decoded as UTF-8."""
    return json_text.decode_utf8(col("msg_value"))


def is_accepted() -> Column:
    """Return a predicate for parsed rows with no rejection reason."""
    return col("reason").isNull()


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Add the parsed `fields`, which must include the key, and `reason` without dropping rows.

    `reason` is null if the record is valid for the keyed table. Otherwise it is 'empty' for a blank
    value, 'malformed' for anything but a complete JSON object, or 'no_key' for an object without
    a valid task id. Requesting fewer fields makes parsing cheaper and does not affect `reason`.
    """
    parsed = col("_parsed")
    is_well_formed = parsed[json_text.CORRUPT_RECORD_FIELD].isNull()
    reason = (
        when(parsed.isNull(), "empty")
        .when(~is_well_formed, "malformed")
        .when(parsed[KEY].isNull() | (parsed[KEY] == ""), "no_key")
    )
    text = json_text.decode_for_parsing(col("msg_value"))
    parse_expr = json_text.prevent_pushdown(json_text.parse_object(text, fields))
    return (
        messages.withColumn("_parsed", parse_expr)
        .withColumns(
            {
                **{name: when(is_well_formed, parsed[name]) for name in fields},
                "reason": reason,
            }
        )
        .drop("_parsed")
    )


def get_accepted_messages(
    messages: DataFrame, fields: Sequence[str] = RECORD_FIELDS, is_parsed: bool = False
) -> DataFrame:
    """Return the messages that are valid for the keyed table, with their parsed `fields`.

    Set `is_parsed` only if `parse_messages` has already added those fields.
    """
    parsed = messages if is_parsed else parse_messages(messages, fields)
    return parsed.filter(is_accepted()).drop("reason")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the invalid messages with their rejection `reason`."""
    return parse_messages(messages, [KEY]).filter(~is_accepted()).drop(KEY)


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest accepted message for each task, with its task id and original payload."""
    return get_latest_per_key(
        get_accepted_messages(messages, [KEY]), [KEY], MESSAGE_ORDER
    )


def get_latest_messages_with_counts(messages: DataFrame) -> DataFrame:
    """Return the rows of `get_latest_messages`, each with a count of the messages it `superseded`.

    Each message is parsed once and exploded into two rows for a shared aggregation: one omits the
    payload and counts distinct positions, the other has a null position and finds the task's latest.
    """
    is_count_row = col("counts")
    exploded = get_accepted_messages(messages, [KEY]).withColumn(
        "counts", explode(lit([True, False]))
    )
    sortable_message = struct(*dict.fromkeys([*MESSAGE_ORDER, *MESSAGE_SCHEMA.names]))
    agg_input = exploded.select(
        KEY,
        *(when(is_count_row, col(name)).alias(name) for name in POSITION),
        when(~is_count_row, sortable_message).alias("message"),
    )
    latest_message = F.max("message").alias("message")
    return (
        build_offset_bitmaps(agg_input, [KEY], latest_message)
        .groupBy(KEY)
        .agg(latest_message, (message_count() - 1).alias("superseded"))
        .select(KEY, "message.*", "superseded")
    )


def drop_superseded(parsed: DataFrame) -> DataFrame:
    """Keep the latest parsed message per task and deduplicate rejected ones, in one shuffle."""
    reject_position = when(~is_accepted(), struct(*POSITION))
    return get_latest_per_key(parsed, [KEY, reject_position], MESSAGE_ORDER)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by position and return their text, byte size and UTF-8 validity."""
    return (
        messages.select(*POSITION, "msg_value")
        .dropDuplicates(list(POSITION))
        .select(
            *POSITION,
            message_text().alias("value"),
            octet_length("msg_value").cast("long").alias("value_bytes"),
            is_valid_utf8(col("msg_value").cast("string")).alias("valid_utf8"),
        )
    )


def recover_wrapped_records(messages: DataFrame) -> DataFrame:
    """Extract array-wrapped or double-encoded records, indexed by `element_no`.

    Only one layer is unwrapped: a string inside an array, for example, yields no record.
    """
    wrapped = (
        messages.select(*MESSAGE_ORDER, "msg_value")
        .filter(json_text.starts_with_array_or_string(col("msg_value").cast("string")))
        .dropDuplicates(list(POSITION))
        .select(*MESSAGE_ORDER, message_text().alias("text"))
    )
    text = col("text")
    objects_in_array = zip_with(
        json_text.parse_elements(text),
        json_text.parse_elements(json_text.mark_strings(text)),
        lambda element, marked: when(json_text.value_kind(marked) == "object", element),
    )
    candidates = coalesce(objects_in_array, array(json_text.parse_string(text)))
    exploded = wrapped.select(
        *MESSAGE_ORDER, posexplode(candidates).alias("element_no", "msg_value")
    )
    return get_accepted_messages(exploded).drop("msg_value")
