"""Count redelivered messages once without shuffling a row for each message.

Offsets are nearly consecutive, so 64 of them share one word with a bit each. Setting a bit twice
changes nothing, and tasks combine their bits before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    getbit,
    length,
    lit,
    shiftright,
    transform,
    when,
)

from tasklane.schema import PARTITION

_WORD_SHIFT = 6
WORD_SIZE = 2**_WORD_SHIFT


def build_offset_bitmaps(
    messages: DataFrame, by: Sequence[str] = (), *aggregates: Column
) -> DataFrame:
    """One row per group of `by`, partition and `word_no`, with its present offsets in `bits`."""
    place = col("msg_offset").bitwiseAND(WORD_SIZE - 1).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), place)
    word_no = shiftright("msg_offset", _WORD_SHIFT).alias("word_no")
    return messages.groupBy(*by, *PARTITION, word_no).agg(
        bit_or(bit).alias("bits"), *aggregates
    )


def message_count(where: Column | None = None) -> Column:
    """An aggregate over `offset_words`: the distinct messages in all words, or in some."""
    count = bit_count("bits")
    return F.sum(count if where is None else when(where, count).otherwise(0))


def last_offset() -> Column:
    """The greatest offset that a word holds."""
    return col("word_no") * WORD_SIZE + (length(F.bin("bits")) - 1)


def present_offsets() -> Column:
    """All offsets that a word holds, ascending."""
    places = F.filter(
        lit(list(range(WORD_SIZE))), lambda place: getbit("bits", place) == 1
    )
    return transform(places, lambda place: col("word_no") * WORD_SIZE + place)
