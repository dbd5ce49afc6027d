"""Ordered window functions over keys that are too large for one task.

A plain window sorts all rows of a key in one task. Here a key's rows are cut into consecutive
slices. The window runs inside each slice, and a summary of one row per slice carries over what
the earlier slices contribute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from tasklane.session import checkpoint_dataframe

SLICE_BITS = 12
SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"


@dataclass(frozen=True)
class SlicedWindow:
    """Rows grouped by the non-null `keys` and totally ordered within each group by `order`.

    Cut the rows into slices of at most 2**`SLICE_BITS` with one of the two `slice_` methods, then
    add columns with the others.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def slice_by_number(self, rows: DataFrame) -> DataFrame:
        """Slice rows whose order is one unique integer. This costs nothing."""
        (number,) = self.order
        return rows.withColumn(SLICE_COLUMN, shiftright(number, SLICE_BITS))

    def slice_by_sorting(self, rows: DataFrame) -> DataFrame:
        """Slice rows of any order, even if a key's rows all carry the same time.

        A distributed sort numbers them. It splits by a sample, so the numbers are checkpointed to
        be the same for every use.
        """
        in_order = rows.repartitionByRange(
            *self.keys, *self.order
        ).sortWithinPartitions(*self.keys, *self.order)
        number = monotonically_increasing_id()
        return checkpoint_dataframe(
            in_order.withColumn(SLICE_COLUMN, shiftright(number, SLICE_BITS))
        )

    def with_previous(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the non-null `value` of the key's previous row; null in its first row."""
        carried = self._with_carried(
            rows.withColumn(name, lag(value).over(self._inside_slice())),
            rows.groupBy(*self.keys, SLICE_COLUMN).agg(
                max_by(value, struct(*self.order)).alias(name)
            ),
            last(name),
        )
        return _merge_carry(carried, name, coalesce)

    def with_earlier_max(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the greatest `value` among the key's earlier rows; null in its first row."""
        carried = self._with_carried(
            rows.withColumn(name, F.max(value).over(_earlier(self._inside_slice()))),
            rows.groupBy(*self.keys, SLICE_COLUMN).agg(F.max(value).alias(name)),
            F.max(name),
        )
        return _merge_carry(carried, name, greatest)

    def with_running_count(
        self, rows: DataFrame, name: str, condition: Column
    ) -> DataFrame:
        """Add how many of the key's rows, up to and including this one, meet `condition`."""
        so_far = self._inside_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        carried = self._with_carried(
            rows.withColumn(name, count_if(condition).over(so_far)),
            rows.groupBy(*self.keys, SLICE_COLUMN).agg(count_if(condition).alias(name)),
            F.sum(name),
        )
        return _merge_carry(
            carried, name, lambda own, earlier: own + coalesce(earlier, lit(0))
        )

    def _inside_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def _with_carried(
        self, rows: DataFrame, summaries: DataFrame, fold: Column
    ) -> DataFrame:
        earlier_slices = _earlier(Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN))
        carried = summaries.select(
            *self.keys, SLICE_COLUMN, fold.over(earlier_slices).alias(_CARRY_COLUMN)
        )
        return rows.join(
            carried.filter(col(_CARRY_COLUMN).isNotNull()),
            [*self.keys, SLICE_COLUMN],
            "left",
        )


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _merge_carry(
    rows: DataFrame, name: str, merge: Callable[[Column, Column], Column]
) -> DataFrame:
    return rows.withColumn(name, merge(col(name), col(_CARRY_COLUMN))).drop(
        _CARRY_COLUMN
    )
