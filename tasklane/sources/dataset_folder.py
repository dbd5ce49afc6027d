"""Parquet storage for typed dataset records, partitioned by language and split."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tasklane.schema import RECORD_FIELDS
from tasklane.sources.parquet_log import WRITE_OPTIONS

# Maps each partition column to the data column that stores its unsanitized value.
_EXACT_VALUE_COLUMNS = {"config": "exact_config", "split": "exact_split"}
_TEXT_COLUMNS = (*_EXACT_VALUE_COLUMNS, *_EXACT_VALUE_COLUMNS.values(), *RECORD_FIELDS)
_SCHEMA = ", ".join(["line_id long", *[f"{name} string" for name in _TEXT_COLUMNS]])


@dataclass(frozen=True)
class DatasetFolder:
    """A dataset with Hive-style partitions such as `config=python/split=test`.

    Languages or splits that are unsafe as directory names, such as empty or very long values,
    share the `_other` partition and are distinguished by the exact values stored in each row.
    """

    spark: SparkSession
    path: str

    def write(self, records: DataFrame) -> None:
        """Write formatted records. Fails if the directory already exists.

        Rows are not repartitioned, so even the largest split keeps the parallelism of the input.
        """
        partition_cols = [
            _safe_partition_value(col(name)).alias(name)
            for name in _EXACT_VALUE_COLUMNS
        ]
        exact_cols = [
            col(name).alias(exact_name)
            for name, exact_name in _EXACT_VALUE_COLUMNS.items()
        ]
        writer = records.select(
            "line_id", *partition_cols, *exact_cols, *RECORD_FIELDS
        ).write
        writer.options(**WRITE_OPTIONS).partitionBy(*_EXACT_VALUE_COLUMNS).parquet(
            self.path
        )

    def read(self, language: str | None = None, split: str | None = None) -> DataFrame:
        """Read the stored records, pruning partitions by `language` and `split` if given."""
        df = self.spark.read.schema(_SCHEMA).parquet(self.path)
        for name, value in (("config", language), ("split", split)):
            if value is not None:
                partition_filter = col(name) == _safe_partition_value(lit(value))
                df = df.filter(
                    partition_filter & (col(_EXACT_VALUE_COLUMNS[name]) == value)
                )
        exact_cols = [
            col(exact_name).alias(name)
            for name, exact_name in _EXACT_VALUE_COLUMNS.items()
        ]
        return df.select("line_id", *exact_cols, *RECORD_FIELDS)


def _safe_partition_value(value: Column) -> Column:
    return when(value.rlike(r"\A[A-Za-z0-9][ -~]{0,63}\z"), value).otherwise("_other")
