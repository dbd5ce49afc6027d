"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators themselves use.
CONFLICTING_COLUMN_NAMES = (
    "_slice _salt _base block component_id count draw hash identity item key listed_id n_words "
    "offset part positions quality rank row row_id score secrets set_key side size target times "
    "words"
).split()
BLANK_TEXTS = (None, "", " \t\r\n\v\f")


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text`, any `extra_ddl` columns and conflicting columns."""
    return with_conflicting_columns(
        table(spark, rows, f"doc_id long, text string {extra_ddl}")
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` where each edit replaces a word with zero to two random words."""
    edited = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(max(len(edited), 1))
        edited[pos : pos + 1] = random_words(rng, rng.randrange(3))
    return edited


def sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )
