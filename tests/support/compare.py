"""Compare a DataFrame with a DuckDB query result: column names, types and the multiset of rows."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    extra_rows = list(actual_rows - expected_rows)
    missing_rows = list(expected_rows - actual_rows)
    assert not extra_rows and not missing_rows, (
        f"{len(extra_rows)} surplus rows, such as {extra_rows[:2]}; "
        f"{len(missing_rows)} lacking, such as {missing_rows[:2]}"
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).partition(",")[0]) for column in table.schema
    ]


def _rows(table: pa.Table) -> Counter:
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return f"{value:.9g}"
    return value.timestamp() if isinstance(value, datetime) else value
