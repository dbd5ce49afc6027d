"""Build small records, messages and DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tasklane.schema import DEFAULT_TOPIC, MESSAGE_SCHEMA, REQUIRED_FIELDS, VALUE_FIELDS


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 2024-04-26 00:00 UTC."""
    return datetime(2024, 4, 26, tzinfo=UTC) + timedelta(hours=hours)


def record(task_id: object, **fields: object) -> dict:
    return {
        "task_id": task_id,
        **{name: name.upper() for name in VALUE_FIELDS},
        **fields,
    }


def item(task_id: object, **fields: object) -> dict:
    """Build a dataset item containing only the required fields and the given `fields`."""
    return {
        **{name: name.upper() for name in REQUIRED_FIELDS},
        "task_id": task_id,
        **fields,
    }


def line(
    line_id: int, value: dict | str | None, config: str = "python", split: str = "test"
) -> dict:
    item_json = json.dumps(value) if isinstance(value, dict) else value
    return {
        "line_id": line_id,
        "config": config,
        "split": split,
        "item_json": item_json,
    }


def message(
    offset: int,
    value: dict | list | str | bytes | None,
    hours: float = 0,
    partition: int = 0,
    topic: str = DEFAULT_TOPIC,
) -> dict:
    if isinstance(value, dict | list):
        value = json.dumps(value)
    return {
        "topic": topic,
        "partition_id": partition,
        "msg_offset": offset,
        "msg_ts": at(hours),
        "ts_type": 0,
        "msg_key": None,
        "msg_value": value.encode() if isinstance(value, str) else value,
    }


def request(
    request_id: int, hours: float, task_id: str | None, **fields: object
) -> dict:
    return {
        "request_id": request_id,
        "requested_at": at(hours),
        **record(task_id, **fields),
    }


def arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def messages(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, MESSAGE_SCHEMA)


def table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def prompts_by_task(records_df: DataFrame) -> dict[str, str | None]:
    """Map each task ID to its prompt, asserting that task IDs are unique."""
    pairs = records_df.select("task_id", "prompt").collect()
    assert len(pairs) == len(dict(pairs)), pairs
    return dict(pairs)
