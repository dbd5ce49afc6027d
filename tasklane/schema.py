"""Shared schemas for task records, topic messages and table writes."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Existing producers and consumers depend on these names.
DEFAULT_TOPIC = "human_eval_data"
DEFAULT_NAMESPACE = "spark_streams"
DEFAULT_TABLE = "humaneval_data"
DEFAULT_LANGUAGE = "python"
DEFAULT_SPLIT = "test"

# Task record fields, all strings, in the order used by the wire format and the table.
RECORD_FIELDS = (
    "task_id",
    "prompt",
    "declaration",
    "canonical_solution",
    "buggy_solution",
    "bug_type",
    "failure_symptoms",
    "entry_point",
    "import_",
    "test_setup",
    "test",
    "example_test",
    "signature",
    "docstring",
    "instruction",
)
KEY = "task_id"
VALUE_FIELDS = tuple(name for name in RECORD_FIELDS if name != KEY)

# Record fields that a dataset item may omit, mapped to their source field names.
OPTIONAL_FIELDS = {"import_": "import", "test_setup": "test_setup"}
REQUIRED_FIELDS = tuple(name for name in RECORD_FIELDS if name not in OPTIONAL_FIELDS)

RECORD_SCHEMA = StructType([StructField(name, StringType()) for name in RECORD_FIELDS])

MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition_id", LongType()),
        StructField("msg_offset", LongType()),
        StructField("msg_ts", TimestampType()),
        StructField("ts_type", IntegerType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
    ]
)
PARTITION = ("topic", "partition_id")
# Rows with the same position are redeliveries of the same message.
POSITION = (*PARTITION, "msg_offset")
# Order by timestamp first: messages have no key, so a task's versions span multiple partitions.
MESSAGE_ORDER = ("msg_ts", *POSITION)
REQUEST_ORDER = ("requested_at", "request_id")

# A write is a record plus a version. A task's highest version wins, regardless of arrival order.
WRITE_VERSION_SCHEMA = StructType(
    [
        StructField("written_at", TimestampType()),
        StructField("source", StringType()),
        StructField("source_partition", LongType()),
        StructField("source_offset", LongType()),
    ]
)
WRITE_VERSION_COLUMNS = tuple(WRITE_VERSION_SCHEMA.names)
# The `source` value that marks a write as a delete. It cannot collide with a valid topic name.
TOMBSTONE = "<removal>"
WRITE_SCHEMA = StructType(RECORD_SCHEMA.fields + WRITE_VERSION_SCHEMA.fields)
