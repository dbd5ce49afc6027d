"""Read a raw downloaded dataset: one subdirectory per language, with files named by split."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
)

from tasklane.operators.joins import lookup_join
from tasklane.schema import DEFAULT_LANGUAGE, DEFAULT_SPLIT
from tasklane.sources.files import Folder

# Glob suffixes for the split name, matching e.g. `test.jsonl` or `test-00000-of-00002.parquet`.
SHARDS = ("{,-*}.{jsonl,parquet}",)
# Matches a single file, numbered shards or a directory of files. JSONL may be gzipped.
ANY_LAYOUT = tuple(
    f"{stem}.{{jsonl,jsonl.gz,parquet}}" for stem in ("{,-[0-9]*}", "/*")
)

# An item ID stores the position within the file in these low bits and the file index above them.
_POSITION_BITS = 40
# Masks the bits of `monotonically_increasing_id` that hold the row number within a partition.
_TASK_ROW_MASK = 2**33 - 1
_ARROW_BATCH_ROWS = 1024
_ITEM_SCHEMA = "file_path string, place long, item_json string"


def read_files(
    spark: SparkSession,
    dataset_dir: str,
    languages: Sequence[str] | None = None,
    split: str = DEFAULT_SPLIT,
    layout: Sequence[str] = SHARDS,
) -> DataFrame:
    """Read one split for the given languages (default: all). Only matching files are read.

    Returns one JSON line per item, with a `file_path` relative to `dataset_dir`. Parquet rows are
    serialized using their own file's schema. A corrupt or truncated Parquet file yields only a
    single null line. IDs increase by bytewise path and position in the file, but are not
    consecutive. They depend on Spark's input splits, so cache them if they must match across jobs.
    """
    root = Folder(spark, dataset_dir)
    language_globs = ["*"] if languages is None else list(map(_escape_glob, languages))
    globs = [
        f"{language}/{_escape_glob(split)}{suffix}"
        for language in language_globs
        for suffix in layout
    ]
    names = sorted({name for glob in globs for name in root.find(glob)}, key=str.encode)
    first_ids = [file_index << _POSITION_BITS for file_index in range(len(names))]
    file_lookup = spark.createDataFrame(
        pa.table(
            {
                "file_path": pa.array(names, "string"),
                "first_id": pa.array(first_ids, "int64"),
            }
        )
    )
    parquet_files = [name for name in names if name.endswith(".parquet")]
    text_files = [name for name in names if not name.endswith(".parquet")]
    items = _read_text_lines(spark, root, text_files).union(
        _read_parquet_rows(spark, root, parquet_files)
    )
    return lookup_join(items, file_lookup, ["file_path"]).select(
        (col("first_id") + col("place")).alias("line_id"),
        substring_index("file_path", "/", 1).alias("config"),
        lit(split).alias("split"),
        "item_json",
        "file_path",
    )


def read_split(
    spark: SparkSession,
    dataset_dir: str,
    language: str = DEFAULT_LANGUAGE,
    split: str = DEFAULT_SPLIT,
) -> DataFrame:
    """Read one language's split in `ANY_LAYOUT`. Raises `FileNotFoundError` if no file matches."""
    stem = f"{_escape_glob(language)}/{_escape_glob(split)}"
    if not any(Folder(spark, dataset_dir).find(stem + suffix) for suffix in ANY_LAYOUT):
        raise FileNotFoundError(f"{dataset_dir} has no split {split} of {language}")
    return read_files(spark, dataset_dir, [language], split, ANY_LAYOUT)


def _escape_glob(name: str) -> str:
    """Escape glob metacharacters so that `name` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", name)


def _build_paths(root: Folder, names: Sequence[str]) -> list[str]:
    return [f"{root.path}/{_escape_glob(name)}" for name in names]


def _relative_file_path(root: Folder) -> Column:
    """Return the path of each row's source file, relative to `root`."""
    decoded = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return substr(decoded, lit(len(root.absolute_path()) + 2)).alias("file_path")


def _read_text_lines(
    spark: SparkSession, root: Folder, names: Sequence[str]
) -> DataFrame:
    # Text files have no row index, so add the partition row number to the block's byte offset.
    # A block has more bytes than lines, so its positions never overlap with the next block's.
    # Only a file's last block can share a partition with another block.
    partition_row_index = monotonically_increasing_id().bitwiseAND(_TASK_ROW_MASK)
    return spark.read.text(_build_paths(root, names), lineSep="\n").select(
        _relative_file_path(root),
        (col("_metadata.file_block_start") + partition_row_index).alias("place"),
        make_valid_utf8("value").alias("item_json"),
    )


def _read_parquet_rows(
    spark: SparkSession, root: Folder, names: Sequence[str]
) -> DataFrame:
    """Read Parquet rows as JSON lines, using Arrow to preserve each file's schema.

    Spark's reader applies one schema to all files, which hides missing columns.
    """

    def read_batches(content: bytes) -> Iterator[pa.RecordBatch]:
        return pq.ParquetFile(pa.BufferReader(content)).iter_batches(_ARROW_BATCH_ROWS)

    def to_json_lines(content: bytes) -> Iterator[list[str | None]]:
        try:
            for batch in read_batches(content):
                batch.validate(full=True)
        except (pa.ArrowException, OSError):
            yield [None]
        else:
            for batch in read_batches(content):
                yield [json.dumps(row, default=str) for row in batch.to_pylist()]

    def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            row_offset = 0
            for lines in to_json_lines(file["content"]):
                paths = pa.repeat(file["file_path"], len(lines))
                positions = pa.array(
                    range(row_offset, row_offset + len(lines)), "int64"
                )
                columns = {"file_path": paths, "place": positions}
                yield pa.record_batch(
                    {**columns, "item_json": pa.array(lines, "string")}
                )
                row_offset += len(lines)

    files = spark.read.load(_build_paths(root, names), format="binaryFile")
    # Spark skips zero-byte files. Add them back so they are treated like truncated files.
    empty_paths = pa.table(
        {"file_path": pa.array([n for n in names if not root.size(n)], "string")}
    )
    empty_files = spark.createDataFrame(empty_paths).withColumn("content", lit(b""))
    contents = files.select(_relative_file_path(root), "content").union(empty_files)
    return contents.mapInArrow(parse_files, _ITEM_SCHEMA)
