"""An append-only Parquet directory that backs every sink in the library."""

from __future__ import annotations

import logging
import re
import time
import uuid
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from tasklane.schema import VALUE_FIELDS
from tasklane.sources.files import Folder

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

SEGMENT = "segment"
MAX_SEGMENTS = 8
# How long an in-flight query can keep reading segments after they have been replaced.
READER_GRACE_SECONDS = 24 * 3600
RETIRED_DIR = "_retired"
_REWRITE_PREFIX = "rewrite-"
_SUCCESS_MARKER = "_SUCCESS"
_REPLACES = "_REPLACES"
_UNIQUE_SUFFIX_PATTERN = re.compile("-[0-9a-f]{32}.*")

WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    # For JSON text, zstd uses half the space of the default codec and is no slower.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    # Records compress so well that a default-sized row group would expand to 1 GB in one task.
    "parquet.block.size": 16 * 2**20,
    # Dictionaries and statistics on long text columns slow down writes and don't help any filter.
    **{
        f"parquet.{feature}#{column}": False
        for feature in ("enable.dictionary", "column.statistics.enabled")
        for column in (*VALUE_FIELDS, "msg_value")
    },
}


class Segments(NamedTuple):
    """Names of the live (visible to readers) and retired (replaced by a rewrite) segments."""

    live: list[str]
    retired: list[str]


class ParquetLog:
    """An append-only log with a fixed schema and one subdirectory (segment) per write.

    Writers never share a segment, so concurrent appends are safe. Readers skip a segment until it
    has a success marker, so partial writes are never visible. Nothing is overwritten or deleted.
    Segments replaced more than `READER_GRACE_SECONDS` ago are moved to the `RETIRED_DIR`
    subdirectory, so listing the log does not slow down over time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def append(
        self, df: DataFrame, once_per: str | None = None, suffix: str = ""
    ) -> str:
        """Write `df` as a new segment and return its name, which ends in `suffix`.

        `once_per` is an idempotency key: if a write with the same key has completed, its segment
        is returned and nothing is written. This makes it safe to replay a micro-batch.
        """
        if once_per is not None and (segment := self.completed_segment(once_per)):
            return segment
        return self._write(df, once_per or "write", suffix)

    def completed_segment(self, once_per: str) -> str | None:
        """Return the committed segment, live or retired, for an idempotency key, or None."""
        for segment in self._find(f"{once_per}-*"):
            if self._folder.has(_success_marker_path(segment)):
                return segment
        for archived_path in self._folder.find(f"{RETIRED_DIR}/{once_per}/*"):
            return archived_path.rpartition("/")[2]
        return None

    def read(self, segments: Sequence[str] | None = None) -> DataFrame:
        """Read the given segments, or all currently live segments by default."""
        segments = self.segments().live if segments is None else segments
        if not segments:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *map(self.segment_path, segments)
        )

    def rewrite(
        self,
        transform: Transform,
        suffix: str = "",
        segments: Sequence[str] | None = None,
    ) -> None:
        """Apply `transform` to `segments` (default: all live) and replace them with one segment.

        Readers switch atomically when the manifest listing the replaced segments appears.
        Concurrent appends are unaffected. Concurrent rewrites both take effect, so a log whose
        readers cannot tolerate duplicate rows must have a single writer.
        """
        self._shelve()
        live, retired = self.segments()
        to_replace = live if segments is None else segments
        if to_replace:
            new_segment = self._write(
                transform(self.read(to_replace)),
                f"{_REWRITE_PREFIX}{time.time_ns()}",
                suffix,
            )
            self._folder.write(
                _success_marker_path(new_segment),
                "\n".join([*retired, *to_replace]).encode(),
            )

    def tidy(self, transform: Transform) -> bool:
        """Compact small segments if over `MAX_SEGMENTS` are live; return whether any were merged.

        A segment larger than all smaller ones combined is skipped, so the cost scales with the
        amount of appended data rather than the size of the log.
        """
        live = self.segments().live
        if len(live) <= MAX_SEGMENTS:
            return False
        sizes = {segment: self._folder.size(f"{SEGMENT}={segment}") for segment in live}
        candidates = sorted(live, key=sizes.get)
        while candidates and sizes[candidates[-1]] > sum(
            map(sizes.get, candidates[:-1])
        ):
            candidates.pop()
        self.rewrite(transform, segments=candidates)
        return bool(candidates)

    def segments(self) -> Segments:
        """Return the current live and retired segments from a single directory listing."""
        committed, retired = set(), set()
        all_segments = self._find("*")
        # The latest rewrite's manifest lists all earlier retired segments, so they can be skipped.
        for segment in sorted(
            all_segments, key=lambda name: (_is_rewrite(name), name), reverse=True
        ):
            if segment not in retired and self._folder.has(
                _success_marker_path(segment)
            ):
                committed.add(segment)
                if _is_rewrite(segment):
                    retired.update(
                        self._folder.read(_success_marker_path(segment))
                        .decode()
                        .split()
                    )
        return Segments(
            sorted(committed - retired), sorted(retired.intersection(all_segments))
        )

    def segment_path(self, segment: str) -> str:
        """Return the path of a segment's directory."""
        return f"{self.path}/{SEGMENT}={segment}"

    def _write(self, df: DataFrame, prefix: str, suffix: str) -> str:
        segment = f"{prefix}-{uuid.uuid4().hex}{suffix}"
        write_rows(df.select(*self.schema.names), self.segment_path(segment))
        return segment

    def _shelve(self) -> None:
        """Move retired segments past their grace period to `RETIRED_DIR`, grouped by write key."""
        cutoff = time.time() - READER_GRACE_SECONDS
        manifests = self._folder.find(_success_marker_path(f"{_REWRITE_PREFIX}*"))
        expired = list(
            takewhile(lambda path: self._folder.modified_at(path) <= cutoff, manifests)
        )
        retired = self._folder.read(expired[-1]).decode().split() if expired else []
        for segment in set(retired).intersection(self._find("*")):
            key = _UNIQUE_SUFFIX_PATTERN.sub("", segment)
            self._folder.create(f"{RETIRED_DIR}/{key}")
            self._folder.rename(
                f"{SEGMENT}={segment}",
                f"{RETIRED_DIR}/{key}/{segment}",
                missing_ok=True,
            )

    def _find(self, pattern: str) -> list[str]:
        return [
            name.partition("=")[2] for name in self._folder.find(f"{SEGMENT}={pattern}")
        ]


def write_rows(df: DataFrame, path: str) -> None:
    """Write `df` to a new Parquet directory and log the row count observed during the write."""
    metrics = Observation()
    df.observe(metrics, count("*").alias("rows")).write.options(
        **WRITE_OPTIONS
    ).parquet(path)
    if logger.isEnabledFor(logging.INFO):
        logger.info("Wrote %d rows to %s", metrics.get.get("rows", 0), path)


def _is_rewrite(segment: str) -> bool:
    return segment.startswith(_REWRITE_PREFIX)


def _success_marker_path(segment: str) -> str:
    """Return the relative path of the file that marks a segment as committed."""
    return (
        f"{SEGMENT}={segment}/{_REPLACES if _is_rewrite(segment) else _SUCCESS_MARKER}"
    )
