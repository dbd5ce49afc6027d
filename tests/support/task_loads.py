"""Run queries with Spark event logging enabled and measure shuffle reads per task."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

from tasklane.queries.index import QUERIES
from tasklane.session import CHECKPOINT_DIR_SETTING, build_session

_QUERY_PROPERTY = "tasklane.query"


def measure_max_task_shuffle_rows(
    names: Sequence[str], data_dir: str, tmp_dir: Path
) -> Counter:
    """Return the maximum number of shuffle records read by a single task for each query."""
    event_log_dir = tmp_dir / "events"
    event_log_dir.mkdir()
    # Event logging cannot be enabled on a running session, and a process has only one session.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(
            _run_queries, names, data_dir, event_log_dir, tmp_dir / "shared"
        ).result()
    query_by_stage, max_shuffle_rows = {}, Counter()
    with next(event_log_dir.glob("local-*")).open(encoding="utf-8") as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerJobStart":
                name = event["Properties"][_QUERY_PROPERTY]
                query_by_stage |= dict.fromkeys(event["Stage IDs"], name)
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                name = query_by_stage[event["Stage ID"]]
                rows_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                max_shuffle_rows[name] = max(max_shuffle_rows[name], rows_read)
    return max_shuffle_rows


def _run_queries(
    names: Sequence[str], data_dir: str, events: Path, shared: Path
) -> None:
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(events),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Simulate large inputs by disabling partition coalescing and automatic broadcast joins.
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with build_session(
        "tasklane-loads", "local[*]", spark_conf, log_level="OFF"
    ) as spark:
        if not spark.conf.get(CHECKPOINT_DIR_SETTING, None):
            spark.sparkContext.setCheckpointDir(str(shared))
        for name in names:
            spark.sparkContext.setLocalProperty(_QUERY_PROPERTY, name)
            QUERIES[name](spark, data_dir).write.save(format="noop", mode="append")
