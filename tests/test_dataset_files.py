"""Test reading downloaded datasets in each file layout, including item ordering."""

import gzip
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tasklane.operators.messages import parse_messages
from tasklane.plans.publishing import publish_files, publish_split
from tasklane.queries.common import build_ingestion
from tasklane.schema import RECORD_FIELDS
from tasklane.sources.dataset_files import read_split
from tests.support.plans import physical_plan
from tests.support.rows import item, prompts_by_task, record


def write(dataset_dir, relative_path, items):
    path = dataset_dir / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    if path.suffix == ".parquet":
        pq.write_table(pa.Table.from_pylist(items), path, row_group_size=7)
    else:
        content = "".join(json.dumps(row) + "\n" for row in items).encode()
        path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def read_published_messages(workspace, dataset_dir):
    dataset_df = read_split(workspace.spark, str(dataset_dir))
    publish_split(dataset_df, workspace.topic(), workspace.rejected_lines())
    return parse_messages(workspace.topic().read()).orderBy("msg_offset")


@pytest.mark.parametrize(
    "names",
    [
        ["test.jsonl"],
        [
            "test-00000-of-00003.jsonl",
            "test-00001-of-00003.jsonl.gz",
            "test-00002-of-00003.jsonl",
        ],
        ["test-00000-of-00002.parquet", "test-00001-of-00002.parquet"],
        ["test/a 1.parquet", "test/b%.parquet"],
    ],
)
def test_preserves_item_order_across_files_and_partitions(
    workspace, tmp_path, configure, names
):
    configure("spark.sql.files.maxPartitionBytes", "5000")
    configure("spark.sql.files.openCostInBytes", "1")
    expected = []
    for name in names:
        task_ids = [f"{name}/{i}" for i in range(20 + 2 * len(expected))]
        write(tmp_path, f"python/{name}", [item(task_id) for task_id in task_ids])
        expected += task_ids
    for unrelated_path in (
        "python/train.jsonl",
        "python/test-hard.jsonl",
        "go/test.jsonl",
    ):
        write(tmp_path, unrelated_path, [item("of another split")])
    rows = read_published_messages(workspace, tmp_path).collect()
    assert [row.task_id for row in rows] == expected
    assert len({row.msg_offset for row in rows}) == len(expected)


@pytest.mark.parametrize("name", ["test.jsonl", "test.parquet"])
def test_jsonl_and_parquet_produce_same_record(spark, workspace, tmp_path, name):
    write(
        tmp_path,
        f"python/{name}",
        [item("é", prompt=None, extra=1, **{"import": "import os"})],
    )
    (row,) = (
        read_published_messages(workspace, tmp_path).select(*RECORD_FIELDS).collect()
    )
    assert row.asDict() == record("é", prompt=None, import_="import os", test_setup="")
    assert "hashpartitioning" not in physical_plan(read_split(spark, str(tmp_path)))


def test_validates_schema_per_shard_and_keeps_latest_version(workspace, tmp_path):
    write(tmp_path, "c++/test.jsonl", [item("a", prompt="first"), {"task_id": "b"}])
    write(
        tmp_path,
        "python/test-[0].parquet",
        [item("a", prompt="second", test_setup=None)],
    )
    write(tmp_path, "python/test-b.parquet", [{"task_id": "a"}])
    write(tmp_path, "python/test.parquet", [item("a", prompt="last")])
    write(tmp_path, "rust/test.jsonl", [item("not asked for")])
    parquet_bytes = (tmp_path / "python/test.parquet").read_bytes()
    (tmp_path / "python/test-cut.parquet").write_bytes(parquet_bytes[:-9])
    (tmp_path / "python/test-empty.parquet").write_bytes(b"")
    ingestion = build_ingestion(workspace, workspace.topic())
    quarantine = workspace.rejected_lines()
    publish_files(
        workspace.spark, str(tmp_path), ingestion.topic, quarantine, ["python", "c++"]
    )
    published_rows = (
        parse_messages(ingestion.topic.read()).orderBy("msg_offset").collect()
    )
    versions = [(row.prompt, row.test_setup) for row in published_rows]
    assert versions == [("first", ""), ("second", None), ("last", "")]
    assert sorted(quarantine.read().select("file_path", "reason").collect()) == [
        ("c++/test.jsonl", "missing_fields"),
        ("python/test-b.parquet", "missing_fields"),
        ("python/test-cut.parquet", "unreadable"),
        ("python/test-empty.parquet", "unreadable"),
    ]
    ingestion.run()
    assert prompts_by_task(ingestion.table.read()) == {"a": "last"}


def test_missing_split_fails_fast(spark, tmp_path):
    write(tmp_path, "python/train.jsonl", [item("a")])
    with pytest.raises(FileNotFoundError, match="no split test of python"):
        read_split(spark, str(tmp_path))
