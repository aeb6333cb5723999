"""Test that table updates are atomic and never lose files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from spendloom.operators.frames import create_small_dataframe
from spendloom.storage.files import Folder
from spendloom.storage.scratch import materialize, create_scratch_folder
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, "part string, n int")


def test_failed_write_leaves_table_unchanged(spark, warehouse, rows):
    table = warehouse.table("gold.t").replace(rows(("a", 1)), {"step": 1})
    failing_df = spark.range(100).selectExpr(
        "'a' AS part", "if(id < 99, 1, raise_error('lost')) AS n"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, {"step": 2})
    assert table.progress("step") == 1
    assert_same_rows(table.read(), [("a", 1)])


def test_draft_is_invisible_until_published_and_readers_keep_their_snapshot(
    warehouse, rows
):
    table = warehouse.table("gold.t").replace(rows(("a", 1)))
    draft = table.draft(rows(("b", 2)))
    snapshot_df = table.read()
    table.publish(draft)
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(table.read(), [("b", 2)])


def test_replace_partitions_can_empty_a_partition(warehouse, rows):
    table = warehouse.table("gold.t", "part").replace(
        rows(("a", 1), ("b", 2), ("c", 3), (None, 4))
    )
    table.replace_partitions(rows(("a", 9)), ["a", "b"])
    assert_same_rows(table.read(), [("a", 9), ("c", 3), (None, 4)])


def test_empty_table_preserves_schema(warehouse, rows):
    stored_df = warehouse.table("gold.t", "part").replace(rows()).read()
    assert (stored_df.dtypes, stored_df.count()) == (
        [("part", "string"), ("n", "int")],
        0,
    )


def test_append_evolves_schema_with_new_column(warehouse, rows):
    table = warehouse.table("gold.t").append(rows(("a", 1)))
    table.append(rows(("b", 2)).selectExpr("*", "'west' AS zone"))
    assert_same_rows(table.read(), [("a", 1, None), ("b", 2, "west")])


def test_append_rejects_mismatched_partitioning_or_column_type(warehouse, rows):
    table = warehouse.table("gold.t").replace(rows(("a", 1)))
    with pytest.raises(ValueError, match="divided by"):
        warehouse.table("gold.t", "part").append(rows(("b", 2)))
    with pytest.raises(ValueError, match="column n"):
        table.append(rows(("b", 2)).selectExpr("part", "'two' AS n"))
    assert_same_rows(table.read(), [("a", 1)])


def test_unused_folders_are_listed_but_not_deleted(warehouse, rows):
    table = warehouse.table("gold.t")
    initial_files = table.replace(rows(("a", 1))).read().inputFiles()
    table.replace(rows(("b", 2))).append(rows(("c", 3)))
    (unused_dir,) = table.unused_folders(keep_versions=1)
    assert Path(unused_dir).exists() and all(
        unused_dir in path for path in initial_files
    )
    assert table.unused_folders(keep_versions=3) == []


def test_compaction_preserves_rows_partitioning_and_progress(warehouse, rows):
    for batch in range(3):
        warehouse.table("gold.t", "part").append(rows(("a", batch)), {"batch": batch})
    table = warehouse.table("gold.t").compact()
    (file,) = table.read().inputFiles()
    assert "part=a" in file and table.progress("batch") == 2
    assert_same_rows(table.read(), [("a", 0), ("a", 1), ("a", 2)])


def test_table_resolves_latest_of_many_versions(warehouse, rows):
    writer = warehouse.table("gold.t")
    draft = writer.draft(rows(("a", 1)))
    for version in range(40):
        writer.publish(draft, progress={"number": version})
        assert warehouse.table("gold.t").progress("number") == version


def test_pointer_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_reading_unbuilt_table_raises_clear_error(warehouse):
    with pytest.raises(FileNotFoundError, match="has not been built"):
        warehouse.read("gold.t")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=cluster_context, conf={}), "rows"
        )


def test_scratch_files_are_written_to_checkpoint_dir(spark, rows):
    file, *_ = materialize(rows(("a", 1))).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file
