"""Tests that tables are plain Parquet and recover from failed writes, and that intermediate data uses shared storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest

from skygap.schemas import ENCOUNTER_SCHEMA
from skygap.storage import folders
from skygap.storage.table import BUCKET, Table
from tests.builders import frame, values
from tests.faults import SimulatedCrash

FIRST, SECOND = date(2017, 1, 1), date(2017, 1, 2)
ROW_SCHEMA = "day date, n int"
STORED_ROWS = {(FIRST, 1), (SECOND, 2), (None, 3)}


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ["day"])
    table.append(frame(spark, ROW_SCHEMA, STORED_ROWS))
    return table


def read_n_values(table):
    """Return the sorted values of column ``n``, asserting that a plain Parquet read matches ``Table.read``."""
    n_values = sorted(values(table.read(), "n"))
    assert sorted(values(table.spark.read.parquet(table.path), "n")) == n_values
    return n_values


def test_labelled_append_is_idempotent(spark, table):
    for _ in range(2):
        table.append(frame(spark, ROW_SCHEMA, [(FIRST, 4)]), "monday")
    assert read_n_values(table) == [1, 2, 3, 4]
    assert sorted(values(table.read([FIRST, None]), "n")) == [1, 3, 4]
    assert table.has("monday") and not table.has("tuesday")


def test_replace_partitions_does_not_rewrite_other_partitions(spark, table):
    untouched_files = table.read([SECOND]).inputFiles()
    for _ in range(2):
        table.replace_partitions(frame(spark, ROW_SCHEMA, [(FIRST, 9)]), [FIRST, None])
    assert read_n_values(table) == [2, 9]
    assert table.read([SECOND]).inputFiles() == untouched_files


def test_replaced_data_is_deleted_only_by_the_run_that_wrote_it(spark, table):
    for min_n in (2, 3):
        table.replace(table.read().filter(f"n >= {min_n}"))
    assert read_n_values(table) == [3]
    (backup_path,) = table.replaced_paths()
    assert sorted(values(spark.read.parquet(backup_path), "n")) == [1, 2, 3]


def test_failed_write_is_not_committed(spark, table):
    def failing_check(_staged_df):
        raise RuntimeError("refused")

    with pytest.raises(Exception, match="lost"):
        table.replace(
            table.read().selectExpr("day", "if(n = 2, raise_error('lost'), n) AS n"),
            "failed",
        )
    with pytest.raises(RuntimeError, match="refused"):
        table.replace(table.read().limit(1), check=failing_check)
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(frame(spark, ROW_SCHEMA, [(SECOND, 9)]), [FIRST])
    with pytest.raises(ValueError, match="do not fit"):
        table.append(frame(spark, "day date, n string", [(FIRST, "9")]))
    assert read_n_values(table) == [1, 2, 3] and not table.has("failed")


@pytest.mark.parametrize("renames", [1, 2, 3, 5])
def test_next_writer_completes_commit_interrupted_between_renames(
    spark, table, renames
):
    original_rename = folders.SharedPath.rename
    remaining_renames = iter(range(renames))

    def rename_or_crash(path, target):
        if next(remaining_renames, None) is None:
            raise SimulatedCrash
        original_rename(path, target)

    with patch.object(folders.SharedPath, "rename", rename_or_crash), pytest.raises(
        SimulatedCrash
    ):
        table.replace_partitions(
            frame(spark, ROW_SCHEMA, [(FIRST, 8), (SECOND, 9)]), [FIRST, SECOND], "cut"
        )
    Table(spark, table.path, ["day"]).finish_changes()
    assert read_n_values(table) == [3, 8, 9] and table.has("cut")


def test_empty_table_preserves_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create_if_absent(ENCOUNTER_SCHEMA)
    assert (table.read().schema, table.read().count()) == (ENCOUNTER_SCHEMA, 0)


def test_upsert_keeps_latest_row_per_key_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "table"), [BUCKET])
    expected = {}
    for batch_index, keys in enumerate(["abcdef", "bg", "a"]):
        files_before = set(table.read().inputFiles()) if batch_index else set()
        updates = dict.fromkeys(keys, batch_index)
        table.upsert(frame(spark, "key string, n int", updates.items()), ["key"])
        expected |= updates
        assert sorted(values(spark.read.parquet(table.path), "key", "n")) == sorted(
            expected.items()
        )
    assert len(files_before) > 1 == len(files_before - set(table.read().inputFiles()))
    assert table.replaced_paths() == []


def test_intermediate_results_are_written_under_checkpoint_root(spark):
    checkpoint_root = Path(urlparse(folders.get_checkpoint_root(spark)).path)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    checkpoints_before = set(checkpoint_dir.iterdir())
    checkpointed_df = folders.checkpoint(spark.range(3))
    assert (
        checkpoint_dir.is_relative_to(checkpoint_root)
        and set(checkpoint_dir.iterdir()) - checkpoints_before
    )
    assert values(checkpointed_df, "id") == [0, 1, 2]
    assert all(
        str(checkpoint_root) in file
        for file in folders.materialize(spark.range(3), "test").inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.example:7077", "local-cluster[2,1,1024]"]
)
def test_checkpoint_root_does_not_fall_back_to_temp_dir_on_cluster(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_SETTING):
        folders.get_checkpoint_root(stub_session)
