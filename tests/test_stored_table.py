from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples
from yardbook.sources.failures import DATA_ERRORS
from yardbook.sources.frames import create_local_dataframe
from yardbook.sources.journal import Journal
from yardbook.sources.scratch import (
    CHECKPOINT_SETTING,
    IterationCheckpointer,
    create_scratch_folder,
)
from yardbook.sources.stored_table import RETAINED_COMMITS, LoadBatch, StoredTable


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path)


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(
        spark, values, "season int, key string, amount bigint"
    )


def add_up(rows):
    return rows.groupBy("season", "key").agg(F.sum("amount").alias("amount"))


def test_merge_rewrites_only_affected_partitions(table, rows):
    table.overwrite(rows((2023, "a", 1), (2024, "a", 2)))
    unchanged_folders = table.folders(2023)
    replaced_folders = table.folders(2024)
    table.merge(rows((2024, "a", 5), (2025, "b", 7)), add_up)

    assert collect_sorted_tuples(table.read()) == [
        (2023, "a", 1),
        (2024, "a", 7),
        (2025, "b", 7),
    ]
    assert table.folders(2023) == unchanged_folders
    assert table.unused_folders() == replaced_folders


def test_repeated_merges_keep_folder_count_bounded(table, rows, tmp_path, monkeypatch):
    table.overwrite(rows((2024, "a", 0)))
    previous_run_folders = table.folders(2024)
    monkeypatch.setattr("yardbook.sources.stored_table._written_here", {})
    table.append_new(
        rows((2023, "b", 1), (2024, "b", 1)), ["key"], LoadBatch("other feed")
    )
    for batch_id in range(20):
        table.merge(rows((2024, "a", 1)), add_up, LoadBatch("feed", batch_id))

    assert collect_sorted_tuples(table.read()) == [
        (2023, "b", 1),
        (2024, "a", 20),
        (2024, "b", 1),
    ]
    assert len(list((tmp_path / "data").iterdir())) == RETAINED_COMMITS + 3
    assert set(previous_run_folders) < set(table.unused_folders())
    assert table.append_new(rows(), ["key"], LoadBatch("other feed")).count() == 2


def test_merge_is_idempotent_per_batch(table, rows):
    for batch in (
        LoadBatch("feed", 0),
        LoadBatch("feed", 1),
        LoadBatch("feed", 1),
        LoadBatch("file"),
        LoadBatch("feed", 0),
    ):
        table.merge(rows((2024, "a", 1)), add_up, batch)
    assert collect_sorted_tuples(table.read()) == [(2024, "a", 3)]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(table, rows):
    table.overwrite(rows((2024, "a", 1)))
    failing_expr = F.when(F.col("amount") > 0, F.raise_error("stopped")).cast("bigint")
    with pytest.raises(DATA_ERRORS):
        table.merge(
            rows((2024, "a", 2)),
            lambda df: df.withColumn("amount", failing_expr),
            LoadBatch("x"),
        )
    assert collect_sorted_tuples(table.read()) == [(2024, "a", 1)]

    table.merge(rows((2024, "a", 2)), add_up, LoadBatch("x"))
    assert collect_sorted_tuples(table.read()) == [(2024, "a", 3)]


def test_replace_with_empty_dataframe_clears_partition(table, rows):
    table.overwrite(rows((2023, "a", 1), (2024, "a", 2)))
    table.replace(rows(), [2024])
    assert collect_sorted_tuples(table.read()) == [(2023, "a", 1)]
    assert table.read([2024]).dtypes == rows().dtypes


def test_append_new_deduplicates_and_returns_same_rows_on_replay(table, rows):
    table.append_new(
        rows((2024, "a", 1), (2024, "a", 1)), ["key"], LoadBatch("feed", 0)
    )
    for _ in range(2):
        appended_df = table.append_new(
            rows((2024, "a", 1), (2024, "b", 2)), ["key"], LoadBatch("feed", 1)
        )
        assert collect_sorted_tuples(appended_df) == [(2024, "b", 2)]
    assert table.append_new(rows(), ["key"], LoadBatch("feed", 2)).isEmpty()
    assert collect_sorted_tuples(table.read()) == [(2024, "a", 1), (2024, "b", 2)]


def test_repeated_appends_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr("yardbook.sources.stored_table.FOLDERS_PER_GENERATION", 3)
    for batch_id in range(7):
        batch_df = rows((2024, str(batch_id), 1), (2024, "x", 1))
        table.append_new(batch_df, ["key"], LoadBatch("feed", batch_id))
    assert len(table.folders(2024)) == 3
    assert collect_sorted_tuples(table.read(), "key") == [(key,) for key in "0123456x"]


def test_journal_returns_latest_entry(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    assert journal.latest() is None
    for version in range(1, 20):
        assert journal.add(-version) == version
        assert journal.latest() == -version


def test_journal_detects_write_conflict(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    journal.add("first", 1)
    with pytest.raises(FileExistsError):
        journal.add("second", 1)
    assert journal.entries() == ["first"]


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark)
    first_df = checkpointer.save(spark.range(2))
    first_files = [Path(uri.removeprefix("file:")) for uri in first_df.inputFiles()]
    assert all(path.exists() for path in first_files)

    assert collect_sorted_tuples(
        checkpointer.save(first_df.selectExpr("id + 1 AS id"))
    ) == [(1,), (2,)]
    assert not any(path.exists() for path in first_files)
