"""Tests for atomic export overwrites, part file size limits and single-file delivery."""

import csv
import io
import random
from datetime import UTC, datetime
from decimal import Decimal
from functools import partial
from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.event_log import steps
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    get_file_mtimes,
    collect_sorted_tuples,
)
from yardbook.plans.backfill import deliver_all, get_source_paths
from yardbook.plans.datasets import SCHEDULE
from yardbook.plans.requests import ExportRequest
from yardbook.plans.runs import run_export
from yardbook.sources import files
from yardbook.sources.csv_parts import write_csv
from yardbook.sources.delivery_folder import DeliveryFolder
from yardbook.sources.export_folder import ExportFolder
from yardbook.sources.frames import create_local_dataframe

SEASONS = (2023, 2024, 2025)


class SimulatedCrash(BaseException):
    """Raised to simulate the process being killed."""


def games(spark, version, seasons=SEASONS):
    rows = [(season, number, version) for season in seasons for number in range(3)]
    return create_local_dataframe(spark, rows, "season int, number int, edition int")


def export(spark, df, output, kind=ExportFolder):
    return run_export(spark, ExportRequest.of(SCHEDULE, "2022:2025"), df, output, kind)


def read_export_versions(folder):
    """Return each season's export version, asserting the export is complete and single-version."""
    counts_df = (
        folder.read(games(folder.spark, 0).schema).groupBy("season", "edition").count()
    )
    counts = collect_sorted_tuples(counts_df)
    assert [(season, row_count) for season, _, row_count in counts] == [
        (s, 3) for s in SEASONS
    ]
    return [version for _, version, _ in counts]


@pytest.mark.parametrize(
    ("kind", "switch"), [(ExportFolder, "touch"), (DeliveryFolder, "replace")]
)
def test_publish_is_atomic_per_season_on_crash(
    spark, tmp_path, monkeypatch, kind, switch
):
    folder = export(spark, games(spark, 0), tmp_path, kind).folder
    commit, before = getattr(files, switch), read_export_versions(folder)

    def commit_or_crash(call_counter, max_commits, *args):
        if next(call_counter) >= max_commits:
            raise SimulatedCrash
        commit(*args)

    for version, max_commits in enumerate((0, 2, 1), start=1):
        monkeypatch.setattr(
            files, switch, partial(commit_or_crash, count(), max_commits)
        )
        with pytest.raises(SimulatedCrash):
            export(spark, games(spark, version), tmp_path, kind)
        after = read_export_versions(folder)
        assert after.count(version) == max_commits
        assert all(new in (old, version) for old, new in zip(before, after))
        before = after

    monkeypatch.undo()
    assert read_export_versions(
        export(spark, games(spark, 9), tmp_path, kind).folder
    ) == [9, 9, 9]


def test_rerun_preserves_reader_snapshot_and_supports_rollback(spark, tmp_path):
    first_run = export(spark, games(spark, 1), tmp_path / "out [1]")
    folder = first_run.folder
    snapshot_df = first_run.read_back()
    with pytest.raises(FileNotFoundError):
        folder.roll_back("schedule_data_2024.csv")
    export(spark, games(spark, 2).coalesce(1), tmp_path / "out [1]")
    assert set(collect_sorted_tuples(snapshot_df, "edition")) == {(1,)}
    assert read_export_versions(folder.before_reruns()) == [1, 1, 1]

    folder.roll_back("schedule_data_2024.csv")
    assert read_export_versions(folder) == [2, 1, 2]
    export(spark, games(spark, 3, [2024]), tmp_path / "out [1]")
    assert read_export_versions(folder) == [2, 3, 2]
    folder.roll_back("schedule_data_2024.csv")
    assert read_export_versions(folder) == [2, 1, 2]


def test_missing_part_file_falls_back_to_previous_version(spark, tmp_path):
    for version in (1, 2):
        folder = export(spark, games(spark, version), tmp_path).folder
    next(iter(get_file_mtimes(folder.location("schedule_data_2025.csv")))).unlink()
    assert read_export_versions(folder) == [2, 2, 1]


def test_write_empty_replaces_season_with_header_only_export(spark, tmp_path):
    for version in (1, 2):
        folder = export(spark, games(spark, version), tmp_path).folder
    folder.write_empty(games(spark, 0).schema, 2024)
    assert collect_sorted_tuples(folder.manifest(), "season", "records") == [
        (2023, 3),
        (2024, 0),
        (2025, 3),
    ]


@pytest.mark.parametrize("open_files", [0, 64])
def test_part_size_limit_holds_for_long_strings(
    spark, tmp_path, event_log, configure, open_files
):
    configure("spark.sql.maxConcurrentOutputFileWriters", open_files)
    note_expr = "CASE WHEN id BETWEEN 5000 AND 5100 OR id % 997 = 0 THEN repeat('é\"\\n', 1500) END"
    df = spark.range(20_000, numPartitions=1)
    df = df.selectExpr("id", "2025 AS season", f"{note_expr} AS note")
    with event_log.recording() as tag:
        run = export(spark, df, tmp_path, partial(ExportFolder, max_part_bytes=100_000))

    sizes = [part.stat().st_size for part in get_file_mtimes(tmp_path)]
    assert max(sizes) <= 100_000 + 7_600 and len(sizes) <= 2 * sum(sizes) / 100_000
    assert_same_rows(run.read_back().drop("export_name"), df)
    assert "Exchange" not in {
        node["nodeName"] for plan in event_log.plans(tag) for node in steps(plan)
    }


def test_export_avoids_sort_with_default_config(spark, tmp_path, event_log, configure):
    configure("spark.sql.maxConcurrentOutputFileWriters", 0)
    with event_log.recording() as tag:
        folder = export(spark, games(spark, 1), tmp_path).folder
        write_csv(games(spark, 1), tmp_path / "plain")
    assert "Sort" not in {
        node["nodeName"] for plan in event_log.plans(tag) for node in steps(plan)
    }
    assert read_export_versions(folder) == [1, 1, 1]


def test_rerun_with_fewer_parts_removes_stale_part_files(spark, tmp_path):
    part_per_record = partial(ExportFolder, max_part_bytes=1)
    folder = export(
        spark, games(spark, 1).coalesce(1), tmp_path, part_per_record
    ).folder
    assert len(get_file_mtimes(folder.location("schedule_data_2025.csv"))) == 3
    for version, kind in ((2, ExportFolder), (3, part_per_record), (4, ExportFolder)):
        export(spark, games(spark, version).coalesce(1), tmp_path, kind)
        assert read_export_versions(folder) == [version] * 3
    assert (
        read_export_versions(
            export(spark, games(spark, 5).coalesce(1), tmp_path).folder
        )
        == [5] * 3
    )
    assert len(get_file_mtimes(tmp_path)) == 2 * len(SEASONS)


def test_part_size_limit_holds_for_widest_value_of_each_type(spark, tmp_path):
    widest_values = {
        "flag boolean": False,
        "small int": -(2**31),
        "large bigint": -(2**63),
        "ratio double": -2.2250738585072014e-308,
        "exact decimal(38,38)": Decimal("-0." + "9" * 38),
        "at timestamp": datetime(2024, 11, 3, 5, 30, 0, 123456, tzinfo=UTC),
        "`odd.name` string": '"' * 9,
        "raw binary": b"123456789",
    }
    for i, (schema, value) in enumerate(widest_values.items()):
        df = create_local_dataframe(spark, [(value,)] * 500, schema).coalesce(1)
        write_csv(df, tmp_path / str(i), max_part_bytes=2000)
        parts = [
            p.read_bytes().splitlines(True)[1:] for p in tmp_path.glob(f"{i}/*.csv")
        ]
        assert sum(map(len, parts)) == 500
        assert all(sum(map(len, records[1:])) <= 2000 for records in parts), schema


def test_delivered_file_has_single_header_and_preserves_values(spark, tmp_path):
    rng, chars = random.Random(1), [
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "\0",
        "#",
        "é",
        "x",
    ]
    texts = ["".join(rng.choices(chars, k=rng.randrange(6))) for _ in range(2000)]
    timestamp = datetime(2024, 11, 3, 5, 30, 0, 123456, tzinfo=UTC)
    rows = [
        {"a, b": text, "season": 2025, "at": timestamp, "last": text}
        for text in [*texts, None]
    ]
    df = make_df(spark, rows, "`a, b` string, season int, at timestamp, last string")
    run = export(spark, df, tmp_path, DeliveryFolder)

    assert [
        path.name for path in (tmp_path / "schedule_data").iterdir()
    ] == run.folder.names()
    content = (
        (tmp_path / "schedule_data" / "schedule_data_2025.csv").read_bytes().decode()
    )
    header, *records = csv.reader(io.StringIO(content, newline=""))
    assert header == df.columns
    iso_timestamp = "2024-11-03T05:30:00.123456Z"
    assert sorted(records) == sorted(
        [text, "2025", iso_timestamp, text] for text in [*texts, "NA"]
    )
    assert_same_rows(run.read_back().drop("export_name"), df)


def test_delivery_to_mounted_path_survives_task_retry(spark, tmp_path, mounted):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    export(spark, games(spark, 1), mounted, DeliveryFolder)
    df = games(spark, 2, [2023, 2025]).coalesce(2)
    df = df.mapInArrow(fail_first_attempt, df.schema)
    run = export(spark, df, mounted, DeliveryFolder)
    assert run.records == {2023: 3, 2025: 3} and read_export_versions(run.folder) == [
        2,
        1,
        2,
    ]
    assert collect_sorted_tuples(run.folder.sizes(), "location", "size_bytes") == [
        (f"{mounted}/schedule_data/{path.name}", path.stat().st_size)
        for path in sorted(get_file_mtimes(tmp_path))
    ]


def test_rename_with_overwrite_replaces_existing_file(spark, tmp_path):
    for name in ("old", "new"):
        (tmp_path / name).write_text(name)
    (file_system, source), (_, target) = (
        files.resolve_hadoop_path(spark, tmp_path / n) for n in ("new", "old")
    )
    files._rename_with_overwrite(spark, file_system, source, target)
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("old", "new")
    ]


def test_deliver_all_reports_record_counts_and_failures(spark, rough_dir, tmp_path):
    sources = get_source_paths(rough_dir) | {"rosters": tmp_path / "absent"}
    report_df = deliver_all(spark, sources, tmp_path)
    counts_sql = """
        SELECT (SELECT count(*) FROM schedules WHERE season = 2025),
               count(DISTINCT player_id), count(DISTINCT (week, player_id))
        FROM plays WHERE season = 2025 AND season_type = 'REG' AND player_id IS NOT NULL
    """
    schedule_count, season_count, weekly_count = (
        run_sql(counts_sql, rough_dir).to_pylist()[0].values()
    )
    actual_df = report_df.withColumn(
        "error", F.contains("error", F.lit("PATH_NOT_FOUND"))
    )
    assert collect_sorted_tuples(actual_df) == [
        ("roster_data/roster_data_2025.csv", 2025, "failed", 0, True),
        ("schedule_data/schedule_data_2025.csv", 2025, "written", schedule_count, None),
        ("season_stats/season_data_2025_REG.csv", 2025, "written", season_count, None),
        ("weekly_stats/weekly_data_2025_REG.csv", 2025, "written", weekly_count, None),
    ]
