import csv
import io
import random
from math import inf, nan

import pytest

from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_df,
    get_executed_plan,
    make_play,
    run_sql,
    get_file_mtimes,
    collect_sorted_tuples,
)
from yardbook.operators.player_stats import season_stats, weekly_stats
from yardbook.plans.backfill import ResumableBackfill, export_all
from yardbook.plans.datasets import WEEKLY_STATS
from yardbook.plans.inventory import query_output_manifest
from yardbook.plans.requests import ExportRequest
from yardbook.sources.csv_format import csv_writer
from yardbook.sources.schemas import PLAYS
from yardbook.sources.seasons import (
    DataFrameSource,
    land_seasons,
    open_source,
    scan_seasons,
)


def make_plays_df(spark, players_per_season, **overrides):
    rows = [
        make_play(season * 100 + i, season=season, player_id=f"p{i}", **overrides)
        for season, num_players in players_per_season.items()
        for i in range(num_players)
    ]
    return make_df(spark, rows, PLAYS)


def get_statuses(run):
    return [(outcome.status, outcome.records) for outcome in run.outcomes()]


def stored_records(run):
    return dict(collect_sorted_tuples(run.folder.manifest(), "export_name", "records"))


def test_missing_input_does_not_block_other_datasets(spark, tmp_path):
    plays_df = make_plays_df(spark, {2024: 2})
    sources = {
        "plays": plays_df,
        "rosters": tmp_path / "absent",
        "schedules": "nowhere://games",
    }
    runs = export_all(spark, sources, tmp_path, 2024)
    assert [run.outcome(2024).status for run in runs] == [
        "written",
        "written",
        "failed",
        "failed",
    ]


def test_csv_season_partitions_are_read_with_their_own_headers(spark, tmp_path):
    plays_df = make_plays_df(spark, {2022: 1, 2023: 2, 2024: 3})
    reordered_df = plays_df.filter("season = 2024").select(plays_df.columns[::-1])
    for df, compression in (
        (plays_df.filter("season < 2024"), "none"),
        (reordered_df, "gzip"),
    ):
        writer = csv_writer(df).partitionBy("season").option("compression", compression)
        writer.save(str(tmp_path), mode="append")

    scanned_df = scan_seasons(
        spark, open_source(spark, tmp_path, csv_types=PLAYS), "2023:2024"
    )
    assert_same_rows(
        scanned_df.select(plays_df.columns), plays_df.filter("season >= 2023")
    )


def test_season_stats_prunes_partitions_and_columns_and_pushes_down_filters(
    spark, tmp_path, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    land_seasons(make_plays_df(spark, {2023: 2, 2024: 3}), tmp_path)
    stats_df = season_stats(scan_seasons(spark, tmp_path, 2024))

    assert all("landed_season=2024" in path for path in stats_df.inputFiles())
    plan = get_executed_plan(stats_df)
    assert "EqualTo(season_type,REG)" in plan.partition("PushedFilters")[2]
    assert "note" not in plan.partition("ReadSchema")[2]
    assert "partial_" in plan and "Python" not in plan


def test_manifest_counts_the_records_of_every_run(spark, rough_dir):
    manifest_df = query_output_manifest(spark, rough_dir)
    expected = run_sql(
        "SELECT season, count(*) AS records FROM rosters GROUP BY 1", rough_dir
    )
    assert_same_rows(manifest_df.select("season", "records"), expected)
    for export in collect_dicts(manifest_df):
        assert export["size_mb"] == round(export["size_bytes"] / 1024**2, 2) > 0


class SimulatedCrash(BaseException):
    """Simulates the process being killed."""


class CrashingSource(DataFrameSource):
    def load(self, seasons):
        if 2023 in seasons:
            raise SimulatedCrash
        return super().load(seasons)


def test_resumed_backfill_reprocesses_only_unfinished_seasons(spark, tmp_path):
    plays_df = make_plays_df(spark, {2021: 1, 2023: 3, 2024: 4})
    backfill = ResumableBackfill(
        spark, ExportRequest.of(WEEKLY_STATS, "2021:2024"), tmp_path
    )
    with pytest.raises(SimulatedCrash):
        backfill.run(CrashingSource(lambda: plays_df), seasons_per_step=2)
    partial_export_path = backfill.folder.location("weekly_data_2023_REG.csv")
    csv_writer(weekly_stats(make_plays_df(spark, {2023: 1}))).save(partial_export_path)
    assert (
        backfill.finished_exports()
        == backfill.folder.names()
        == ["weekly_data_2021_REG.csv"]
    )
    assert backfill.folder.unfinished() == ["weekly_data_2023_REG.csv"]
    assert collect_sorted_tuples(backfill.folder.manifest(), "season", "records") == [
        (2021, 1)
    ]
    mtimes_before = get_file_mtimes(
        backfill.folder.location("weekly_data_2021_REG.csv")
    )

    run = backfill.run(plays_df, seasons_per_step=2)
    assert (
        get_file_mtimes(backfill.folder.location("weekly_data_2021_REG.csv"))
        == mtimes_before
    )
    assert collect_sorted_tuples(
        backfill.progress(), "season", "records", "attempt"
    ) == [
        (2021, 1, 1),
        (2022, 0, 1),
        (2023, 3, 2),
        (2024, 4, 2),
    ]
    assert_same_rows(run.read_back().drop("export_name"), weekly_stats(plays_df))


def test_backfill_retries_failed_season(spark, tmp_path):
    plays_df = make_plays_df(spark, {2024: 2})
    backfill = ResumableBackfill(spark, ExportRequest.of(WEEKLY_STATS, 2024), tmp_path)
    assert get_statuses(backfill.run(plays_df.drop("yards"))) == [("failed", 0)]
    assert get_statuses(backfill.run(plays_df)) == [("written", 2)]
