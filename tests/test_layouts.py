"""Tests for tables stored as directories of files with different schemas."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import make_df, make_game, make_play, collect_sorted_tuples
from yardbook.operators.cleaning import query_roster_projection
from yardbook.operators.player_stats import (
    query_player_season_stats,
    query_player_weekly_stats,
)
from yardbook.plans.backfill import export_all, get_source_paths
from yardbook.sources.schemas import PLAYS, ROSTER_EXPORT, SCHEDULES, MissingColumns
from yardbook.sources.seasons import (
    query_plays_scan,
    query_roster_scan,
    query_schedule_scan,
    scan_with_schema_check,
)
from yardbook.sources.tables import read_table
from yardbook.upkeep.ingest import validate_plays

SEASONS = (2022, 2023, 2024)


def write_file(path, rows, schema, excluded_columns=()):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)).drop_columns(
            excluded_columns
        ),
        path,
    )


def write_season_files(folder, row_factory, schema, missing_columns):
    for season in SEASONS:
        path = folder / f"part {season} [é].parquet"
        write_file(path, [row_factory(season)], schema, missing_columns.get(season, []))
    return folder


def play_of(season):
    return make_play(season, season=season)


def get_statuses(run):
    return [outcome.status for outcome in run.outcomes()]


def test_ingest_rejects_table_with_column_missing_from_one_file(spark, tmp_path):
    plays_dir = write_season_files(tmp_path, play_of, PLAYS, {2024: ["yards"]})
    with pytest.raises(MissingColumns, match="yards"):
        validate_plays(
            scan_with_schema_check(spark, str(plays_dir)), make_df(spark, [], SCHEDULES)
        )


@pytest.mark.parametrize(
    "query", [query_player_season_stats, query_player_weekly_stats]
)
def test_player_stats_reject_file_missing_required_column(spark, tmp_path, query):
    write_season_files(
        tmp_path / "a" / "plays.parquet", play_of, PLAYS, {2024: ["yards"]}
    )
    with pytest.raises(AnalysisException, match="`yards` cannot be resolved"):
        query(spark, str(tmp_path / "a"))
    write_season_files(
        tmp_path / "b" / "plays.parquet", play_of, PLAYS, {2024: ["note"]}
    )
    assert (
        collect_sorted_tuples(query(spark, str(tmp_path / "b")), "rush_yards")
        == [(4,)] * 3
    )


def test_roster_projection_rejects_file_missing_export_column(spark, tmp_path):
    rosters_dir = tmp_path / "rosters.parquet"
    missing_columns = {2024: ["gsis_id"]}
    write_season_files(
        rosters_dir, lambda season: {"season": season}, ROSTER_EXPORT, missing_columns
    )
    with pytest.raises(MissingColumns, match="gsis_id"):
        query_roster_projection(spark, str(tmp_path))


def test_scans_and_exports_support_spark_only_paths(spark, tmp_path, mounted):
    table_specs = {
        "plays": (play_of, PLAYS, {2022: ["note"]}),
        "rosters": (
            lambda season: {"season": season},
            ROSTER_EXPORT,
            {2023: ["gsis_id"]},
        ),
        "schedules": (
            lambda season: make_game("A", "B", season=season),
            SCHEDULES,
            {2024: ["roof"]},
        ),
    }
    for name, spec in table_specs.items():
        write_season_files(tmp_path / f"{name}.parquet", *spec)

    for query in (query_plays_scan, query_roster_scan, query_schedule_scan):
        assert collect_sorted_tuples(query(spark, mounted), "season") == [
            (season,) for season in SEASONS
        ]
    runs = export_all(spark, get_source_paths(mounted), f"{mounted}/out", "2022:2024")
    assert [list(run.errors) for run in runs] == [[], [], [2023], []]
    for run in runs:
        assert collect_sorted_tuples(run.folder.manifest(), "season") == [
            (s,) for s in sorted(run.records)
        ]
