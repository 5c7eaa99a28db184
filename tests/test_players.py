"""Tests for player reports that have no exact SQL equivalent."""

from collections import Counter, defaultdict
from importlib import resources

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tests.support import (
    assert_same_rows,
    data_dir,
    collect_dicts,
    make_df,
    load,
    make_play,
    run_sql,
    collect_sorted_tuples,
)
from yardbook.models.expected_points import query_expected_points_added
from yardbook.operators.player_stats import season_stats
from yardbook.players.adjusted_rushing import query_opponent_adjusted_rushing
from yardbook.players.catalogue import (
    catalogue_measures,
    export_catalogue,
    query_full_stat_catalogue,
    season_catalogue,
    weekly_catalogue,
)
from yardbook.players.similarity import query_similar_player_seasons
from yardbook.players.sketches import (
    QUANTILES,
    update_player_sketches,
    estimate_distinct_players,
    query_approx_distinct_players,
    query_approx_yards_quantiles,
)
from yardbook.sources.schemas import PLAYS, SCHEDULES
from yardbook.sources.seasons import land_seasons
from yardbook.sources.stored_table import LoadBatch, StoredTable
from yardbook.sources.tables import read_tables


def sql_rows(sql, folder):
    return [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]


def test_catalogue_measures_match_expected_season_stats(spark):
    plays = [
        make_play(1, play_type="pass", outcome="complete", yards=25, touchdown=1),
        make_play(2, play_type="pass", outcome="complete", yards=5),
        make_play(3, play_type="pass", outcome="incomplete", yards=0),
        make_play(4, play_type="pass", outcome="interception", yards=0),
        make_play(5, play_type="pass", outcome="sack", yards=-6),
        make_play(6, outcome="fumble", yards=12),
        make_play(7, play_type="target", outcome="complete", yards=None),
        make_play(8, play_type="kick", outcome="good", yards=None, kick_distance=39),
        make_play(9, play_type="kick", outcome="missed", yards=None, kick_distance=60),
        make_play(10, play_type=None, outcome=None, player_id="idle"),
    ]
    stats_df = season_stats(make_df(spark, plays, PLAYS), measures=catalogue_measures())
    inactive_stats, active_stats = collect_dicts(
        stats_df.orderBy("player_id").select(*catalogue_measures())
    )

    assert set(inactive_stats.values()) == {0}
    assert {
        name: value for name, value in active_stats.items() if value
    } == pytest.approx(
        {
            **dict(
                completions=2,
                attempts=4,
                passing_yards=30,
                passing_tds=1,
                passing_long=25,
            ),
            **dict(passing_first_downs=1, interceptions=1, sacks=1),
            **dict(
                sack_yards_lost=6,
                completion_rate=0.5,
                yards_per_attempt=7.5,
                passer_rating=75,
            ),
            **dict(carries=1, rushing_yards=12, rushing_first_downs=1, rushing_long=12),
            **dict(
                rushing_fumbles=1,
                yards_per_carry=12,
                receptions=1,
                targets=1,
                catch_rate=1,
            ),
            **dict(
                kicks_made=1,
                fg_att=2,
                fg_missed=1,
                fg_long=39,
                fg_pct=0.5,
                fg_made_30_39=1,
            ),
            **dict(fg_made_distance=39, fg_missed_distance=60),
            **dict(
                fg_missed_60_plus=1,
                fumbles=1,
                fantasy_points=5.16,
                fantasy_points_ppr=6.16,
            ),
        }
    )


def test_computes_team_target_share_and_epa_for_traded_player(spark):
    def make_target(record_id, **overrides):
        return make_play(record_id, play_type="target", outcome="complete", **overrides)

    plays = [
        make_target(1, team="B", epa=0.5),
        make_target(2, team="A", epa=1.25, week=2),
        make_play(3, team=None, epa=-0.5, week=2),
        make_play(4, team=None, play_type="pass", epa=None, week=3),
        *(
            make_target(record_id, player_id=None, week=week)
            for record_id, week in ((5, 1), (6, 1), (7, 2))
        ),
    ]
    plays = make_df(
        spark, plays, StructType([*PLAYS, StructField("epa", DoubleType())])
    )
    columns = ("team", "target_share", "receiving_epa", "rushing_epa", "passing_epa")
    assert collect_sorted_tuples(season_catalogue(plays), *columns) == [
        ("A", 0.25, 1.75, -0.5, 0)
    ]
    assert collect_sorted_tuples(weekly_catalogue(plays), "week", *columns) == [
        (1, "B", 1, 0.5, 0, 0),
        (2, "A", 0.5, 1.25, -0.5, 0),
        (3, None, 0, 0, 0, 0),
    ]


def test_exported_catalogue_reconciles_weekly_season_and_epa_totals(spark):
    input_dir = data_dir("sf0.001")
    stats_df = query_full_stat_catalogue(spark, input_dir)
    sql = (resources.files("yardbook.players") / "catalogue_counts.sql").read_text()
    expected_counts = run_sql(sql, input_dir)
    assert_same_rows(stats_df.select(expected_counts.column_names), expected_counts)

    additive_columns = [
        name
        for name, dtype in stats_df.dtypes
        if dtype == "bigint" or name.endswith("_epa")
    ]
    season_df = stats_df.filter("week IS NULL").select(
        "season", "player_id", *additive_columns
    )
    grouped_weeks = stats_df.filter("week IS NOT NULL").groupBy("season", "player_id")
    assert_same_rows(
        grouped_weeks.agg(*(F.sum(name).alias(name) for name in additive_columns)),
        season_df,
    )

    epa_by_record = dict(
        collect_sorted_tuples(
            query_expected_points_added(spark, input_dir), "record_id", "epa"
        )
    )
    expected = Counter()
    for row in load(input_dir, "plays"):
        if row["season_type"] == "REG" and row["player_id"]:
            rushing_epa = row["play_type"] == "rush" and epa_by_record[row["record_id"]]
            expected[row["season"], row["player_id"]] += rushing_epa or 0
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            season_df, "season", "player_id", "rushing_epa"
        )
    }
    assert actual == pytest.approx(dict(expected), abs=1e-6)


def test_epa_failure_is_isolated_to_affected_season(spark, tmp_path):
    plays_df = make_df(
        spark,
        [make_play(1, touchdown=1), make_play(2, season=2025, game_id="g2")],
        PLAYS,
    )
    land_seasons(plays_df.filter("season = 2024"), tmp_path / "landed")
    land_seasons(plays_df.filter("season = 2025").drop("down"), tmp_path / "landed")
    games_df = make_df(spark, [], SCHEDULES)
    for run in export_catalogue(
        spark, tmp_path / "landed", games_df, tmp_path, "2023:2025"
    ):
        assert [outcome.status for outcome in run.outcomes()] == [
            "empty",
            "written",
            "failed",
        ]


def test_adjusted_rushing_matches_dense_ridge_regression(spark, rough_dir):
    carries_by_season = defaultdict(list)
    sql = """
        SELECT p.season, player_id, if(team = home_team, away_team, home_team), yards
        FROM plays p JOIN schedules USING (game_id)
        WHERE season_type = 'REG' AND play_type = 'rush' AND team IN (home_team, away_team)
          AND player_id IS NOT NULL AND yards IS NOT NULL
    """
    for season, *carry in sql_rows(sql, rough_dir):
        carries_by_season[season].append(carry)

    expected = {}
    for season, rows in carries_by_season.items():
        players, defenses, yards = map(np.array, zip(*rows))
        design_matrix = (
            np.hstack(
                [factor[:, None] == np.unique(factor) for factor in (players, defenses)]
            )
            * 1.0
        )
        normal_matrix = design_matrix.T @ design_matrix + 20 * np.eye(
            design_matrix.shape[1]
        )
        effects = np.linalg.solve(
            normal_matrix, design_matrix.T @ (yards - yards.mean())
        )
        for player, rushes, effect in zip(
            *np.unique(players, return_counts=True), effects
        ):
            expected[season, player] = pytest.approx(
                (rushes, yards.mean() + effect), abs=1e-9
            )

    actual = collect_sorted_tuples(query_opponent_adjusted_rushing(spark, rough_dir))
    assert len(actual) == len(expected)
    assert {row[:2]: row[2:] for row in actual} == expected


def test_similar_seasons_match_exact_five_nearest_neighbours(spark, rough_dir):
    sql = """
        SELECT season, player_id,
               coalesce(sum(yards) FILTER (play_type = 'pass'), 0)::DOUBLE,
               coalesce(sum(yards) FILTER (play_type = 'rush'), 0)::DOUBLE,
               coalesce(sum(yards) FILTER (play_type = 'target'), 0)::DOUBLE
        FROM plays
        WHERE season_type = 'REG' AND player_id IS NOT NULL
          AND play_type IN ('pass', 'rush', 'target')
        GROUP BY ALL HAVING count(*) >= 10 ORDER BY ALL
    """
    profiles = sql_rows(sql, rough_dir)
    players = np.array([p[1] for p in profiles])
    yards = np.array([p[2:] for p in profiles])
    expected = []
    for season, player, *player_yards in profiles:
        nearest_distances = np.sort(
            np.linalg.norm(yards[players != player] - player_yards, axis=1)
        )[:5]
        expected += [
            (season, player, n, pytest.approx(d))
            for n, d in enumerate(nearest_distances, 1)
        ]

    actual_df = query_similar_player_seasons(spark, rough_dir)
    assert (
        collect_sorted_tuples(actual_df, "season", "player_id", "place", "distance")
        == expected
    )


def test_sketches_estimate_distinct_players_across_incremental_loads(
    spark, rough_dir, tmp_path
):
    plays_df, teams_df = read_tables(spark, rough_dir, "plays", "teams")
    table = StoredTable(spark, tmp_path)
    for week_filter in ("week < 5", "week >= 5", "week < 5"):
        update_player_sketches(
            table, plays_df.filter(week_filter), teams_df, LoadBatch(week_filter)
        )

    sql = """
        SELECT league, season, count(*), count(DISTINCT player_id)
        FROM plays JOIN teams USING (team) WHERE player_id IS NOT NULL
        GROUP BY CUBE (league, season) ORDER BY ALL NULLS LAST
    """
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.03, abs=1))
        for row in sql_rows(sql, rough_dir)
    ]
    assert collect_sorted_tuples(estimate_distinct_players(table.read())) == expected
    assert (
        collect_sorted_tuples(query_approx_distinct_players(spark, rough_dir))
        == expected
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, rough_dir):
    sql = """
        SELECT season, play_type, list(yards) FROM plays
        WHERE season_type = 'REG' AND play_type IN ('pass', 'rush', 'target') AND yards IS NOT NULL
        GROUP BY ALL
    """
    yards_by_group = {row[:2]: np.array(row[2]) for row in sql_rows(sql, rough_dir)}
    estimates = collect_dicts(query_approx_yards_quantiles(spark, rough_dir))
    assert Counter((row["season"], row["play_type"]) for row in estimates) == Counter(
        list(yards_by_group)
    )
    for row in estimates:
        yards = yards_by_group[row["season"], row["play_type"]]
        assert row["plays"] == len(yards)
        for name, quantile in QUANTILES.items():
            assert row[name] in yards
            assert np.mean(yards < row[name]) - 0.002 <= quantile
            assert np.mean(yards <= row[name]) + 0.002 >= quantile
