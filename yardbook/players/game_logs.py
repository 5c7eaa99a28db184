"""Per-game player statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.games import is_home, opponent, team_margin
from yardbook.functions.plays import basic_stat_aggregates
from yardbook.sources.tables import read_tables

_PLAYER_GAME_KEY = ["game_id", "team", "player_id"]
_STAT_COLUMNS = ["plays", "yards", "touchdowns"]


def _aggregate_game_stats(plays: DataFrame) -> DataFrame:
    has_player_and_team = F.col("player_id").isNotNull() & F.col("team").isNotNull()
    return (
        plays.filter(has_player_and_team)
        .groupBy(*_PLAYER_GAME_KEY)
        .agg(*basic_stat_aggregates())
    )


def player_game_log(plays: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return player stats per scheduled game, with the date, home flag, opponent and result.

    Plays credited to a team that was not in the game are excluded.
    """
    margin = team_margin()
    result = F.when(margin > 0, "W").when(margin < 0, "L").when(margin == 0, "T")
    return (
        _aggregate_game_stats(plays)
        .join(schedules, "game_id")
        .filter(opponent().isNotNull())
        .select(
            *_PLAYER_GAME_KEY,
            *("season", "week", "game_type", "game_date"),
            is_home().alias("is_home"),
            opponent().alias("opponent"),
            result.alias("result"),
            *_STAT_COLUMNS,
        )
    )


def player_game_grid(
    plays: DataFrame, rosters: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Return one row per rostered player and regular-season team game, zero-filling missing stats.

    Games with no recorded plays are excluded because their stats are unknown, not zero.
    """
    game_teams = F.explode(F.array_distinct(F.array("home_team", "away_team")))
    team_games = (
        schedules.filter(F.col("game_type") == "REG")
        .join(plays.select("game_id").distinct(), "game_id", "left_semi")
        .select("game_id", "season", "week", game_teams.alias("team"))
    )
    team_players = rosters.select(
        "season", "team", F.col("gsis_id").alias("player_id")
    ).dropna()
    return (
        team_games.join(team_players.distinct(), ["season", "team"])
        .join(_aggregate_game_stats(plays), _PLAYER_GAME_KEY, "left")
        .fillna(0, _STAT_COLUMNS)
        .select(*_PLAYER_GAME_KEY, "season", "week", *_STAT_COLUMNS)
    )


def query_player_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's stats for every game in which they recorded a play."""
    return player_game_log(*read_tables(spark, data_dir, "plays", "schedules"))


def query_player_game_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rostered player's stats for each of their team's regular-season games."""
    return player_game_grid(
        *read_tables(spark, data_dir, "plays", "rosters", "schedules")
    )
