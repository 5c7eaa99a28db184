"""Offensive and defensive statistics, overall and by game situation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.games import opponent
from yardbook.functions.plays import (
    TURNOVERS,
    has_outcome,
    is_type,
    basic_stat_aggregates,
    rate,
    total,
)
from yardbook.operators.joins import join_lookup
from yardbook.operators.scope import of_season_type
from yardbook.rosters.listings import get_season_attributes
from yardbook.sources.tables import read_table, read_tables

UNKNOWN_POSITION = "UNK"


def _is_conversion() -> Column:
    return F.col("yards") >= F.col("yards_to_go")


def team_season_stats(plays: DataFrame) -> DataFrame:
    """Aggregate offensive totals per season, season type and team, excluding target records."""
    third_down_converted = F.when(F.col("down") == 3, _is_conversion())
    return (
        plays.filter(F.col("team").isNotNull() & is_type("pass", "rush"))
        .groupBy("season", "season_type", "team")
        .agg(
            F.count_distinct("game_id").alias("games"),
            F.count("*").alias("plays"),
            total("yards", is_type("pass")).alias("pass_yards"),
            total("yards", is_type("rush")).alias("rush_yards"),
            total("touchdown").alias("touchdowns"),
            F.count_if(has_outcome(*TURNOVERS)).alias("turnovers"),
            rate(F.count_if(third_down_converted), F.count(third_down_converted)).alias(
                "third_down_rate"
            ),
        )
    )


def defense_vs_position(
    plays: DataFrame, schedules: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Compute rushing and receiving allowed per regular-season game, by defense and position.

    ``games`` counts all of the defense's games, including those where a position had no touches.
    """
    player_game_stats = (
        of_season_type(plays)
        .filter(is_type("rush", "target"))
        .groupBy("season", "game_id", "team", "player_id")
        .agg(*basic_stat_aggregates())
        .join(schedules.select("game_id", "home_team", "away_team"), "game_id")
        .withColumn("defense", opponent())
        .filter(F.col("defense").isNotNull())
    )
    positions = get_season_attributes(rosters, ["position"])
    sum_exprs = [F.sum(name).alias(name) for name in ("plays", "yards", "touchdowns")]
    # Grouping sets aggregate by position and by game in one pass. The per-game rows have a null
    # position, so the second aggregation reduces them to a single row holding the game count.
    defense_totals = (
        join_lookup(player_game_stats, positions, ["season", "player_id"])
        .fillna(UNKNOWN_POSITION, ["position"])
        .groupingSets(
            [["season", "defense", "position"], ["season", "defense", "game_id"]],
            *("season", "defense", "position", "game_id"),
        )
        .agg(*sum_exprs)
        .groupBy("season", "defense", "position")
        .agg(F.count("game_id").alias("games"), *sum_exprs)
    )
    return (
        defense_totals.withColumn(
            "games", F.sum("games").over(Window.partitionBy("season", "defense"))
        )
        .filter(F.col("position").isNotNull())
        .withColumn("yards_per_game", F.col("yards") / F.col("games"))
    )


def situational_splits(plays: DataFrame) -> DataFrame:
    """Compute pass rate, mean yards and conversion rate by season, down and distance.

    All subtotals are included, with null in the rolled-up dimensions. Plays are pre-aggregated so
    the cube expands only a few hundred rows. Rates are derived from summed counts, so subtotals
    are weighted by play count.
    """
    yards_to_go = F.col("yards_to_go")
    distance = (
        F.when(yards_to_go <= 3, "short")
        .when(yards_to_go <= 7, "medium")
        .otherwise("long")
    )
    base_aggregates = (
        of_season_type(plays)
        .filter(is_type("pass", "rush") & F.col("down").between(1, 4))
        .filter(F.col("yards").isNotNull() & yards_to_go.isNotNull())
        .groupBy("season", "down", distance.alias("distance"))
        .agg(
            F.count("*").alias("plays"),
            F.count_if(is_type("pass")).alias("passes"),
            F.sum("yards").alias("yards"),
            F.count_if(_is_conversion()).alias("conversions"),
        )
    )
    return base_aggregates.cube("season", "down", "distance").agg(
        F.sum("plays").alias("plays"),
        (F.sum("passes") / F.sum("plays")).alias("pass_rate"),
        (F.sum("yards") / F.sum("plays")).alias("mean_yards"),
        (F.sum("conversions") / F.sum("plays")).alias("conversion_rate"),
    )


def query_team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's offensive totals."""
    return team_season_stats(read_table(spark, data_dir, "plays"))


def query_defense_vs_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yards per game each defense allows to each position."""
    return defense_vs_position(
        *read_tables(spark, data_dir, "plays", "schedules", "rosters")
    )


def query_situational_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play-calling and success metrics by season, down and distance."""
    return situational_splits(read_table(spark, data_dir, "plays"))
