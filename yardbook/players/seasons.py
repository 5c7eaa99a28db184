"""Player season stats with roster attributes, career totals and age curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.plays import basic_stat_aggregates
from yardbook.operators.joins import join_lookup
from yardbook.operators.player_stats import SEASON_KEY
from yardbook.operators.scope import filter_credited_plays
from yardbook.rosters.listings import get_latest_roster_entries, get_season_attributes
from yardbook.sources.tables import read_table, read_tables


def _aggregate_season_stats(plays: DataFrame) -> DataFrame:
    games = F.count_distinct("game_id").alias("games")
    return (
        filter_credited_plays(plays)
        .groupBy(*SEASON_KEY)
        .agg(games, *basic_stat_aggregates())
    )


def season_stats_with_roster(plays: DataFrame, rosters: DataFrame) -> DataFrame:
    """Join regular-season totals to the name, position and team from the latest roster entry.

    Both sides are reduced to one row per player and season first, so duplicate or conflicting
    roster entries cannot fan out the join. ``rostered`` is false for players with no entry.
    """
    attributes = ["team", "position", "full_name"]
    roster_entries = get_latest_roster_entries(rosters, attributes).withColumnRenamed(
        "gsis_id", "player_id"
    )
    return (
        _aggregate_season_stats(plays)
        .join(
            roster_entries.withColumn("rostered", F.lit(True)), list(SEASON_KEY), "left"
        )
        .fillna(False, ["rostered"])
        .select(
            *SEASON_KEY,
            "rostered",
            *attributes,
            "games",
            "plays",
            "yards",
            "touchdowns",
        )
    )


def career_totals(plays: DataFrame) -> DataFrame:
    """Compute each player's career totals and best season by yards, including playoffs.

    Grouping sets aggregate a player's plays by season, by team and by game in one scan. Counting
    those groups gives the distinct counts, and the season groups also provide the totals.
    """
    grouped_stats = (
        filter_credited_plays(plays, "REG+POST")
        .groupingSets(
            [["player_id", "season"], ["player_id", "team"], ["player_id", "game_id"]],
            *("player_id", "season", "team", "game_id"),
        )
        .agg(
            *basic_stat_aggregates(),
            F.bool_or(F.col("season_type") == "POST").alias("in_playoffs"),
        )
    )
    is_season = F.col("season").isNotNull()
    season_sort_key = F.when(is_season, F.struct("yards", -F.col("season")))
    return grouped_stats.groupBy("player_id").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count("season").alias("seasons"),
        F.count("team").alias("teams"),
        F.count("game_id").alias("games"),
        F.count(F.when(F.col("in_playoffs"), F.col("game_id"))).alias("post_games"),
        *(
            F.sum(F.when(is_season, F.col(c))).alias(c)
            for c in ("plays", "yards", "touchdowns")
        ),
        F.max_by("season", season_sort_key).alias("best_season"),
        F.max(season_sort_key["yards"]).alias("best_yards"),
    )


def age_curve(plays: DataFrame, rosters: DataFrame) -> DataFrame:
    """Compute mean yards per game and mean year-over-year change by position and age.

    The change compares consecutive seasons of the same player (``paired``), which avoids
    survivorship bias from weaker players leaving early. Age is the season minus the birth year.
    """
    window = Window.partitionBy("player_id").orderBy("season")
    played_previous_season = F.lag("season").over(window) == F.col("season") - 1
    yoy_change = F.when(
        played_previous_season, F.col("rate") - F.lag("rate").over(window)
    )
    rates = _aggregate_season_stats(plays).withColumn(
        "rate", F.col("yards") / F.col("games")
    )
    player_attributes = get_season_attributes(
        rosters, ["position", "birth_date"]
    ).dropna()
    return (
        join_lookup(
            rates.withColumn("change", yoy_change),
            player_attributes,
            SEASON_KEY,
            "inner",
        )
        .groupBy("position", (F.col("season") - F.year("birth_date")).alias("age"))
        .agg(
            F.count("*").alias("player_seasons"),
            F.avg("rate").alias("mean_rate"),
            F.count("change").alias("paired"),
            F.avg("change").alias("mean_change"),
        )
    )


def query_season_stats_with_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season totals with each player's name, position and latest team."""
    return season_stats_with_roster(*read_tables(spark, data_dir, "plays", "rosters"))


def query_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career totals for each player."""
    return career_totals(read_table(spark, data_dir, "plays"))


def query_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean yards per game by position and age."""
    return age_curve(*read_tables(spark, data_dir, "plays", "rosters"))
