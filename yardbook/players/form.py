"""Weekly player trends: running totals, rolling averages and touchdown streaks.

Plays are aggregated to one row per player and week before applying window functions, so the size
of each window partition is bounded by the number of weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from yardbook.functions.plays import total
from yardbook.operators.scope import filter_credited_plays
from yardbook.sources.tables import read_table


def _group_by_player_week(plays: DataFrame) -> GroupedData:
    return filter_credited_plays(plays, "REG+POST").groupBy(
        "player_id", "season", "week"
    )


def career_window() -> WindowSpec:
    """Return a per-player window in chronological order. Expects one row per player and week."""
    return Window.partitionBy("player_id").orderBy("season", "week")


def rolling_form(plays: DataFrame, lookback: int = 4) -> DataFrame:
    """Compute yards, season-to-date yards and a rolling mean for each player appearance.

    The mean covers the previous ``lookback`` appearances and spans seasons. Missed weeks are
    skipped rather than counted as zero.
    """
    season_window = Window.partitionBy("player_id", "season").orderBy("week")
    return (
        _group_by_player_week(plays)
        .agg(total("yards").alias("yards"))
        .withColumn(
            "prior_mean",
            F.avg("yards").over(career_window().rowsBetween(-lookback, -1)),
        )
        .withColumn("season_yards", F.sum("yards").over(season_window))
        .select("player_id", "season", "week", "yards", "season_yards", "prior_mean")
    )


def touchdown_streaks(plays: DataFrame, min_length: int = 2) -> DataFrame:
    """Find streaks of consecutive appearances with a touchdown. Missed weeks do not end a streak.

    A streak is ``ongoing`` when it includes the player's latest appearance.
    """
    scored = F.col("scored")
    season_week = F.struct("season", "week")
    return (
        _group_by_player_week(plays)
        .agg((F.count_if(F.col("touchdown") == 1) > 0).alias("scored"))
        .withColumn("blanks_before", F.count_if(~scored).over(career_window()))
        .withColumn("is_last", F.lead("week").over(career_window()).isNull())
        .filter(scored)
        .groupBy("player_id", "blanks_before")
        .agg(
            F.min("season").alias("first_season"),
            F.min(season_week)["week"].alias("first_week"),
            F.max("season").alias("last_season"),
            F.max(season_week)["week"].alias("last_week"),
            F.count("*").alias("appearances"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .filter(F.col("appearances") >= min_length)
        .drop("blanks_before")
    )


def query_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season-to-date and rolling mean yards per player and week."""
    return rolling_form(read_table(spark, data_dir, "plays"))


def query_touchdown_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all touchdown streaks of two or more appearances."""
    return touchdown_streaks(read_table(spark, data_dir, "plays"))
