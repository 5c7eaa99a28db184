"""Reconcile final scores in the schedule with points computed from plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.plays import FIELD_GOAL_POINTS, TOUCHDOWN_POINTS, has_outcome
from yardbook.sources.tables import read_tables


def _team_points(plays_df: DataFrame) -> DataFrame:
    """Sum points per game and team, counting each play once even if it has multiple rows."""
    is_touchdown = F.col("touchdown") == 1
    is_field_goal = has_outcome("good")
    points = F.when(F.bool_or(is_touchdown), TOUCHDOWN_POINTS).otherwise(0) + F.when(
        F.bool_or(is_field_goal), FIELD_GOAL_POINTS
    ).otherwise(0)
    # Keep non-scoring plays under one null key so a scoreless game still counts as having plays.
    scoring_play_no = F.when(is_touchdown | is_field_goal, F.col("play_no"))
    return (
        plays_df.groupBy("game_id", "team", scoring_play_no)
        .agg(points.alias("points"))
        .groupBy("game_id", "team")
        .agg(F.sum("points").alias("points"))
    )


def score_reconciliation(plays_df: DataFrame, schedules_df: DataFrame) -> DataFrame:
    """Return a ``verdict`` and the home and away score discrepancies per game in either table."""

    def compute_score_gap(side: str) -> Column:
        points = F.sum(
            F.when(F.col("team") == F.col(f"{side}_team"), F.col("points")).otherwise(0)
        )
        return (F.max(f"{side}_score") - points).alias(f"{side}_gap")

    games_df = (
        _team_points(plays_df)
        .join(schedules_df, "game_id", "full")
        .groupBy("game_id")
        .agg(
            (F.count("home_team") > 0).alias("scheduled"),
            (F.count("points") > 0).alias("has_plays"),
            compute_score_gap("home"),
            compute_score_gap("away"),
        )
    )
    home_gap = F.col("home_gap")
    away_gap = F.col("away_gap")
    verdict = (
        F.when(~F.col("scheduled"), "unscheduled")
        .when(home_gap.isNull() | away_gap.isNull(), "no_score")
        .when(~F.col("has_plays"), "no_plays")
        .when((home_gap == 0) & (away_gap == 0), "match")
        .otherwise("mismatch")
    )
    is_comparable = F.col("verdict").isin("match", "mismatch")
    return games_df.withColumn("verdict", verdict).select(
        "game_id",
        "verdict",
        F.when(is_comparable, home_gap).alias("home_gap"),
        F.when(is_comparable, away_gap).alias("away_gap"),
    )


def query_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each game's final score in the schedule with its plays."""
    return score_reconciliation(*read_tables(spark, data_dir, "plays", "schedules"))
