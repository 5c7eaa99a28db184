"""Project a player's weekly yards from their previous appearances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.plays import is_named_player, is_type, total
from yardbook.models.linear import Regression
from yardbook.operators.scope import filter_credited_plays
from yardbook.players.form import career_window
from yardbook.sources.scratch import create_scratch_folder
from yardbook.sources.tables import read_table

# Rolling average window sizes, in number of previous appearances.
_LOOKBACKS = (3, 16)
_STAT_COLUMNS = ("yards", "passes", "rushes", "targets")


def appearance_examples(plays: DataFrame) -> DataFrame:
    """Return regular-season appearances with ``yards`` and rolling averages of prior ones only."""
    rolling_averages = [
        F.avg(stat)
        .over(career_window().rowsBetween(-lookback, -1))
        .alias(f"{stat}_last_{lookback}")
        for stat in _STAT_COLUMNS
        for lookback in _LOOKBACKS
    ]
    prior_count = F.count("*").over(
        career_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        filter_credited_plays(plays)
        .filter(is_named_player())
        .groupBy("season", "week", "player_id")
        .agg(
            total("yards").alias("yards"),
            F.count_if(is_type("pass")).alias("passes"),
            F.count_if(is_type("rush")).alias("rushes"),
            F.count_if(is_type("target")).alias("targets"),
        )
        .select(
            "season",
            "week",
            "player_id",
            "yards",
            prior_count.alias("appearances"),
            *rolling_averages,
        )
    )


def _features() -> dict[str, Column]:
    names = (
        f"{stat}_last_{lookback}" for stat in _STAT_COLUMNS for lookback in _LOOKBACKS
    )
    return {
        "newcomer": F.col("appearances") == 0,
        **{name: F.col(name) for name in names},
    }


YARDS_MODEL = Regression(_features, label="yards", output="projected_yards")


def query_player_yards_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and projected yards for each appearance in the current season."""
    appearances = appearance_examples(read_table(spark, data_dir, "plays"))
    projected = YARDS_MODEL.train_and_score(
        appearances, create_scratch_folder(spark, "yards-model")
    )
    return projected.select("season", "week", "player_id", "yards", "projected_yards")
