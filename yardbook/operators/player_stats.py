"""Season and weekly player statistics, aggregated from a shared, configurable set of measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.plays import is_type
from yardbook.operators.cleaning import zero_fill
from yardbook.operators.scope import DEFAULT_SEASON_TYPE, filter_credited_plays
from yardbook.sources.schemas import drop_incomplete_columns
from yardbook.sources.seasons import read_with_schema_check

Measures = Mapping[str, Column]

SEASON_KEY = ("season", "player_id")
WEEK_KEY = ("season", "week", "season_type", "player_id")


def default_measures() -> dict[str, Column]:
    """Return play aggregates keyed by output column. Measures undefined for a player are null."""
    rush_plays = F.count_if(is_type("rush"))
    rush_yards = F.sum(F.when(is_type("rush"), F.col("yards")))
    return {
        "plays": F.count("*"),
        "pass_plays": F.count_if(is_type("pass")),
        "rush_plays": rush_plays,
        "pass_yards": F.sum(F.when(is_type("pass"), F.col("yards"))),
        "rush_yards": rush_yards,
        "touchdowns": F.sum("touchdown"),
        "longest_kick": F.max("kick_distance"),
        "yards_per_rush": F.try_divide(rush_yards, rush_plays),
    }


def named(measures: Measures) -> list[Column]:
    """Alias each measure with its output name, for use in ``agg``."""
    return [measure.alias(name) for name, measure in measures.items()]


def season_stats(
    plays: DataFrame,
    season_type: str = DEFAULT_SEASON_TYPE,
    measures: Measures | None = None,
) -> DataFrame:
    """Return one zero-filled row per season and player, with the number of ``games`` played.

    ``REG+POST`` produces one combined row, and ``season_type`` holds the requested label. Nulls
    are filled after aggregation, so the zeros never affect a mean or maximum. A measure fails if
    its column is missing from some files of a schema-checked scan, since zeros would hide the gap.
    """
    measures = default_measures() if measures is None else measures
    stats = (
        filter_credited_plays(drop_incomplete_columns(plays), season_type)
        .groupBy(*SEASON_KEY)
        .agg(
            F.lit(season_type).alias("season_type"),
            F.count_distinct("game_id").alias("games"),
            *named(measures),
        )
    )
    return zero_fill(stats)


def weekly_stats(
    plays: DataFrame,
    season_type: str = DEFAULT_SEASON_TYPE,
    measures: Measures | None = None,
) -> DataFrame:
    """Return one zero-filled row per player and week played, preserving its stored season type."""
    measures = default_measures() if measures is None else measures
    credited_plays = filter_credited_plays(drop_incomplete_columns(plays), season_type)
    return zero_fill(credited_plays.groupBy(*WEEK_KEY).agg(*named(measures)))


def combine_lines(partial_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates of the default measures computed from disjoint sets of plays.

    The input must not be zero-filled. Extra columns are assumed to be additive and are summed.
    """
    measures = {name: F.sum(name) for name in partial_stats.columns if name not in keys}
    measures["longest_kick"] = F.max("longest_kick")
    measures["yards_per_rush"] = F.try_divide(
        measures["rush_yards"], measures["rush_plays"]
    )
    return partial_stats.groupBy(*keys).agg(*named(measures))


def games_played(plays: DataFrame, season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    """Count the games in which each player made a play, per season."""
    return season_stats(plays, season_type, measures={})


def query_player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season totals per player and season."""
    return season_stats(read_with_schema_check(spark, data_dir, "plays"))


def query_player_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals per player, including playoffs."""
    return weekly_stats(read_with_schema_check(spark, data_dir, "plays"), "REG+POST")


def query_games_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game counts per player and season, including playoffs."""
    return games_played(read_with_schema_check(spark, data_dir, "plays"), "REG+POST")
