"""Receiving efficiency from plays joined to the tracking feed's routes and air yards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.fantasy import is_reception
from yardbook.functions.plays import is_type, total
from yardbook.operators.scope import filter_credited_plays
from yardbook.sources.tables import read_tables

_PLAYER_WEEK_KEY = ["season", "week", "player_id"]


def route_efficiency(plays: DataFrame, tracking: DataFrame) -> DataFrame:
    """Compute targets per route, yards per route and yards per air yard by season and receiver.

    The feed has missing values, so each ratio covers only the weeks with a non-null denominator
    and is null if there are none. Filling missing values with zero would inflate the ratios.
    """

    def compute_ratio(denominator: str, numerator: str) -> Column:
        return F.try_divide(
            total(numerator, F.col(denominator).isNotNull()), F.sum(denominator)
        )

    weekly_tracking = (
        tracking.dropna(subset=_PLAYER_WEEK_KEY)
        .groupBy(*_PLAYER_WEEK_KEY)
        .agg(F.max("routes").alias("routes"), F.max("air_yards").alias("air_yards"))
    )
    weekly_receiving = (
        filter_credited_plays(plays, "REG+POST")
        .filter(is_type("target"))
        .groupBy(*_PLAYER_WEEK_KEY)
        .agg(
            F.count("*").alias("targets"), total("yards", is_reception()).alias("yards")
        )
    )
    return (
        weekly_tracking.join(weekly_receiving, _PLAYER_WEEK_KEY, "left")
        .groupBy("season", "player_id")
        .agg(
            F.count("routes").alias("weeks"),
            F.sum("routes").alias("routes"),
            compute_ratio("routes", "targets").alias("targets_per_route"),
            compute_ratio("routes", "yards").alias("yards_per_route"),
            compute_ratio("air_yards", "yards").alias("yards_per_air_yard"),
        )
        .filter(F.col("routes") > 0)
    )


def query_route_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route efficiency metrics for each tracked receiver and season."""
    return route_efficiency(*read_tables(spark, data_dir, "plays", "tracking_stats"))
