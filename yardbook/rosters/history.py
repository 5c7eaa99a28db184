"""Roster changes over time: player team and status history, and team turnover."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.times import HOUR, time_bucket
from yardbook.operators.joins import join_lookup
from yardbook.operators.ranking import keep_max_by
from yardbook.operators.scope import collect_seasons
from yardbook.operators.sequences import collapse_to_intervals
from yardbook.sources.frames import create_local_dataframe
from yardbook.sources.tables import read_table


def roster_status_history(moves: DataFrame) -> DataFrame:
    """Build each player's SCD Type 2 history of team and status (``valid_from`` to ``valid_to``).

    Moves are ordered by effective time, not by when they were reported. A player's moves with the
    same timestamp are deduplicated, keeping the highest ``move_id``.
    """
    identified_df = moves.filter(F.col("gsis_id").isNotNull())
    identified_df = identified_df.select(
        "gsis_id", "moved_at", "move_id", "team", "status"
    )
    deduped_df = keep_max_by(identified_df, ["gsis_id", "moved_at"], ["move_id"])
    hour_bucket = time_bucket("moved_at", HOUR)
    history_df = collapse_to_intervals(
        deduped_df, ["gsis_id"], "moved_at", hour_bucket, ["team", "status"]
    )
    return history_df.withColumnRenamed("rows", "moves")


def roster_turnover(rosters: DataFrame) -> DataFrame:
    """Count retained, transferred-in, new and departed players per team and season.

    Each season is compared with the previous one in the data, so unplayed years are skipped.
    """
    entries_df = rosters.select("season", "team", "gsis_id").dropna()
    season_pairs = pairwise(collect_seasons(entries_df))
    seasons_df = create_local_dataframe(
        rosters.sparkSession, season_pairs, "previous_season int, season int"
    )
    seasons_df = F.broadcast(
        seasons_df
    )  # Small enough to broadcast: one row per season
    current_df = entries_df.join(seasons_df, "season")
    previous_df = entries_df.toDF("previous_season", "team", "gsis_id").join(
        seasons_df, "previous_season"
    )
    veterans_df = (
        previous_df.select("season", "gsis_id")
        .distinct()
        .withColumn("veteran", F.lit(True))
    )
    players_df = (
        current_df.withColumn("now", F.lit(True))
        .unionByName(previous_df.withColumn("now", F.lit(False)))
        .groupBy("season", "team", "previous_season", "gsis_id")
        .agg(F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before"))
    )
    in_current = F.col("now")
    in_previous = F.col("before")
    is_veteran = F.col("veteran").isNotNull()
    return (
        join_lookup(players_df, veterans_df, ["season", "gsis_id"])
        .groupBy("season", "team", "previous_season")
        .agg(
            F.count_if(in_current).alias("players"),
            F.count_if(in_current & in_previous).alias("kept"),
            F.count_if(~in_previous & is_veteran).alias("transferred"),
            F.count_if(~is_veteran).alias("newcomers"),
            F.count_if(~in_current).alias("departed"),
        )
        .filter(F.col("players") > 0)
    )


def query_roster_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team and status history."""
    return roster_status_history(read_table(spark, data_dir, "roster_moves"))


def query_roster_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season-over-season roster turnover."""
    return roster_turnover(read_table(spark, data_dir, "rosters"))
