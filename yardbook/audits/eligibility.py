"""Check the eligibility of players credited with plays against rosters and roster moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.times import HOUR, time_bucket
from yardbook.operators.as_of import join_as_of
from yardbook.operators.joins import join_lookup
from yardbook.sources.tables import read_tables

ACTIVE_STATUS = "ACT"


def roster_coverage_audit(plays_df: DataFrame, rosters_df: DataFrame) -> DataFrame:
    """Return players who have plays for a team but are missing from its roster that season.

    ``gap`` indicates where the player is listed instead: with an ``other_team`` that season, only
    in an ``other_season``, or nowhere (``unknown``).
    """
    join_keys = ["season", "team", "player_id"]
    rostered_df = rosters_df.select(
        "season", "team", F.col("gsis_id").alias("player_id")
    )
    rostered_df = rostered_df.filter(F.col("player_id").isNotNull())
    unmatched_df = (
        plays_df.filter(F.col("team").isNotNull() & F.col("player_id").isNotNull())
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("plays"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
        )
        .join(rostered_df.distinct(), join_keys, "left_anti")
    )
    seasons_df = rostered_df.groupBy("player_id").agg(
        F.collect_set("season").alias("seasons")
    )
    gap = (
        F.when(F.array_contains("seasons", F.col("season")), "other_team")
        .when(F.col("seasons").isNotNull(), "other_season")
        .otherwise("unknown")
    )
    return join_lookup(unmatched_df, seasons_df, ["player_id"]).select(
        *join_keys, gap.alias("gap"), "plays", "first_week", "last_week"
    )


def inactive_player_audit(plays_df: DataFrame, moves_df: DataFrame) -> DataFrame:
    """Return records whose player was ``not_active`` or with an ``other_team`` at play time.

    An as-of join matches each play to the player's latest effective roster move that season.
    """
    join_keys = ["player_id", "season"]
    records_df = plays_df.select("record_id", *join_keys, "team", "played_at")
    records_df = records_df.filter(
        F.col("player_id").isNotNull() & F.col("played_at").isNotNull()
    )
    changes_df = moves_df.withColumnsRenamed(
        {"gsis_id": "player_id", "moved_at": "played_at"}
    )
    joined_df = join_as_of(
        records_df.distinct(),
        changes_df.filter(F.col("player_id").isNotNull()),
        join_keys,
        order="played_at",
        slices=time_bucket("played_at", HOUR),
        values=["move_id", "team", "status"],
    )
    problem = F.when(F.col("latest.status") != ACTIVE_STATUS, "not_active").when(
        F.col("latest.team") != F.col("team"), "other_team"
    )
    return (
        joined_df.withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .select("record_id", "player_id", "latest.move_id", "latest.status", "problem")
    )


def query_roster_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players credited with plays for a team whose roster does not include them."""
    return roster_coverage_audit(*read_tables(spark, data_dir, "plays", "rosters"))


def query_inactive_player_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays credited to a player who was inactive or with another team."""
    return inactive_player_audit(*read_tables(spark, data_dir, "plays", "roster_moves"))
