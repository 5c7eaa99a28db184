"""Player usage: shares of team opportunities and stats for passer-receiver pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.plays import has_outcome, is_type, rate, total
from yardbook.operators.joins import join_lookup
from yardbook.operators.scope import filter_credited_plays, of_season_type
from yardbook.sources.scratch import materialize
from yardbook.sources.tables import read_table

RED_ZONE_YARDS = 20

_SHARE_COLUMNS = {
    "targets": "target_share",
    "rushes": "rush_share",
    "red_zone_chances": "red_zone_share",
}


def usage_shares(plays: DataFrame) -> DataFrame:
    """Compute each player's regular-season share of team targets, rushes and red-zone touches.

    Red-zone usage counts both targets and rushes. Plays with a null ``player_id`` still count
    toward team totals, so shares may sum to less than 1.
    """
    usage = materialize(
        of_season_type(plays)
        .filter(F.col("team").isNotNull() & is_type("target", "rush"))
        .groupBy("season", "team", "player_id")
        .agg(
            F.count_if(is_type("target")).alias("targets"),
            F.count_if(is_type("rush")).alias("rushes"),
            F.count_if(F.col("yards_to_goal").between(1, RED_ZONE_YARDS)).alias(
                "red_zone_chances"
            ),
        )
    )
    team_usage = usage.groupBy("season", "team").agg(
        *(F.sum(c).alias(f"team_{c}") for c in _SHARE_COLUMNS)
    )
    player_usage = usage.filter(F.col("player_id").isNotNull())
    shares = (
        rate(column, f"team_{column}").alias(alias)
        for column, alias in _SHARE_COLUMNS.items()
    )
    return join_lookup(player_usage, team_usage, ["season", "team"]).select(
        *usage.columns, *shares
    )


def passer_receiver_pairs(plays: DataFrame) -> DataFrame:
    """Aggregate deduplicated targets per season, passer and receiver, including playoffs.

    Each target is joined to the pass on the same play, using the lowest ``record_id`` if there
    are several. Targets without a known passer are excluded.
    """
    play_key = ["season", "game_id", "play_no"]
    credited_plays = filter_credited_plays(plays, "REG+POST")
    passers = (
        credited_plays.filter(is_type("pass"))
        .groupBy(*play_key)
        .agg(F.min_by("player_id", "record_id").alias("passer_id"))
    )
    targets = (
        credited_plays.filter(is_type("target"))
        .select(*play_key, "record_id", "player_id", "outcome", "yards", "touchdown")
        .distinct()
    )
    return (
        join_lookup(targets, passers, play_key, "inner")
        .groupBy("season", "passer_id", F.col("player_id").alias("receiver_id"))
        .agg(
            F.count("*").alias("targets"),
            F.count_if(has_outcome("complete")).alias("completions"),
            total("yards").alias("yards"),
            total("touchdown").alias("touchdowns"),
        )
    )


def query_usage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's share of team opportunities per season."""
    return usage_shares(read_table(spark, data_dir, "plays"))


def query_passer_receiver_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stats for each passer-receiver pair per season."""
    return passer_receiver_pairs(read_table(spark, data_dir, "plays"))
