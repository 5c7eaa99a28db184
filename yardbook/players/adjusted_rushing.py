"""Yards per carry adjusted for the strength of opposing defenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.games import opponent
from yardbook.functions.plays import is_type
from yardbook.operators.joins import join_lookup
from yardbook.operators.linear_systems import solve_systems
from yardbook.operators.scope import filter_credited_plays
from yardbook.sources.scratch import materialize
from yardbook.sources.tables import read_tables

# Ridge penalty, equivalent to adding this many league-average carries to each rusher and defense.
PRIOR_CARRIES = 20


def opponent_adjusted_rushing(plays: DataFrame, schedules: DataFrame) -> DataFrame:
    """Estimate each rusher's regular-season yards per carry against an average defense.

    A ridge regression per season models the yards of a carry as the season mean plus a rusher
    effect plus a defense effect. ``adjusted_yards`` is the mean plus the rusher effect.
    """
    matchups = materialize(
        filter_credited_plays(plays)
        .filter(is_type("rush") & F.col("yards").isNotNull())
        .groupBy("season", "game_id", "team", "player_id")
        .agg(F.count("*").alias("rushes"), F.sum("yards").alias("yards"))
        .join(schedules.select("game_id", "home_team", "away_team"), "game_id")
        .select("season", "player_id", opponent().alias("defense"), "rushes", "yards")
        .filter(F.col("defense").isNotNull())
        .groupBy("season", "player_id", "defense")
        .agg(F.sum("rushes").alias("rushes"), F.sum("yards").alias("yards"))
    )
    season_means = matchups.groupBy("season").agg(
        (F.sum("yards") / F.sum("rushes")).alias("mean")
    )

    rusher_key = F.concat(F.lit("rusher:"), "player_id")
    defense_key = F.concat(F.lit("defense:"), "defense")
    off_diagonal_terms = join_lookup(matchups, season_means, ["season"]).select(
        "season",
        F.stack(F.lit(2), rusher_key, defense_key, defense_key, rusher_key).alias(
            "unknown", "other"
        ),
        F.col("rushes").alias("weight"),
        (F.col("yards") - F.col("rushes") * F.col("mean")).alias("constant"),
    )
    diagonal_terms = off_diagonal_terms.groupBy("season", "unknown").agg(
        F.col("unknown").alias("other"),
        (F.sum("weight") + PRIOR_CARRIES).alias("weight"),
        F.lit(0.0).alias("constant"),
    )
    effects = solve_systems(off_diagonal_terms.unionByName(diagonal_terms))

    rushers = matchups.groupBy("season", "player_id").agg(
        F.sum("rushes").alias("rushes")
    )
    rushers = rushers.withColumn("unknown", rusher_key).join(
        effects, ["season", "unknown"]
    )
    return join_lookup(rushers, season_means, ["season"]).select(
        "season",
        "player_id",
        "rushes",
        (F.col("mean") + F.col("value")).alias("adjusted_yards"),
    )


def query_opponent_adjusted_rushing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opponent-adjusted yards per carry for each rusher and season."""
    return opponent_adjusted_rushing(
        *read_tables(spark, data_dir, "plays", "schedules")
    )
