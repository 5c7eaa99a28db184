"""Team power ratings per season, based on opponent-adjusted point margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.operators.linear_systems import solve_systems
from yardbook.sources.tables import read_table
from yardbook.teams.results import matchups

AVERAGE_RATING = 100
PRIOR_TIE_GAMES = 2


def team_power_ratings(schedules: DataFrame) -> DataFrame:
    """Solve for each team's regular-season rating: mean margin plus mean opponent rating.

    Each team also gets a prior of two tied games against an average team rated 100, which anchors
    the scale and regularizes ratings based on few games.
    """
    played_matchups = matchups(schedules).filter(F.col("played") > 0)
    team_totals = played_matchups.groupBy("season", "team").agg(
        F.sum("played").alias("games"), F.sum("margin").alias("margin")
    )
    diagonal_terms = team_totals.select(
        "season", "team", "team", F.col("games") + PRIOR_TIE_GAMES, "margin"
    )
    off_diagonal_terms = played_matchups.select(
        "season", "team", "opponent", -F.col("played"), F.lit(0)
    )
    terms = diagonal_terms.union(off_diagonal_terms).toDF(
        "season", "unknown", "other", "weight", "constant"
    )
    rating_offsets = solve_systems(terms).withColumnRenamed("unknown", "team")
    return team_totals.join(rating_offsets, ["season", "team"]).select(
        "season", "team", "games", (AVERAGE_RATING + F.col("value")).alias("rating")
    )


def query_team_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's opponent-adjusted rating per season."""
    return team_power_ratings(read_table(spark, data_dir, "schedules"))
