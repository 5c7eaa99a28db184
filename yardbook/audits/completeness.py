"""Single-table data quality checks for missing plays and conflicting roster entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.plays import LONGEST_PLAY_SECONDS
from yardbook.sources.tables import read_table

# Player attributes that must be constant within a season, unlike team or jersey number.
PERSONAL_COLUMNS = ("birth_date", "height", "weight", "college", "years_exp")


def play_gap_audit(plays_df: DataFrame) -> DataFrame:
    """Return games with missing plays, which cause their statistics to be undercounted.

    ``missing_plays`` counts the play numbers missing between 1 and the highest recorded one. A
    game is ``cut_short`` if its last recorded clock exceeds the maximum duration of one play.
    """
    valid_play_no = F.when(F.col("play_no") >= 1, F.col("play_no"))
    games_df = plays_df.groupBy("game_id").agg(
        F.count_distinct(valid_play_no).alias("plays"),
        (F.max(valid_play_no) - F.count_distinct(valid_play_no)).alias("missing_plays"),
        F.min("seconds_left").alias("seconds_left"),
        F.coalesce(F.min("seconds_left") > LONGEST_PLAY_SECONDS, F.lit(False)).alias(
            "cut_short"
        ),
    )
    return games_df.filter((F.col("missing_plays") > 0) | F.col("cut_short"))


def roster_conflict_audit(rosters_df: DataFrame) -> DataFrame:
    """Return one row per season, player and personal column with conflicting roster values.

    ``lowest`` and ``highest`` hold the minimum and maximum values. Nulls are ignored.
    """

    def summarize_column(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("listings"),
            F.min(name).cast("string").alias("lowest"),
            F.max(name).cast("string").alias("highest"),
        )

    return (
        rosters_df.filter(F.col("gsis_id").isNotNull())
        .groupBy("season", "gsis_id")
        .agg(F.array(*map(summarize_column, PERSONAL_COLUMNS)).alias("columns"))
        .select("season", "gsis_id", F.inline("columns"))
        .filter(F.col("lowest") != F.col("highest"))
    )


def query_play_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games with gaps in their play numbers or truncated play data."""
    return play_gap_audit(read_table(spark, data_dir, "plays"))


def query_roster_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players with conflicting roster entries within a season."""
    return roster_conflict_audit(read_table(spark, data_dir, "rosters"))
