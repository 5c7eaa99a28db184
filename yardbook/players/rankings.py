"""Player rankings: fantasy ranks, season leaders and weekly percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.fantasy import fantasy_hundredths, is_reception
from yardbook.functions.plays import YARDAGE_TYPES, is_named_player, is_type, total
from yardbook.operators.ranking import with_percentile, with_rank
from yardbook.operators.scope import filter_credited_plays
from yardbook.sources.tables import read_table


def fantasy_points_weekly(plays: DataFrame) -> DataFrame:
    """Compute weekly regular-season standard and point-per-reception (PPR) points; rank by PPR."""

    def to_points(hundredths_column: str) -> Column:
        return (F.col(hundredths_column).cast("decimal(18,0)") / 100).cast(
            "decimal(18,2)"
        )

    weekly_points = (
        filter_credited_plays(plays)
        .filter(is_named_player())
        .groupBy("season", "week", "player_id")
        .agg(
            F.sum(fantasy_hundredths()).alias("standard"),
            F.count_if(is_reception()).alias("receptions"),
        )
        .withColumn("ppr", F.col("standard") + 100 * F.col("receptions"))
    )
    return with_rank(weekly_points, ["season", "week"], ["ppr"], "week_rank").select(
        *("season", "week", "player_id"),
        to_points("standard").alias("points"),
        to_points("ppr").alias("ppr_points"),
        "week_rank",
    )


def season_leaders(plays: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each season's leaders in passing, rushing and receiving yards and touchdowns scored.

    Tied players share a rank and are all kept. Filtering on the rank lets each task drop rows
    outside its local ``top_n`` before the shuffle.
    """
    categories = {
        "pass_yards": total("yards", is_type("pass")),
        "rush_yards": total("yards", is_type("rush")),
        "receiving_yards": total("yards", is_type("target")),
        "touchdowns": total("touchdown", is_type("rush", "target")),
    }
    rank_window = Window.partitionBy("season", "category").orderBy(F.desc("total"))
    return (
        filter_credited_plays(plays)
        .filter(is_named_player() & is_type(*YARDAGE_TYPES))
        .groupBy("season", "player_id")
        .agg(*(measure.alias(name) for name, measure in categories.items()))
        .unpivot(["season", "player_id"], list(categories), "category", "total")
        .filter(F.col("total") > 0)
        .withColumn("place", F.rank().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("season", "category", "player_id", "total", "place")
    )


def week_percentiles(plays: DataFrame) -> DataFrame:
    """Compute the percentile of each player's weekly yards per play type, across all seasons.

    Weekly yards have low cardinality, so an exact histogram is as compact as a sketch.
    """
    weekly_yards = (
        filter_credited_plays(plays)
        .filter(is_type(*YARDAGE_TYPES))
        .groupBy("season", "week", "player_id", "play_type")
        .agg(total("yards").alias("yards"))
    )
    return with_percentile(weekly_yards, ["play_type"], "yards", "percentile")


def query_fantasy_points_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's weekly fantasy points and rank."""
    return fantasy_points_weekly(read_table(spark, data_dir, "plays"))


def query_season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten players in four categories."""
    return season_leaders(read_table(spark, data_dir, "plays"))


def query_approx_week_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentile of each player's weekly yards across all seasons."""
    return week_percentiles(read_table(spark, data_dir, "plays"))
