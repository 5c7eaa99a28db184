"""Nearest-neighbour search for similar player seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.plays import YARDAGE_TYPES, is_type, total
from yardbook.operators.neighbours import nearest_neighbours
from yardbook.operators.scope import filter_credited_plays
from yardbook.sources.tables import read_table


def similar_player_seasons(
    plays: DataFrame, top_n: int = 5, min_plays: int = 10
) -> DataFrame:
    """For each player's regular season, find the most similar seasons by other players in any year.

    Similarity is measured by Euclidean distance over passing, rushing and receiving yards. Seasons
    with fewer than ``min_plays`` such plays are excluded because the sample is too small.
    """
    features = (
        filter_credited_plays(plays)
        .filter(is_type(*YARDAGE_TYPES))
        .groupBy(F.col("player_id").alias("owner"), F.col("season").alias("item"))
        .agg(
            F.count("*").alias("plays"),
            *(
                total("yards", is_type(play_type)).alias(play_type)
                for play_type in YARDAGE_TYPES
            ),
        )
        .filter(F.col("plays") >= min_plays)
    )
    return nearest_neighbours(features, YARDAGE_TYPES, top_n).select(
        F.col("item").alias("season"),
        F.col("owner").alias("player_id"),
        "place",
        F.col("match_item").alias("match_season"),
        F.col("match_owner").alias("match_player_id"),
        "distance",
    )


def query_similar_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar seasons for each player season."""
    return similar_player_seasons(read_table(spark, data_dir, "plays"))
