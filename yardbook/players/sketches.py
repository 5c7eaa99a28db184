"""Approximate distinct player counts and yardage quantiles from fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.plays import YARDAGE_TYPES, is_type
from yardbook.operators.scope import of_season_type
from yardbook.sources.scratch import create_scratch_folder, staged
from yardbook.sources.stored_table import LoadBatch, StoredTable
from yardbook.sources.tables import read_table, read_tables

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error below 1%.
SKETCH_BITS = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def update_player_sketches(
    table: StoredTable,
    plays: DataFrame,
    teams: DataFrame,
    batch: LoadBatch | None = None,
) -> None:
    """Merge ``plays`` into the stored HyperLogLog sketches, one per league and season."""
    sketches = (
        plays.filter(F.col("player_id").isNotNull())
        .groupBy("season", "team", "player_id")
        .agg(F.count("*").alias("plays"))
        .join(teams.select("team", "league"), "team")
        .groupBy("league", "season")
        .agg(
            F.sum("plays").alias("plays"),
            # Hash the ID first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("player_id"), SKETCH_BITS).alias("sketch"),
        )
    )

    def merge_sketches(df: DataFrame) -> DataFrame:
        aggregates = F.sum("plays").alias("plays"), F.hll_union_agg("sketch").alias(
            "sketch"
        )
        return df.groupBy("league", "season").agg(*aggregates)

    with staged(sketches) as changes:
        table.merge(changes, merge_sketches, batch)


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Sum plays and estimate distinct players by league and season, with null-keyed subtotals."""
    return sketches.cube("league", "season").agg(
        F.sum("plays").alias("plays"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
    )


def estimate_yards_quantiles(plays: DataFrame) -> DataFrame:
    """Estimate quantiles of yards gained per regular season and play type."""
    estimates = F.percentile_approx(
        "yards", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        of_season_type(plays)
        .filter(is_type(*YARDAGE_TYPES) & F.col("yards").isNotNull())
        .groupBy("season", "play_type")
        .agg(
            F.count("*").alias("plays"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def query_approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players per league and season, with subtotals, from stored sketches."""
    table = StoredTable(spark, create_scratch_folder(spark, "player-sketches"))
    update_player_sketches(table, *read_tables(spark, data_dir, "plays", "teams"))
    return estimate_distinct_players(table.read())


def query_approx_yards_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate yardage quantiles per season and play type."""
    return estimate_yards_quantiles(read_table(spark, data_dir, "plays"))
