"""Cluster player seasons into archetypes by usage profile.

Uses k-means, initialized by grouping players by their primary role rather than from random
centroids. No iteration increases the squared error, so the result is deterministic and never
worse than that initial grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.plays import PLAY_TYPES, is_type
from yardbook.operators.scope import filter_credited_plays
from yardbook.sources.journal import Journal
from yardbook.sources.scratch import materialize, create_scratch_folder, staged
from yardbook.sources.tables import read_table

# Convergence tolerance: stop when an iteration reduces the error by less than this fraction.
_MIN_IMPROVEMENT = 0.005

Centres = Sequence[Sequence[float]]


def usage_profiles(plays: DataFrame, min_plays: int = 10) -> DataFrame:
    """Compute each player's ``profile`` per regular season: their share of plays in each role."""
    shares = F.array(*(F.count_if(is_type(role)) / F.count("*") for role in PLAY_TYPES))
    return (
        filter_credited_plays(plays)
        .filter(is_type(*PLAY_TYPES))
        .groupBy("season", "player_id")
        .agg(F.count("*").alias("plays"), shares.alias("profile"))
        .filter(F.col("plays") >= min_plays)
    )


def _squared_distance(centre: Column) -> Column:
    deltas = (F.col("profile")[axis] - centre[axis] for axis in range(len(PLAY_TYPES)))
    return sum(delta * delta for delta in deltas)


def _with_nearest_centre(profiles: DataFrame, centres: Centres) -> DataFrame:
    centres_col = F.lit([list(centre) for centre in centres]).cast(
        "array<array<double>>"
    )
    return (
        profiles.withColumn("distances", F.transform(centres_col, _squared_distance))
        .withColumn("error", F.array_min("distances"))
        .withColumn(
            "archetype", (F.array_position("distances", F.col("error")) - 1).cast("int")
        )
    )


def _collect_cluster_stats(weighted_profiles: DataFrame, centres: Centres) -> list[Row]:
    """Collect one row of summary statistics per non-empty cluster."""
    weight = F.col("weight")
    mean = (
        F.sum(weight * F.col("profile")[i]) / F.sum(weight)
        for i in range(len(PLAY_TYPES))
    )
    summaries = _with_nearest_centre(weighted_profiles, centres).groupBy("archetype")
    summaries = summaries.agg(
        F.array(*mean).alias("mean"),
        F.sum(weight).alias("player_seasons"),
        F.count("*").alias("distinct_profiles"),
        F.sum(weight * F.col("error")).alias("error"),
        F.max(F.struct("error", "profile"))["profile"].alias("outlier"),
    )
    return sorted(summaries.collect())


def train_archetypes(profiles: DataFrame, path: str, num_clusters: int = 6) -> None:
    """Fit ``num_clusters`` archetypes, at least one per role, and save their means to ``path``.

    Fewer archetypes are produced only if there are fewer distinct profiles.
    """
    if num_clusters < len(PLAY_TYPES):
        raise ValueError(f"count must be at least {len(PLAY_TYPES)}, one for each role")
    # One-hot initial centres assign each profile to the role with its largest share.
    centres = [[float(role == other) for other in PLAY_TYPES] for role in PLAY_TYPES]
    with staged(
        profiles.groupBy("profile").agg(F.count("*").alias("weight"))
    ) as weighted_profiles:
        clusters, new_centres = _collect_cluster_stats(weighted_profiles, centres), []
        while clusters:
            previous_error = sum(cluster.error for cluster in clusters)
            centres = [cluster.mean for cluster in clusters] + new_centres
            clusters = _collect_cluster_stats(weighted_profiles, centres)
            splittable = [
                cluster for cluster in clusters if cluster.distinct_profiles > 1
            ]
            new_centres = []
            if len(clusters) < num_clusters and splittable:
                new_centres = [
                    max(splittable, key=lambda cluster: cluster.error).outlier
                ]
            elif (
                sum(c.error for c in clusters)
                >= (1 - _MIN_IMPROVEMENT) * previous_error
            ):
                break
    archetypes = [
        {
            "centre": centres[cluster.archetype],
            "mean_profile": dict(zip(PLAY_TYPES, cluster.mean)),
            "player_seasons": cluster.player_seasons,
        }
        for cluster in clusters
    ]
    Journal(profiles.sparkSession, path).add(archetypes)


def assign_archetypes(profiles: DataFrame, path: str) -> DataFrame:
    """Add the index of the nearest ``archetype`` among those saved at ``path``."""
    archetypes = Journal(profiles.sparkSession, path).latest()
    if archetypes is None:
        raise FileNotFoundError(f"no archetypes have been stored at {path}")
    assigned = _with_nearest_centre(
        profiles, [archetype["centre"] for archetype in archetypes]
    )
    return assigned.select(*profiles.columns, "archetype")


def query_player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player season to one of six archetypes."""
    profiles = materialize(usage_profiles(read_table(spark, data_dir, "plays")))
    path = create_scratch_folder(spark, "archetypes")
    train_archetypes(profiles, path)
    return assign_archetypes(profiles, path).drop("profile")
