"""Roster lookups deduplicated to one row per season and player, for use in joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.operators.ranking import keep_min_by


def get_latest_roster_entries(rosters: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the latest week's entry for each season and non-null player id.

    Ties are broken by ``columns`` in ascending order. Nulls always sort last.
    """
    sort_keys = [-F.col("week").cast("bigint"), *map(F.col, columns)]
    order_by = [expr for key in sort_keys for expr in (key.isNull(), key)]
    entries_df = rosters.select("season", "gsis_id", "week", *columns).filter(
        F.isnotnull("gsis_id")
    )
    return keep_min_by(entries_df, ["season", "gsis_id"], order_by).drop("week")


def get_season_attributes(rosters: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null minimum, independently, per ``season`` and ``player_id``."""
    return (
        rosters.filter(F.col("gsis_id").isNotNull())
        .groupBy("season", F.col("gsis_id").alias("player_id"))
        .agg(*(F.min(name).alias(name) for name in columns))
    )
