"""Constants, predicates and aggregate expressions for the plays table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardbook.functions.times import MICROS_PER_SECOND, micros_between

# Sentinel player ID used when the scorer could not identify who made the play.
PLACEHOLDER_PLAYER = "P00-000000"

# Play types that count as a snap. A "target" row describes the same play as its "pass" row.
SNAP_TYPES = ("pass", "rush", "kick", "punt")
YARDAGE_TYPES = ("pass", "rush", "target")
PLAY_TYPES = ("pass", "rush", "target", "kick", "punt")
TURNOVERS = ("interception", "fumble")

TOUCHDOWN_POINTS = 7
FIELD_GOAL_POINTS = 3
GAME_SECONDS = 2400

# If the last recorded play has more time remaining than this, later plays are missing.
LONGEST_PLAY_SECONDS = 120


def is_type(*play_types: str) -> Column:
    return F.col("play_type").isin(*play_types)


def has_outcome(*outcomes: str) -> Column:
    return F.col("outcome").isin(*outcomes)


def is_named_player() -> Column:
    """Return true if ``player_id`` is neither the placeholder nor null."""
    return F.col("player_id") != PLACEHOLDER_PLAYER


def points_scored() -> Column:
    """Return the points scored on the play."""
    return (
        F.when(F.col("touchdown") == 1, TOUCHDOWN_POINTS)
        .when(has_outcome("good"), FIELD_GOAL_POINTS)
        .otherwise(0)
    )


def delay_micros() -> Column:
    """Return the play's logging delay in microseconds, or null if a timestamp is missing."""
    return micros_between("played_at", "logged_at")


def logged_within(seconds: int) -> Column:
    """Return whether the play was logged within ``seconds``, or null if a timestamp is missing."""
    return delay_micros() <= seconds * MICROS_PER_SECOND


def total(column: str, condition: Column | None = None) -> Column:
    """Sum ``column``, optionally filtered by ``condition``. Return 0 if there are no values."""
    values = F.col(column) if condition is None else F.when(condition, F.col(column))
    return F.coalesce(F.sum(values), F.lit(0))


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two totals, returning 0 for null inputs or division by zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def basic_stat_aggregates() -> list[Column]:
    """Return the aggregates for a basic stat line: ``plays``, ``yards`` and ``touchdowns``."""
    return [
        F.count("*").alias("plays"),
        total("yards").alias("yards"),
        total("touchdown").alias("touchdowns"),
    ]
