"""Pre-snap game state features, with missing values imputed using typical defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardbook.functions.plays import GAME_SECONDS
from yardbook.models.linear import clip, known

SITUATION_COLUMNS = (
    "quarter",
    "seconds_left",
    "down",
    "yards_to_go",
    "yards_to_goal",
    "score_margin",
)


def time_left() -> Column:
    """Return the fraction of regulation remaining, assuming mid-quarter if the clock is null."""
    quarter_midpoint = (4.5 - known("quarter", 2.5)) / 4
    return clip(
        F.coalesce(F.col("seconds_left") / GAME_SECONDS, quarter_midpoint), 0, 1
    )


def field_left() -> Column:
    """Return the distance to the goal line as a fraction of the field length."""
    return clip(known("yards_to_goal", 55), 0, 100) / 100


def lead() -> Column:
    """Return the offense's score margin, clipped to 50 points in either direction."""
    return clip(known("score_margin", 0), -50, 50)


def down_and_distance() -> dict[str, Column]:
    """Return indicators for downs 2 to 4, and yards to go on linear and log scales."""
    yards_to_go = clip(known("yards_to_go", 10), 0, 30)
    return {
        **{f"down_{down}": F.col("down") == down for down in (2, 3, 4)},
        "to_go": yards_to_go,
        "log_to_go": F.log1p(yards_to_go),
    }
