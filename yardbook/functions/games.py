"""Column expressions for schedule rows, relative to the team in the ``team`` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_home() -> Column:
    return F.col("team") == F.col("home_team")


def by_side(home_value: Column, away_value: Column) -> Column:
    """Select the home or away value for ``team``, or null if it is not in the game."""
    return F.when(is_home(), home_value).when(
        F.col("team") == F.col("away_team"), away_value
    )


def opponent() -> Column:
    """Return the opponent of ``team``, or null if ``team`` is not in the game."""
    return by_side(F.col("away_team"), F.col("home_team"))


def home_margin() -> Column:
    """Return the home score minus the away score, or null if either is missing."""
    return F.col("home_score") - F.col("away_score")


def team_margin() -> Column:
    """Return the score of ``team`` minus its opponent's score."""
    return by_side(home_margin(), -home_margin())


def win_share(margin: Column) -> Column:
    """Return 1 for a win, 0.5 for a tie, 0 for a loss and null for a game without a result."""
    return (F.signum(margin) + 1) / 2
