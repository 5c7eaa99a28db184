"""Pre-snap win probability for the team in possession."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.games import by_side, is_home, team_margin
from yardbook.functions.plays import SNAP_TYPES, is_type
from yardbook.models.linear import Classification, clip, known
from yardbook.models.situation import (
    SITUATION_COLUMNS,
    down_and_distance,
    field_left,
    lead,
    time_left,
)
from yardbook.sources.scratch import create_scratch_folder
from yardbook.sources.tables import read_tables


def game_state_examples(plays: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return distinct snaps with a known score and clock. ``won`` is null if there is no winner."""
    spread = clip(known("spread_line", 0), -50, 50)
    return (
        plays.filter(is_type(*SNAP_TYPES))
        .dropna(subset=["score_margin", "seconds_left"])
        .select("record_id", "season", "game_id", "team", *SITUATION_COLUMNS)
        .distinct()
        .join(schedules.drop("season"), "game_id")
        .filter(is_home() != (F.col("team") == F.col("away_team")))
        .select(
            *("record_id", "season", *SITUATION_COLUMNS),
            is_home().alias("is_home"),
            by_side(spread, -spread).alias("expected_margin"),
            F.when(team_margin() != 0, team_margin() > 0).cast("int").alias("won"),
        )
    )


def _features() -> dict[str, Column]:
    # The standard deviation of remaining scoring grows with the square root of the time left,
    # so the lead and the value of possession are normalized by that scale.
    scoring_scale = F.sqrt(time_left() + 0.03)
    possession = F.least(time_left() * 10, F.lit(1.0)) / scoring_scale
    is_overtime = F.coalesce((F.col("quarter") == 5).cast("int"), F.lit(0))
    return {
        "lead": lead() / scoring_scale,
        "ahead": F.signum(lead()) / scoring_scale,
        "ball": possession,
        "field_left": field_left() * possession,
        **{
            name: value.cast("double") * possession
            for name, value in down_and_distance().items()
        },
        "overtime_field": is_overtime * (0.75 - field_left()),
        "favoured_by": F.col("expected_margin") * F.sqrt(time_left()),
        "home": (F.col("is_home").cast("int") - 0.5) * F.sqrt(time_left()),
    }


WIN_PROBABILITY_MODEL = Classification(_features, label="won", output="probability")


def query_win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offense's win probability per snap for current-season games with a winner."""
    states = game_state_examples(*read_tables(spark, data_dir, "plays", "schedules"))
    labeled = states.filter(F.col("won").isNotNull())
    path = create_scratch_folder(spark, "win-model")
    scored = WIN_PROBABILITY_MODEL.train_and_score(labeled, path)
    return scored.select("record_id", "won", "probability")
