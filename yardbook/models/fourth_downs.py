"""Expected points of each fourth-down option (go, kick, punt), and points lost by the choice made.

Each option has up to two outcomes. Models trained on past seasons predict their probabilities and
the resulting field position, and the expected points model scores each outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.plays import (
    FIELD_GOAL_POINTS,
    TOUCHDOWN_POINTS,
    TURNOVERS,
    has_outcome,
    is_type,
)
from yardbook.models.expected_points import (
    EXPECTED_POINTS_MODEL,
    PLAY_KEY,
    play_situations,
    with_next_score,
)
from yardbook.models.linear import CURRENT_SEASON, Classification, Regression, clip
from yardbook.models.situation import field_left
from yardbook.sources import files
from yardbook.sources.scratch import materialize, create_scratch_folder
from yardbook.sources.tables import read_tables
from yardbook.teams.drives import deduplicate_plays

OPTIONS = ("go", "kick", "punt")

# Field goals are not considered beyond this many yards from the goal line.
MAX_FIELD_GOAL_YARDS = 50


def _distance_features() -> dict[str, Column]:
    to_go = clip(F.col("yards_to_go"), 0, 30)
    return {"to_go": to_go, "log_to_go": F.log1p(to_go), "field_left": field_left()}


def _field_features() -> dict[str, Column]:
    return {
        "field_left": field_left(),
        "own_half": F.greatest(field_left() - 0.5, F.lit(0.0)),
    }


_MODELS = {
    "conversion": Classification(_distance_features, "converted", "conversion_chance"),
    "kick": Classification(lambda: {"field_left": field_left()}, "made", "kick_chance"),
    "punt": Regression(_field_features, "punted_to", "punt_spot"),
}


def late_downs(plays: DataFrame, situations: DataFrame) -> DataFrame:
    """Return third and fourth downs of known distance, with the ``choice`` made and its result.

    Third downs add training data, because fourth-down attempts are rare and biased to easy ones.
    """
    choice = F.when(is_type("kick", "punt"), F.col("play_type")).otherwise("go")
    gained_or_scored = (F.col("yards") >= F.col("yards_to_go")) | (F.col("points") > 0)
    converted = F.when(has_outcome(*TURNOVERS), False).otherwise(gained_or_scored)
    next_plays = situations.select(
        "game_id",
        (F.col("play_no") - 1).alias("play_no"),
        F.struct("team", "half", "yards_to_goal").alias("next"),
    )
    possession_changed = (F.col("next.team") != F.col("team")) & (
        F.col("next.half") == F.col("half")
    )
    return materialize(
        situations.filter(F.col("down").isin(3, 4) & (F.col("yards_to_go") > 0))
        .filter(F.col("yards_to_goal").between(1, 99))
        .join(deduplicate_plays(plays, "play_type", "outcome", "yards"), PLAY_KEY)
        .join(next_plays, PLAY_KEY, "left")
        .select(
            *situations.columns,
            choice.alias("choice"),
            F.when(choice == "go", converted).cast("int").alias("converted"),
            F.when(choice == "kick", has_outcome("good")).cast("int").alias("made"),
            F.when(
                is_type("punt") & possession_changed, F.col("next.yards_to_goal")
            ).alias("punted_to"),
        )
    )


def train_decision_models(
    situations: DataFrame,
    downs: DataFrame,
    path: str,
    cutoff_season: int = CURRENT_SEASON,
) -> None:
    """Train the :func:`evaluate_options` models on pre-cutoff seasons and save them to ``path``."""
    EXPECTED_POINTS_MODEL.train(
        with_next_score(situations), files.join(path, "points"), cutoff_season
    )
    for name, model in _MODELS.items():
        model.train(downs, files.join(path, name), cutoff_season)


def _option_outcomes() -> Column:
    """Build each option's outcomes: points scored, or the next first down's side (+/-1) and spot."""
    spot = F.col("yards_to_goal")
    to_go = F.col("yards_to_go")
    conversion_prob = F.col("conversion_chance")
    kick_prob = F.when(spot <= MAX_FIELD_GOAL_YARDS, F.col("kick_chance"))
    outcomes = [
        (
            "go",
            conversion_prob,
            F.when(to_go >= spot, TOUCHDOWN_POINTS),
            1,
            spot - to_go,
        ),
        ("go", 1 - conversion_prob, None, -1, 100 - spot),
        ("kick", kick_prob, FIELD_GOAL_POINTS, 1, spot),
        ("kick", 1 - kick_prob, None, -1, 100 - spot),
        ("punt", 1.0, None, -1, clip(F.col("punt_spot"), 1, 99)),
    ]
    schema = (
        "struct<option: string, chance: double, scored: int, side: int, spot: double>"
    )
    return F.array(
        *(F.struct(*map(F.lit, outcome)).cast(schema) for outcome in outcomes)
    )


def evaluate_options(downs: DataFrame, path: str) -> DataFrame:
    """Return each fourth down's expected points per option, ``best`` option and ``points_lost``."""
    fourth_downs = downs.filter(F.col("down") == 4)
    for name, model in _MODELS.items():
        fourth_downs = model.score(fourth_downs, files.join(path, name))
    original_situation = F.struct("yards_to_go", "yards_to_goal").alias("faced")
    first_downs = fourth_downs.select(
        "*", original_situation, F.inline(_option_outcomes())
    ).withColumns(
        {
            "down": F.lit(1),
            "yards_to_go": F.least("spot", F.lit(10)),
            "yards_to_goal": F.col("spot"),
            "is_home": F.col("is_home") == (F.col("side") == 1),
        }
    )
    weighted_ep = F.col("chance") * F.coalesce(
        "scored", F.col("side") * F.col("expected_points")
    )
    option_values = [
        F.sum(F.when(F.col("option") == name, weighted_ep)).alias(name)
        for name in OPTIONS
    ]
    chosen_value = F.coalesce(
        *(F.when(F.col("choice") == name, F.col(name)) for name in OPTIONS)
    )
    best_option = F.coalesce(
        *(F.when(F.col(name) == F.greatest(*OPTIONS), name) for name in OPTIONS)
    )
    return (
        EXPECTED_POINTS_MODEL.score(first_downs, files.join(path, "points"))
        .groupBy(
            "season",
            *PLAY_KEY,
            "team",
            "faced.yards_to_go",
            "faced.yards_to_goal",
            "choice",
        )
        .agg(*option_values)
        .withColumns(
            {"best": best_option, "points_lost": F.greatest(*OPTIONS) - chosen_value}
        )
    )


def summarize_team_decisions(decisions: DataFrame) -> DataFrame:
    """Compare actual and optimal fourth-down choices by season and team."""
    return decisions.groupBy("season", "team").agg(
        F.count("*").alias("fourth_downs"),
        F.count_if(F.col("choice") == "go").alias("went_for_it"),
        F.count_if(F.col("best") == "go").alias("should_have_gone"),
        F.count_if(F.col("choice") == F.col("best")).alias("best_choices"),
        F.coalesce(F.sum("points_lost"), F.lit(0.0)).alias("points_lost"),
    )


def query_fourth_down_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected points lost to fourth-down choices by season and team."""
    plays, schedules = read_tables(spark, data_dir, "plays", "schedules")
    situations = play_situations(plays, schedules)
    path = create_scratch_folder(spark, "decision-models")
    downs = late_downs(plays, situations)
    train_decision_models(situations, downs, path)
    return summarize_team_decisions(evaluate_options(downs, path))
