"""Commands for model training and batch scoring."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame

from yardbook.cli.common import (
    add_command,
    add_data_option,
    add_result_option,
    save_or_show,
)
from yardbook.models.expected_points import EXPECTED_POINTS_MODEL, next_score_examples
from yardbook.models.field_goals import FIELD_GOAL_MODEL, kick_examples
from yardbook.models.linear import CURRENT_SEASON, Model
from yardbook.models.margin_forecast import MARGIN_MODEL, game_examples
from yardbook.models.pass_calls import PASS_CALL_MODEL, call_examples
from yardbook.models.win_probability import WIN_PROBABILITY_MODEL, game_state_examples
from yardbook.models.yards_projection import YARDS_MODEL, appearance_examples
from yardbook.operators.scope import DEFAULT_SEASONS, SeasonRange, filter_seasons
from yardbook.session import build_session
from yardbook.sources.tables import read_tables

# Model name -> (model, function that builds its examples, *input tables of that function).
_MODELS = {
    "field_goal": (FIELD_GOAL_MODEL, kick_examples, "plays", "schedules"),
    "pass_call": (PASS_CALL_MODEL, call_examples, "plays"),
    "win_probability": (
        WIN_PROBABILITY_MODEL,
        game_state_examples,
        "plays",
        "schedules",
    ),
    "expected_points": (
        EXPECTED_POINTS_MODEL,
        next_score_examples,
        "plays",
        "schedules",
    ),
    "player_yards": (YARDS_MODEL, appearance_examples, "plays"),
    "game_margin": (MARGIN_MODEL, game_examples, "schedules"),
}


def add_commands(commands) -> None:
    train_parser = add_command(commands, "train", train)
    score_parser = add_command(commands, "score", score)
    for parser in (train_parser, score_parser):
        parser.add_argument("model", choices=_MODELS)
        parser.add_argument("--store", required=True, help="the model's folder")
        add_data_option(parser)
    train_parser.add_argument(
        "--before", type=int, default=CURRENT_SEASON, help="first unused season"
    )
    score_parser.add_argument("--seasons", default=DEFAULT_SEASONS)
    add_result_option(score_parser)


def _load_model_and_examples(options: Namespace) -> tuple[Model, DataFrame]:
    model, build_examples, *tables = _MODELS[options.model]
    spark = build_session(f"yardbook {options.model}")
    return model, build_examples(*read_tables(spark, options.data, *tables))


def train(options: Namespace) -> None:
    """Train a model on past seasons and save it."""
    model, examples_df = _load_model_and_examples(options)
    model.train(examples_df, options.store, options.before)


def score(options: Namespace) -> None:
    """Score the selected seasons with the latest saved model."""
    seasons = SeasonRange.of(options.seasons)
    model, examples_df = _load_model_and_examples(options)
    save_or_show(
        model.score(filter_seasons(examples_df, seasons), options.store), options
    )
