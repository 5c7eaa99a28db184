"""Forecast a game's home margin from both teams' previous results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from yardbook.functions.games import home_margin
from yardbook.models.linear import Regression
from yardbook.operators.joins import join_lookup
from yardbook.sources.scratch import materialize, create_scratch_folder
from yardbook.sources.tables import read_table
from yardbook.teams.results import team_games

# Shrink each team's mean margin toward zero by adding this many tied games as a prior.
_PRIOR_GAMES = 6

_FORM_COLUMNS = ("season_form", "recent_form", "all_time_form")


def _form_before_each_week(games: DataFrame) -> DataFrame:
    def smoothed_mean_margin(window: WindowSpec, start: int) -> Column:
        preceding = window.rowsBetween(start, -1)
        mean = F.sum("margin").over(preceding) / (
            F.sum("played").over(preceding) + _PRIOR_GAMES
        )
        return F.coalesce(mean, F.lit(0.0))

    team_window = Window.partitionBy("team").orderBy("season", "week")
    season_window = Window.partitionBy("team", "season").orderBy("week")
    return (
        team_games(games)
        .groupBy("season", "week", "team")
        .agg(F.sum("margin").alias("margin"), F.count("margin").alias("played"))
        .withColumn(
            "all_time_form",
            smoothed_mean_margin(team_window, Window.unboundedPreceding),
        )
        .withColumn("recent_form", smoothed_mean_margin(team_window, -16))
        .withColumn(
            "season_form",
            smoothed_mean_margin(season_window, Window.unboundedPreceding),
        )
    )


def game_examples(schedules: DataFrame) -> DataFrame:
    """Build home-minus-away form features for regular-season and playoff games, played or not."""
    games = schedules.filter(F.col("game_type").isin("REG", "POST"))
    form = materialize(_form_before_each_week(games))
    for side in ("home", "away"):
        team = F.col("team").alias(f"{side}_team")
        metrics = F.struct(*_FORM_COLUMNS).alias(side)
        lookup = form.select("season", "week", team, metrics)
        games = join_lookup(games, lookup, ["season", "week", f"{side}_team"])
    diffs = (
        (F.col("home")[name] - F.col("away")[name]).alias(name)
        for name in _FORM_COLUMNS
    )
    return games.select(
        "game_id", "season", "neutral_site", home_margin().alias("margin"), *diffs
    )


def _features() -> dict[str, Column]:
    return {name: F.col(name) for name in ("neutral_site", *_FORM_COLUMNS)}


MARGIN_MODEL = Regression(_features, label="margin", output="forecast")


def query_game_margin_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the home margin of the current season's games, including unplayed ones."""
    games = game_examples(read_table(spark, data_dir, "schedules"))
    forecasts = MARGIN_MODEL.train_and_score(
        games, create_scratch_folder(spark, "margin-model")
    )
    return forecasts.select("game_id", "margin", "forecast")
