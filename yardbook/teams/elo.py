"""Elo ratings computed over the full game history.

Each week depends on the previous week's ratings, and interleague games prevent partitioning by
league, so weeks are processed sequentially. Each week takes one shuffle to co-locate opponents;
the number of iterations scales with the number of weeks, not the number of teams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.games import win_share
from yardbook.operators.ranking import keep_max_by
from yardbook.sources.frames import create_local_dataframe, union_by_name
from yardbook.sources.scratch import materialize
from yardbook.sources.tables import read_table
from yardbook.teams.results import team_games

START_RATING = 1500.0
K_FACTOR = 20
RATING_SCALE = 400

# Maximum weeks per Spark plan before the ratings are materialized to truncate the lineage.
_WEEKS_PER_SPAN = 10
_FINAL_RATINGS_SCHEMA = "season int, week int, team string, rating_after double"


def team_elo_history(
    schedules: DataFrame, prior_history: DataFrame | None = None
) -> DataFrame:
    """Compute each team's rating before and after every week it played, including playoffs.

    Ratings carry over between seasons, and all games in a week use the start-of-week ratings.
    If a stored ``prior_history`` is given, only later weeks are processed and returned.
    """
    prior_history = (
        create_local_dataframe(schedules.sparkSession, [], _FINAL_RATINGS_SCHEMA)
        if prior_history is None
        else prior_history
    )
    latest_ratings = keep_max_by(prior_history, ["team"], ["season", "week"])
    last_week = prior_history.agg(F.max(F.array("season", "week"))).first()[0]
    is_new = F.array("season", "week") > F.lit(last_week) if last_week else F.lit(True)
    games = materialize(
        team_games(schedules.filter(F.col("game_type").isin("REG", "POST") & is_new))
        .filter(F.col("margin").isNotNull() & (F.col("team") != F.col("opponent")))
        .groupBy("season", "week", "team", "opponent")
        .agg(
            F.count("*").alias("games"),
            F.sum(win_share(F.col("margin"))).alias("earned"),
        )
        .hint("rebalance", "season")
    )
    teams = games.select("team").distinct().join(latest_ratings, "team", "left")
    ratings = teams.select(
        "team", F.coalesce("rating_after", F.lit(START_RATING)).alias("rating")
    )
    prior_change = (F.col("rating_after") - START_RATING).alias("change")
    changes = [latest_ratings.select("season", "week", "team", prior_change)]
    for span in _spans(games):
        updated_ratings = materialize(_update_ratings(ratings, games, span))
        ratings = updated_ratings.select("team", "rating")
        weekly_changes = updated_ratings.select(
            "team", F.explode("changes").alias("week", "change")
        )
        changes.append(weekly_changes.withColumn("season", F.lit(span[0].season)))

    team_window = Window.partitionBy("team").orderBy("season", "week")
    return (
        union_by_name(changes)
        .filter(F.col("change").isNotNull())
        .withColumn("rating_after", START_RATING + F.sum("change").over(team_window))
        .withColumn(
            "rating_before", F.lag("rating_after", 1, START_RATING).over(team_window)
        )
        .filter(is_new)
        .select("season", "week", "team", "rating_before", "rating_after")
    )


def _spans(games: DataFrame) -> Iterator[list[Row]]:
    """Yield spans of consecutive weeks within a season that can be processed in one Spark plan.

    A week is flagged ``crowded`` if any team has multiple opponents in it. That team's rating
    changes must be summed before the next week is processed, so the week gets its own span.
    """
    has_multiple_opponents = (F.count("*") > F.count_distinct("team")).alias("crowded")
    span: list[Row] = []
    for week in sorted(
        games.groupBy("season", "week").agg(has_multiple_opponents).collect()
    ):
        fits_in_span = (
            span and week.season == span[0].season and len(span) < _WEEKS_PER_SPAN
        )
        if span and (week.crowded or span[0].crowded or not fits_in_span):
            yield span
            span = []
        span.append(week)
    if span:
        yield span


def _next_week_rating_columns() -> list[Column]:
    """Build the columns that apply the Elo update for the next unprocessed week in ``fixtures``."""
    rating = F.col("rating")
    fixture = F.try_element_at("fixtures", F.size("changes") + 1)
    # Opponents share a two-row window partition; a team with no game gets its own partition.
    team_pair = F.col("team"), fixture["opponent"]
    matchup_window = Window.partitionBy(F.least(*team_pair), F.greatest(*team_pair))
    rating_diff = F.sum(rating).over(matchup_window) - 2 * rating
    expected_score = fixture["games"] / (1 + F.pow(10.0, rating_diff / RATING_SCALE))
    change = K_FACTOR * (fixture["earned"] - expected_score)
    return [
        *map(F.col, ("team", "entering", "fixtures")),
        (rating + F.coalesce(change, F.lit(0.0))).alias("rating"),
        F.concat("changes", F.array(change)).alias("changes"),
    ]


def _update_ratings(
    ratings: DataFrame, games: DataFrame, span: Sequence[Row]
) -> DataFrame:
    """Return each team's ``rating`` after the span and its weekly ``changes`` (null if no game)."""
    weeks = F.lit([week.week for week in span])
    week_index = F.array_position(weeks, F.col("week")).cast("int")
    entries = F.collect_list(
        F.struct(week_index, F.struct("opponent", "games", "earned"))
    )
    fixtures = (
        games.filter(F.col("season") == span[0].season)
        .filter(F.col("week").between(span[0].week, span[-1].week))
        .groupBy(["team", "opponent"] if span[0].crowded else ["team"])
        .agg(F.map_from_entries(entries).alias("fixtures"))
    )
    team_state = ratings.join(fixtures, "team", "left").withColumns(
        {"entering": F.col("rating"), "changes": F.array().cast("array<double>")}
    )
    update_columns = _next_week_rating_columns()
    for _ in span:
        team_state = team_state.select(*update_columns)

    if span[0].crowded:
        change = F.sum(F.col("changes")[0])
        rating = F.col("entering") + F.coalesce(change, F.lit(0.0))
        team_state = team_state.groupBy("team", "entering").agg(
            rating.alias("rating"), F.array(change).alias("changes")
        )
    return team_state.select(
        "team", "rating", F.map_from_arrays(weeks, "changes").alias("changes")
    )


def query_team_elo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's weekly Elo rating history."""
    return team_elo_history(read_table(spark, data_dir, "schedules"))
