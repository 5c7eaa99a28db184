"""Expected points (EP) per game situation, and expected points added (EPA) per play and player.

A situation's EP is the expected value of the next score in the half, with opponent scores counted
as negative (Yurko, Ventura and Horowitz, J. Quant. Anal. Sports, 2019). A play's EPA is the EP of
the resulting situation, or the points scored, minus the EP before the play.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.games import is_home
from yardbook.functions.plays import (
    FIELD_GOAL_POINTS,
    GAME_SECONDS,
    LONGEST_PLAY_SECONDS,
    PLAY_TYPES,
    TOUCHDOWN_POINTS,
    is_named_player,
    is_type,
    points_scored,
)
from yardbook.models.linear import Classification
from yardbook.models.situation import (
    SITUATION_COLUMNS,
    down_and_distance,
    field_left,
    time_left,
)
from yardbook.operators.as_of import join_as_of
from yardbook.operators.joins import join_lookup
from yardbook.operators.sequences import with_next
from yardbook.sources.scratch import materialize, create_scratch_folder
from yardbook.sources.tables import read_tables
from yardbook.teams.drives import play_number_bucket

NEXT_SCORES = (
    -TOUCHDOWN_POINTS,
    -FIELD_GOAL_POINTS,
    0,
    FIELD_GOAL_POINTS,
    TOUCHDOWN_POINTS,
)

PLAY_KEY = ["game_id", "play_no"]
_HALF_KEY = ["game_id", "half"]
_OVERTIME_HALF = 3

# Partition by game and play number bucket. Adjacent rows are similar and compress well together
# in the shuffle, while an arbitrarily long game is still spread across many tasks.
_BUCKET_KEY = ["game_id", "_stretch"]
_PLAYS_PER_BUCKET = 256


def _stretch() -> Column:
    """Bucket plays by number. Nulls get a sentinel bucket that sorts first, so joins keep them."""
    return F.coalesce(F.floor(F.col("play_no") / _PLAYS_PER_BUCKET), F.lit(-(2**62)))


def _with_play_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("_stretch", _stretch())


def _seconds_left_in_half() -> Column:
    """Return the seconds left in the half. Overtime has no clock and counts as a full half."""
    half = F.col("half")
    fraction = (
        F.when(half == 1, time_left() - 0.5).when(half == 2, time_left()).otherwise(0.5)
    )
    return fraction * GAME_SECONDS


def _signed_for_offense(value: Column, credited_team: Column) -> Column:
    return F.when(credited_team == F.col("team"), value).otherwise(-value)


def play_situations(plays: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return one row per play with its ``half``, its situation and the ``points`` scored.

    Records of the same play, such as a pass and its target, are merged to fill in nulls.
    """
    half = (
        F.when(time_left() > 0.5, 1).when(time_left() > 0, 2).otherwise(_OVERTIME_HALF)
    )
    agg_exprs = (
        F.max(name).alias(name) for name in ("season", "team", *SITUATION_COLUMNS)
    )
    records = plays.select(
        *PLAY_KEY, "season", "team", *SITUATION_COLUMNS, points_scored().alias("points")
    )
    records = _with_play_bucket(records)
    home_teams = schedules.select("game_id", "home_team").hint("merge")
    home_teams_by_bucket = (
        records.select(*_BUCKET_KEY).distinct().join(home_teams, "game_id")
    )
    return materialize(
        records.repartition(*_BUCKET_KEY)
        .groupBy(*_BUCKET_KEY, "play_no")
        .agg(*agg_exprs, F.max("points").alias("points"))
        .filter(F.col("team").isNotNull())
        .join(
            home_teams_by_bucket.repartition(*_BUCKET_KEY).hint("merge"),
            _BUCKET_KEY,
            "left",
        )
        .withColumns({"is_home": is_home(), "half": half})
        .drop("home_team", "_stretch")
    )


def with_next_score(situations: DataFrame) -> DataFrame:
    """Add the ``next_score`` in the half, including any score on the current play.

    It is 0 if the half ended without another score, and null if the data stops before its end.
    """
    # Negate play numbers so that a backward as-of join finds the next score.
    reversed_plays = situations.withColumn("countdown", -F.col("play_no"))
    scores = reversed_plays.filter(F.col("points") > 0)
    bucket = play_number_bucket("countdown")
    labelled = join_as_of(
        reversed_plays, scores, _HALF_KEY, "countdown", bucket, ["team", "points"]
    )
    half_ended = (F.min(_seconds_left_in_half()) <= LONGEST_PLAY_SECONDS).alias("ended")
    signed_points = _signed_for_offense(F.col("latest.points"), F.col("latest.team"))
    return join_lookup(
        labelled, situations.groupBy(*_HALF_KEY).agg(half_ended), _HALF_KEY
    ).select(
        *situations.columns,
        F.coalesce(signed_points, F.when(F.col("ended"), 0)).alias("next_score"),
    )


def next_score_examples(plays: DataFrame, schedules: DataFrame) -> DataFrame:
    """Build one training example per play for :data:`EXPECTED_POINTS_MODEL`."""
    return with_next_score(play_situations(plays, schedules))


def _features() -> dict[str, Column]:
    field_position = field_left()
    time_pressure = F.exp(-_seconds_left_in_half() / 150)
    return {
        **down_and_distance(),
        "field_left": field_position,
        "root_field_left": F.sqrt(field_position),
        "fourth_down_field": F.when(F.col("down") == 4, field_position),
        "half_left": _seconds_left_in_half() / GAME_SECONDS,
        "hurry": time_pressure,
        "hurry_field": time_pressure * field_position,
        "home": F.col("is_home"),
    }


EXPECTED_POINTS_MODEL = Classification(
    _features, "next_score", "expected_points", NEXT_SCORES
)


def with_expected_points(
    situations: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Add ``expected_points`` using the model at ``model_path``, or one trained on the input."""
    if model_path is None:
        model_path = create_scratch_folder(situations.sparkSession, "points-model")
        EXPECTED_POINTS_MODEL.train(with_next_score(situations), model_path)
    return EXPECTED_POINTS_MODEL.score(situations, model_path)


def compute_play_values(scored_situations: DataFrame) -> DataFrame:
    """Return each play's ``expected_points`` and expected points added (``epa``).

    ``epa`` is null when the next play is missing from the data.
    """
    lead_cols = ["play_no", "team", "expected_points"]
    ep_after = (
        F.when(F.col("points") > 0, F.col("points"))
        .when(
            F.col("next.play_no") - 1 == F.col("play_no"),
            _signed_for_offense(F.col("next.expected_points"), F.col("next.team")),
        )
        .when(F.col("next").isNull() & F.col("is_late"), 0)
    )
    is_end_of_half = (_seconds_left_in_half() <= LONGEST_PLAY_SECONDS).alias("is_late")
    play_states = scored_situations.select(
        *_HALF_KEY, *lead_cols, "points", is_end_of_half
    )
    return with_next(
        play_states, _HALF_KEY, "play_no", _stretch(), lead_cols, ["game_id"]
    ).select(
        *PLAY_KEY, "expected_points", (ep_after - F.col("expected_points")).alias("epa")
    )


def with_play_values(df: DataFrame, play_values: DataFrame) -> DataFrame:
    """Left join ``play_values`` on the play key, leaving nulls for unmatched rows."""
    return _join_by_play_bucket(_with_play_bucket(df), play_values)


def _join_by_play_bucket(df: DataFrame, play_values: DataFrame) -> DataFrame:
    """Aggregate values into arrays per bucket, join on the bucket and look up each row's play."""
    value_cols = play_values.drop(*PLAY_KEY).columns
    values_by_bucket = (
        _with_play_bucket(play_values)
        .groupBy(*_BUCKET_KEY)
        .agg(F.collect_list(F.struct("play_no", *value_cols)).alias("_plays"))
        .select(
            *_BUCKET_KEY,
            *(F.col("_plays")[c].alias(f"_{c}") for c in ("play_no", *value_cols)),
        )
    )
    play_index = F.array_position("_play_no", F.col("play_no")).cast("int") - 1
    return (
        df.join(values_by_bucket.hint("merge"), _BUCKET_KEY, "left")
        .withColumns({name: F.get(f"_{name}", play_index) for name in value_cols})
        .drop(*values_by_bucket.drop("game_id").columns)
    )


def expected_points_added(plays: DataFrame, scored_situations: DataFrame) -> DataFrame:
    """Deduplicate records and join each to its play's values from :func:`compute_play_values`.

    A pass and its target are both credited with the play. Plays with an unknown team get nulls.
    """
    records = plays.select(
        "record_id", "season", "week", *PLAY_KEY, "team", "player_id", "play_type"
    )
    # Deduplication and the join share a single shuffle and sort.
    dedup_window = Window.partitionBy(
        *_BUCKET_KEY, *records.drop("game_id").columns
    ).orderBy("record_id")
    deduplicated = (
        _with_play_bucket(records)
        .repartition(*_BUCKET_KEY)
        .withColumn("_is_repeat", F.lag("_stretch").over(dedup_window).isNotNull())
        .filter(~F.col("_is_repeat"))
    )
    epa_records = _join_by_play_bucket(
        deduplicated, compute_play_values(scored_situations)
    )
    return epa_records.select(*records.columns, "expected_points", "epa")


def player_points_added(epa_records: DataFrame) -> DataFrame:
    """Aggregate total EPA, EPA per play and success rate by season, player and role."""
    epa = F.col("epa")
    return (
        epa_records.filter(is_named_player() & is_type(*PLAY_TYPES) & epa.isNotNull())
        .groupBy("season", "player_id", "play_type")
        .agg(
            F.count("*").alias("plays"),
            F.sum(epa).alias("points_added"),
            F.avg(epa).alias("points_added_per_play"),
            F.avg((epa > 0).cast("int")).alias("success_rate"),
        )
    )


def query_expected_points_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all seasons with their play's expected points added."""
    plays, schedules = read_tables(spark, data_dir, "plays", "schedules")
    return expected_points_added(
        plays, with_expected_points(play_situations(plays, schedules))
    )


def query_player_points_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's expected points added by season and role."""
    return player_points_added(query_expected_points_added(spark, data_dir))
