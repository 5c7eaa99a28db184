"""Field goal success probability, and kicker performance relative to expectation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.plays import has_outcome, is_named_player, is_type
from yardbook.models.linear import Classification, clip, known
from yardbook.sources.scratch import create_scratch_folder
from yardbook.sources.tables import read_tables

INDOOR_ROOFS = ("dome", "closed")


def kick_examples(plays: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return deduplicated attempts of known distance, with game conditions and a ``made`` label."""
    made = has_outcome("good").cast("int").alias("made")
    return (
        plays.filter(is_type("kick") & has_outcome("good", "missed"))
        .filter(F.col("kick_distance").isNotNull())
        .select("record_id", "season", "game_id", "player_id", "kick_distance", made)
        .distinct()
        .join(schedules.select("game_id", "wind", "roof"), "game_id", "left")
    )


def _features() -> dict[str, Column]:
    outdoor_wind = clip(known("wind", 8), 0, 50)
    return {
        "distance": clip(F.col("kick_distance"), 0, 100) - 45,
        "wind_speed": F.when(F.col("roof").isin(*INDOOR_ROOFS), 0).otherwise(
            outdoor_wind
        ),
    }


FIELD_GOAL_MODEL = Classification(_features, label="made", output="probability")


def kickers_over_expected(scored_kicks: DataFrame) -> DataFrame:
    """Compare field goals made with those expected of an average kicker, by season and kicker."""
    return (
        scored_kicks.filter(is_named_player())
        .groupBy("season", "player_id")
        .agg(
            F.count("*").alias("kicks"),
            F.sum("made").alias("made"),
            F.sum("probability").alias("expected"),
        )
        .withColumn("over_expected", F.col("made") - F.col("expected"))
    )


def _score_kicks(spark: SparkSession, data_dir: str) -> DataFrame:
    kicks = kick_examples(*read_tables(spark, data_dir, "plays", "schedules"))
    return FIELD_GOAL_MODEL.train_and_score(
        kicks, create_scratch_folder(spark, "field-goal-model")
    )


def query_field_goal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current season's kicks with their predicted success probability."""
    kicks = _score_kicks(spark, data_dir)
    return kicks.select("record_id", "kick_distance", "made", "probability")


def query_kickers_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kicker's field goals over expected for the current season."""
    return kickers_over_expected(_score_kicks(spark, data_dir))
