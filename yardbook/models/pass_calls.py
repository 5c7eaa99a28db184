"""Pass probability by game situation, and pass rate over expected by team."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.plays import is_type
from yardbook.models.linear import Classification
from yardbook.models.situation import (
    SITUATION_COLUMNS,
    down_and_distance,
    field_left,
    lead,
    time_left,
)
from yardbook.sources.scratch import create_scratch_folder
from yardbook.sources.tables import read_table


def call_examples(plays: DataFrame) -> DataFrame:
    """Return distinct passes and rushes with a known down and distance, labeled ``is_pass``."""
    is_pass = is_type("pass").cast("int").alias("is_pass")
    return (
        plays.filter(is_type("pass", "rush") & F.col("down").between(1, 4))
        .filter(F.col("yards_to_go").isNotNull())
        .select("record_id", "season", "team", *SITUATION_COLUMNS, is_pass)
        .distinct()
    )


def _features() -> dict[str, Column]:
    return {
        **down_and_distance(),
        "field_left": field_left(),
        "time_left": time_left(),
        "lead": lead(),
        "late_lead": lead() * (1 - time_left()),
    }


# Team is deliberately not a feature: team tendencies are measured against this baseline.
PASS_CALL_MODEL = Classification(_features, label="is_pass", output="probability")


def pass_rate_over_expected(scored_calls: DataFrame) -> DataFrame:
    """Compare actual and expected pass rates per season and team."""
    return (
        scored_calls.filter(F.col("team").isNotNull())
        .groupBy("season", "team")
        .agg(
            F.count("*").alias("plays"),
            F.avg("is_pass").alias("pass_rate"),
            F.avg("probability").alias("expected_rate"),
        )
        .withColumn("over_expected", F.col("pass_rate") - F.col("expected_rate"))
    )


def _score_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = call_examples(read_table(spark, data_dir, "plays"))
    return PASS_CALL_MODEL.train_and_score(
        calls, create_scratch_folder(spark, "pass-call-model")
    )


def query_pass_call_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current season's passes and rushes with their predicted pass probability."""
    return _score_calls(spark, data_dir).select("record_id", "is_pass", "probability")


def query_pass_rate_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's pass rate over expected for the current season."""
    return pass_rate_over_expected(_score_calls(spark, data_dir))
