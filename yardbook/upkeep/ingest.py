"""Validate raw plays, loading valid records into a clean table and quarantining the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.games import opponent
from yardbook.functions.plays import PLAY_TYPES, is_type
from yardbook.operators.records import deduplicate_records
from yardbook.operators.scope import collect_seasons
from yardbook.sources.schemas import PLAYS, conform_to_schema
from yardbook.sources.scratch import create_scratch_folder
from yardbook.sources.screened_table import ValidatedTable
from yardbook.sources.seasons import scan_with_schema_check
from yardbook.sources.tables import read_table, table_path


def validate_plays(plays: DataFrame, schedules: DataFrame) -> DataFrame:
    """Deduplicate plays, normalize ``play_type``, and add a ``copies`` count and a ``verdict``.

    ``verdict`` is the first validation rule that the record fails, or ``accepted``. Nulls in
    ``yards`` and ``down`` are allowed.
    """
    validation_status = (
        F.when(F.col("player_id").isNull(), "no_player")
        .when(F.col("home_team").isNull(), "unknown_game")
        .when(opponent().isNull(), "wrong_team")
        .when(F.col("play_type").isNull() | ~is_type(*PLAY_TYPES), "bad_play_type")
        .when(~F.col("yards").between(-99, 99), "bad_yards")
        .when(~F.col("down").between(1, 4), "bad_down")
        .otherwise("accepted")
    )
    games = schedules.select("game_id", "home_team", "away_team")
    return (
        deduplicate_records(conform_to_schema(plays, PLAYS), games, "game_id")
        .withColumn("play_type", F.lower(F.trim("play_type")))
        .select(*PLAYS.names, "copies", validation_status.alias("verdict"))
    )


def ingest_plays(plays: DataFrame, schedules: DataFrame, table: ValidatedTable) -> None:
    """Validate ``plays`` and overwrite the seasons it contains, so reruns are idempotent."""
    validated_plays = validate_plays(plays, schedules)
    table.replace(
        validated_plays, F.col("verdict") == "accepted", collect_seasons(plays)
    )


def query_plays_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw plays and return the validation results from the clean and quarantine tables."""
    table = ValidatedTable(spark, create_scratch_folder(spark, "ingest"))
    plays = scan_with_schema_check(spark, table_path(data_dir, "plays"))
    ingest_plays(plays, read_table(spark, data_dir, "schedules"), table)
    records = table.clean().unionByName(table.quarantine())
    return records.select("record_id", "season", "play_type", "verdict", "copies")
