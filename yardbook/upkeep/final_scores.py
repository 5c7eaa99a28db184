"""Merge final scores from the live feed into the stored schedule."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.sources import files
from yardbook.sources.score_feed import (
    latest_per_game,
    parse_messages,
    quarantine_messages,
)
from yardbook.sources.scratch import create_scratch_folder, staged
from yardbook.sources.stored_table import StoredTable
from yardbook.sources.tables import read_tables

_MESSAGE_COLUMNS = ("home_score", "away_score", "revision", "message_id")


def _score() -> Column:
    return F.struct("home_score", "away_score")


@dataclass(frozen=True)
class ScoredSchedule:
    """The schedule under ``path``, partitioned by season, and a quarantine of rejected messages."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> StoredTable:
        return StoredTable(self.spark, files.join(self.path, "games"))

    @property
    def quarantine(self) -> StoredTable:
        return StoredTable(self.spark, files.join(self.path, "quarantine"), "period")

    def store(self, schedules: DataFrame) -> None:
        """Initialize the table from ``schedules``, keeping original scores for change detection."""
        initial_metadata = {
            "revision": F.lit(None).cast("int"),
            "message_id": F.lit(None).cast("bigint"),
            "scheduled_score": _score(),
        }
        self.table.overwrite(schedules.withColumns(initial_metadata))

    def merge(self, feed: DataFrame) -> None:
        """Update each game's score from its ``final`` message with the highest revision.

        Only seasons with a ``final`` message are rewritten. Invalid messages and those for unknown
        games are quarantined.
        """
        games = self.table.read()
        known_games = games.select("game_id", F.lit(True).alias("known"))
        rejection_reason = F.when(~F.col("valid"), "invalid").when(
            F.col("known").isNull(), "unknown_game"
        )
        with staged(
            parse_messages(feed.distinct()).join(known_games, "game_id", "left")
        ) as messages:
            quarantine_messages(self.quarantine, messages, rejection_reason)
            final_scores = messages.filter(F.col("valid") & (F.col("state") == "final"))
            final_scores = latest_per_game(
                final_scores.select("game_id", *_MESSAGE_COLUMNS)
            )
            self.table.merge(
                games.drop(*_MESSAGE_COLUMNS).join(final_scores, "game_id"),
                latest_per_game,
            )

    def read(self) -> DataFrame:
        """Return all games with their score ``revision`` and a ``changed``-from-original flag."""
        games = self.table.read().withColumn(
            "changed", _score() != F.col("scheduled_score")
        )
        return games.drop("scheduled_score", "message_id")


def query_schedule_results_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every game's score after merging the feed's final scores."""
    schedules, feed = read_tables(spark, data_dir, "schedules", "score_feed")
    schedule = ScoredSchedule(spark, create_scratch_folder(spark, "schedule"))
    schedule.store(schedules)
    schedule.merge(feed)
    return schedule.read().select(
        "game_id", "season", "home_score", "away_score", "revision", "changed"
    )
