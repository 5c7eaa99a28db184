"""Exactly-once ingestion of the live play feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from yardbook.functions.games import opponent
from yardbook.functions.plays import logged_within
from yardbook.functions.times import HOUR
from yardbook.operators.records import deduplicate_records
from yardbook.sources.scratch import create_scratch_folder
from yardbook.sources.stored_table import LoadBatch, StoredTable
from yardbook.sources.tables import read_table
from yardbook.streaming.feeds import FeedJob


@dataclass(frozen=True)
class PlayLanding(FeedJob):
    """Ingests records into a season-partitioned table, adding ``opponent`` and a ``late`` flag.

    A duplicate has the same season as its original, so deduplication scans only that partition.
    A record is late if it was logged more than an hour after the play.
    """

    schedules: DataFrame

    @property
    def plays(self) -> StoredTable:
        return self.table("plays", rebalance=False)

    def prepare(self, plays: DataFrame) -> DataFrame:
        return plays.withColumn("late", ~logged_within(HOUR))

    def _new_records(self, df: DataFrame, existing_keys: DataFrame | None) -> DataFrame:
        games = self.schedules.select("game_id", "home_team", "away_team")
        records = deduplicate_records(df, games, "game_id", existing_keys)
        return records.select(*df.columns, opponent().alias("opponent"))

    def apply(self, batch_df: DataFrame, load: LoadBatch) -> None:
        self.plays.append_new(batch_df, ["record_id"], load, self._new_records)

    def result(self) -> DataFrame:
        return self.plays.read()


def query_stream_plays_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the play feed to completion and return the ingested records."""
    schedules = read_table(spark, data_dir, "schedules")
    landed_df = PlayLanding(
        spark, create_scratch_folder(spark, "landing"), schedules
    ).catch_up(data_dir)
    return landed_df.select(
        "record_id", "season", "game_id", "player_id", "opponent", "late"
    )
