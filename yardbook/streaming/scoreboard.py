"""Track the latest score and state of each game from out-of-order messages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.sources.score_feed import (
    latest_per_game,
    parse_messages,
    quarantine_messages,
)
from yardbook.sources.scratch import create_scratch_folder, staged
from yardbook.sources.stored_table import LoadBatch, StoredTable
from yardbook.streaming.feeds import FeedJob

_SCORE_COLUMNS = (
    "game_id",
    "message_id",
    "revision",
    "state",
    "home_score",
    "away_score",
)


@dataclass(frozen=True)
class Scoreboard(FeedJob):
    """Upserts the highest revision for each game and quarantines invalid messages.

    Games are hash-partitioned by ID into ``buckets`` partitions, so a batch reads only the buckets
    that contain its games. Set ``buckets`` well above the number of games per batch, and do not
    change it for an existing job folder.
    """

    buckets: int = 64

    feeds = ("score_feed",)

    @property
    def scores(self) -> StoredTable:
        return self.table("scoreboard", "bucket")

    @property
    def quarantine(self) -> StoredTable:
        return self.table("quarantine", "period")

    def prepare(self, feed: DataFrame) -> DataFrame:
        return parse_messages(feed)

    def apply(self, batch_df: DataFrame, load: LoadBatch) -> None:
        with staged(batch_df) as messages:
            quarantine_messages(
                self.quarantine, messages, F.when(~F.col("valid"), "invalid"), load
            )
            bucket = F.pmod(F.hash("game_id"), F.lit(self.buckets)).alias("bucket")
            scores = messages.filter("valid").select(*_SCORE_COLUMNS, bucket)
            self.scores.merge(scores, latest_per_game, load)

    def result(self) -> DataFrame:
        return self.scores.read().select(*_SCORE_COLUMNS)


def query_stream_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the score feed to completion and return the scoreboard."""
    return Scoreboard(spark, create_scratch_folder(spark, "scoreboard")).catch_up(
        data_dir
    )
