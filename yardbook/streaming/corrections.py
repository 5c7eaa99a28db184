"""Streaming join of corrections to their plays, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.times import DAY, MICROS_PER_SECOND, micros_between, time_bucket
from yardbook.operators.joins import join_lookup, filter_to_batch_keys
from yardbook.operators.ranking import keep_max_by
from yardbook.sources.scratch import create_scratch_folder, staged
from yardbook.sources.stored_table import LoadBatch, StoredTable
from yardbook.streaming.feeds import FeedJob

# Both sides of the join are partitioned into periods of this length, so a matching play is in
# either the correction's period or the previous one.
REVIEW_WINDOW_SECONDS = 7 * DAY

_CORRECTION_COLUMNS = ("correction_id", "record_id", "issued_at", "new_yards", "period")


class CorrectionMatches(FeedJob):
    """Tracks, in one row per correction, whether it was issued within a week of its logged play.

    A correction whose play has not arrived is written immediately as unmatched and updated later,
    so output never waits for a timeout. ``yards_change`` is the yardage delta of a matched upsert.
    """

    feeds = ("plays", "play_corrections")

    @property
    def plays(self) -> StoredTable:
        return self.table("logged_plays", "period")

    @property
    def matches(self) -> StoredTable:
        return self.table("matches", "period")

    def prepare(self, plays: DataFrame, corrections: DataFrame) -> DataFrame:
        new_yards = F.when(F.col("change_type") == "upsert", F.col("yards")).alias(
            "new_yards"
        )
        correction_events = corrections.select(
            "correction_id", "record_id", "issued_at", new_yards
        )
        return (
            plays.select("record_id", "logged_at", "yards")
            .unionByName(correction_events, allowMissingColumns=True)
            .withColumn(
                "period",
                time_bucket(
                    F.coalesce("logged_at", "issued_at"), REVIEW_WINDOW_SECONDS
                ),
            )
        )

    def apply(self, batch_df: DataFrame, load: LoadBatch) -> None:
        def deduplicate_preferring_matched(df: DataFrame) -> DataFrame:
            return keep_max_by(df, ["correction_id"], ["matched"])

        is_play = F.col("correction_id").isNull()
        incoming_plays = batch_df.filter(is_play).select(
            "record_id", "logged_at", "yards", "period"
        )
        new_plays = self.plays.append_new(incoming_plays, ["record_id"], load)

        pending_df = batch_df.filter(~is_play).select(*_CORRECTION_COLUMNS)
        if self.matches.exists():
            play_periods = self.plays.partitions_written_by(load)
            existing_df = self.matches.read(
                period + offset for period in play_periods for offset in (0, 1)
            )
            unmatched_df = filter_to_batch_keys(
                existing_df.filter(~F.col("matched")), new_plays, ["record_id"]
            )
            pending_df = pending_df.unionByName(
                unmatched_df.select(*_CORRECTION_COLUMNS)
            )
        with staged(self._match(pending_df.distinct())) as changes:
            self.matches.merge(changes, deduplicate_preferring_matched, load)

    def _match(self, corrections: DataFrame) -> DataFrame:
        issued_periods = self.matches.partitions_of(corrections)
        plays = self.plays.read(
            period - offset for period in issued_periods for offset in (0, 1)
        )
        plays = filter_to_batch_keys(plays.drop("period"), corrections, ["record_id"])
        delay = micros_between("logged_at", "issued_at")
        in_review_window = delay.between(0, REVIEW_WINDOW_SECONDS * MICROS_PER_SECOND)
        yards_change = F.col("new_yards").cast("bigint") - F.col("yards")
        return join_lookup(corrections, plays, ["record_id"]).select(
            *_CORRECTION_COLUMNS,
            F.coalesce(in_review_window, F.lit(False)).alias("matched"),
            F.when(in_review_window, yards_change).alias("yards_change"),
        )

    def result(self) -> DataFrame:
        return self.matches.read().select(
            "correction_id", "record_id", "matched", "yards_change"
        )


def query_stream_correction_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds to completion and return the match result for each correction."""
    return CorrectionMatches(spark, create_scratch_folder(spark, "matches")).catch_up(
        data_dir
    )
