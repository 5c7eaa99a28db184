"""Play feed monitoring: arrival latency, and sessionization to find gaps within games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.plays import delay_micros, logged_within
from yardbook.functions.times import DAY, MICROS_PER_SECOND, micros_between, time_bucket
from yardbook.operators.ranking import keep_max_by
from yardbook.session import clone_session
from yardbook.sources.scratch import create_scratch_folder, staged
from yardbook.sources.stored_table import LoadBatch, StoredTable
from yardbook.streaming.feeds import FeedJob

LATE_AFTER_SECONDS = 600
SESSION_GAP_SECONDS = 600

_STATE_STORE_PARTITIONS = 4


class FeedDelay(FeedJob):
    """Aggregates row counts, late rows (over ten minutes) and delay seconds per UTC hour of play.

    State is one row per hour regardless of volume, so it is kept in Spark's state store.
    """

    output_mode = "update"

    @property
    def hours(self) -> StoredTable:
        return self.table("feed_delay", "period")

    def prepare(self, plays: DataFrame) -> DataFrame:
        # A decimal sum is exact, so the mean does not depend on how rows were batched.
        total_delay = F.sum(delay_micros().cast("decimal(28,0)")).cast("double")
        hourly_stats = (
            plays.filter(F.col("played_at").isNotNull())
            .groupBy(F.window("played_at", "1 hour"))
            .agg(
                F.count("*").alias("records"),
                F.count_if(~logged_within(LATE_AFTER_SECONDS)).alias("late_records"),
                (total_delay / F.count("*") / MICROS_PER_SECOND).alias("mean_delay"),
                (F.max(delay_micros()) / MICROS_PER_SECOND).alias("max_delay"),
            )
        )
        return hourly_stats.select(F.col("window.start").alias("hour_start"), "*").drop(
            "window"
        )

    def feed_session(self) -> SparkSession:
        # A query opens one state store per shuffle partition, fixed by the session config on first
        # start. The thousands typical on a cluster would be excessive for so little state.
        return clone_session(
            self.spark, {"spark.sql.shuffle.partitions": _STATE_STORE_PARTITIONS}
        )

    def apply(self, batch_df: DataFrame, load: LoadBatch) -> None:
        def get_latest_per_hour(df: DataFrame) -> DataFrame:
            return keep_max_by(df, ["hour_start"], ["records"])

        # Evaluating a batch commits its state, so materialize it exactly once, even if it is a
        # replay that was already applied to the table.
        with staged(
            batch_df.withColumn("period", time_bucket("hour_start", 365 * DAY))
        ) as changes:
            self.hours.merge(changes, get_latest_per_hour, load)

    def result(self) -> DataFrame:
        return self.hours.read().drop("period")


def _session_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("records").alias("records"),
        F.min("first_play_no").alias("first_play_no"),
        F.max("last_play_no").alias("last_play_no"),
    ]


def _merge_sessions(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge intervals that overlap or are separated by at most the session gap."""
    window_spec = Window.partitionBy(*keys).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = micros_between(previous_end, "started_at")
    return (
        intervals.withColumn("after_gap", gap > SESSION_GAP_SECONDS * MICROS_PER_SECOND)
        .withColumn("session", F.count_if("after_gap").over(window_spec))
        .groupBy(*keys, "session")
        .agg(*_session_aggregates())
        .drop("session")
    )


class GameSessions(FeedJob):
    """Sessionizes each game's plays, starting a new session after a gap of over ten minutes.

    Rows in the same ten-minute slot always share a session, so each batch is pre-aggregated by
    slot before sorting. A late row can merge existing sessions. Sessions are partitioned by week,
    and those that span a week boundary are merged on read.
    """

    @property
    def sessions(self) -> StoredTable:
        return self.table("sessions", "period")

    def prepare(self, plays: DataFrame) -> DataFrame:
        return plays.filter(F.col("played_at").isNotNull()).select(
            "game_id",
            F.col("played_at").alias("started_at"),
            F.col("played_at").alias("ended_at"),
            F.lit(1).alias("records"),
            F.col("play_no").alias("first_play_no"),
            F.col("play_no").alias("last_play_no"),
        )

    def apply(self, batch_df: DataFrame, load: LoadBatch) -> None:
        period = time_bucket("started_at", 7 * DAY).alias("period")
        slot = time_bucket("started_at", SESSION_GAP_SECONDS).alias("slot")
        slots = (
            batch_df.groupBy("game_id", period, slot)
            .agg(*_session_aggregates())
            .drop("slot")
        )
        self.sessions.merge(
            slots,
            lambda intervals: _merge_sessions(intervals, "game_id", "period"),
            load,
        )

    def result(self) -> DataFrame:
        return _merge_sessions(self.sessions.read(), "game_id")


def query_stream_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the play feed to completion and return hourly volume and delay metrics."""
    return FeedDelay(spark, create_scratch_folder(spark, "feed-delay")).catch_up(
        data_dir
    )


def query_stream_game_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the play feed to completion and return each game's sessions."""
    return GameSessions(spark, create_scratch_folder(spark, "game-sessions")).catch_up(
        data_dir
    )
