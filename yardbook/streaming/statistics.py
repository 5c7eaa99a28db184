"""Streaming player statistics from the live play feed, using the same measures as the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.operators.cleaning import zero_fill
from yardbook.operators.player_stats import (
    SEASON_KEY,
    WEEK_KEY,
    combine_lines,
    default_measures,
    named,
)
from yardbook.operators.scope import filter_credited_plays
from yardbook.plans.datasets import SEASON_STATS
from yardbook.sources.export_folder import ExportFolder, rebalance_by_season
from yardbook.sources.scratch import create_scratch_folder
from yardbook.sources.stored_table import LoadBatch, StoredTable
from yardbook.streaming.feeds import FeedJob
from yardbook.upkeep.season_totals import SeasonTotals

_MEASURE_INPUT_COLUMNS = ("play_type", "yards", "touchdown", "kick_distance")


class LiveWeeklyStats(FeedJob):
    """Maintain weekly player statistics, including playoffs, deduplicating plays by ``record_id``.

    The table is partitioned by week, so a micro-batch rewrites only the weeks it has plays for.
    """

    @property
    def lines(self) -> StoredTable:
        return self.table("weekly_stats", "season_week")

    def prepare(self, plays: DataFrame) -> DataFrame:
        return filter_credited_plays(plays, "REG+POST").select(
            "record_id", *WEEK_KEY, *_MEASURE_INPUT_COLUMNS
        )

    def apply(self, batch: DataFrame, load: LoadBatch) -> None:
        key_columns = ("season_week", *WEEK_KEY)
        batch_stats = (
            self.table("counted_records", rebalance=False)
            .append_new(batch, ["record_id"], load)
            .withColumn(
                "season_week", F.col("season").cast("bigint") * 100 + F.col("week")
            )
            .groupBy(*key_columns)
            .agg(*named(default_measures()))
        )
        self.lines.merge(batch_stats, lambda df: combine_lines(df, key_columns), load)

    def result(self) -> DataFrame:
        return zero_fill(self.lines.read().drop("season_week"))


class LiveSeasonExport(FeedJob):
    """Refresh the regular-season statistics export for each season that receives new plays.

    The output files have the same columns and values as the batch export.
    """

    @property
    def totals(self) -> SeasonTotals:
        return SeasonTotals(self.spark, self.path)

    @property
    def folder(self) -> ExportFolder:
        return SEASON_STATS.folder(self.spark, self.path)

    def _lines(self, seasons: list[int]) -> DataFrame:
        season_type = F.lit(self.totals.season_type).alias("season_type")
        totals = self.totals.read(seasons)
        return totals.select(*SEASON_KEY, season_type, "games", *default_measures())

    def prepare(self, plays: DataFrame) -> DataFrame:
        credited_plays = filter_credited_plays(plays, self.totals.season_type)
        return credited_plays.select(
            *SEASON_KEY, "season_type", "game_id", *_MEASURE_INPUT_COLUMNS
        )

    def apply(self, batch: DataFrame, load: LoadBatch) -> None:
        self.totals.add(batch, load)
        seasons = self.totals.totals.partitions_written_by(load)
        self.folder.write(
            rebalance_by_season(self._lines(seasons)), seasons, self.totals.season_type
        )

    def result(self) -> DataFrame:
        return self.folder.read(self._lines([]).schema)


def query_stream_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire play feed and return the weekly player statistics."""
    return LiveWeeklyStats(
        spark, create_scratch_folder(spark, "weekly-stats")
    ).catch_up(data_dir)


def query_stream_season_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire play feed and return the exported season statistics."""
    season_stats = LiveSeasonExport(
        spark, create_scratch_folder(spark, "season-export")
    ).catch_up(data_dir)
    return season_stats.select(
        "export_name", *SEASON_KEY, "games", "plays", "touchdowns"
    )
