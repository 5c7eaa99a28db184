"""Update season totals incrementally with each new batch of plays."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.operators.cleaning import zero_fill
from yardbook.operators.player_stats import (
    SEASON_KEY,
    combine_lines,
    default_measures,
    named,
)
from yardbook.operators.scope import DEFAULT_SEASON_TYPE, filter_credited_plays
from yardbook.sources import files
from yardbook.sources.scratch import staged
from yardbook.sources.stored_table import LoadBatch, StoredTable

_APPEARANCE_KEY = ("game_id", *SEASON_KEY)


@dataclass(frozen=True)
class SeasonTotals:
    """Stored totals per season and player: ``games``, the default measures and ``yards``.

    A game's rows can span several batches, so player appearances are tracked in a separate table
    to avoid double-counting games. Earlier batches are never reread.
    """

    spark: SparkSession
    path: str
    season_type: str = DEFAULT_SEASON_TYPE

    @property
    def totals(self) -> StoredTable:
        return StoredTable(self.spark, files.join(self.path, "totals"))

    @property
    def appearances(self) -> StoredTable:
        return StoredTable(self.spark, files.join(self.path, "appearances"))

    def add(self, plays: DataFrame, batch: LoadBatch) -> None:
        """Merge a batch into the totals. A retry completes an interrupted batch or is a no-op."""
        if self.totals.has_load(batch):
            return
        measures = named({**default_measures(), "yards": F.sum("yards")})
        game_stats = (
            filter_credited_plays(plays, self.season_type)
            .groupBy(*_APPEARANCE_KEY)
            .agg(*measures)
        )
        with staged(game_stats) as game_stats:
            new_appearances = self.appearances.append_new(
                game_stats.select(*_APPEARANCE_KEY), _APPEARANCE_KEY, batch
            )
            increments = new_appearances.withColumn("games", F.lit(1))
            increments = increments.unionByName(
                game_stats, allowMissingColumns=True
            ).drop("game_id")
            self.totals.merge(
                increments, lambda stats: combine_lines(stats, SEASON_KEY), batch
            )

    def read(self, seasons: list[int] | None = None) -> DataFrame:
        """Return zero-filled totals for the given seasons, or for all seasons by default."""
        return zero_fill(self.totals.read(seasons))
