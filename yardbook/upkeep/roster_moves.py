"""Upsert signings, trades, injuries and cuts into the stored roster."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.rosters.listings import get_latest_roster_entries
from yardbook.sources.scratch import create_scratch_folder
from yardbook.sources.stored_table import StoredTable
from yardbook.sources.tables import read_tables

_ROSTER_KEY = ("season", "gsis_id")
_MOVE_COLUMNS = ("moved_at", "move_id", "team", "status")


def _keep_latest_move(rows: DataFrame) -> DataFrame:
    """Keep the latest row per season and player. A null ``moved_at`` (no move) sorts as oldest."""
    latest_move = F.max(F.struct(*_MOVE_COLUMNS)).alias("latest")
    players = rows.groupBy(*_ROSTER_KEY).agg(
        latest_move, F.bool_and("inserted").alias("inserted")
    )
    return players.select(*_ROSTER_KEY, "latest.*", "inserted")


@dataclass(frozen=True)
class CurrentRoster:
    """One stored row per season and player, with the move that set its team and status."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> StoredTable:
        return StoredTable(self.spark, self.path)

    def store(self, rosters: DataFrame) -> None:
        """Initialize the table with the latest roster entry per season and player."""
        initial_metadata = {
            "moved_at": F.lit(None).cast("timestamp"),
            "move_id": F.lit(None).cast("bigint"),
            "inserted": F.lit(False),
        }
        self.table.overwrite(
            get_latest_roster_entries(rosters, ["team", "status"]).withColumns(
                initial_metadata
            )
        )

    def merge(self, moves: DataFrame) -> None:
        """Upsert ``moves`` into the affected season partitions.

        The move with the latest effective time is kept, regardless of arrival order. Players
        missing from the roster are added and flagged as ``inserted``.
        """
        changes = moves.filter(F.col("gsis_id").isNotNull()).select(
            *_ROSTER_KEY, *_MOVE_COLUMNS
        )
        self.table.merge(changes.withColumn("inserted", F.lit(True)), _keep_latest_move)

    def read(self) -> DataFrame:
        return self.table.read().select(
            *_ROSTER_KEY, "team", "status", "move_id", "inserted"
        )


def query_roster_moves_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored roster after upserting all moves."""
    rosters, moves = read_tables(spark, data_dir, "rosters", "roster_moves")
    roster = CurrentRoster(spark, create_scratch_folder(spark, "roster"))
    roster.store(rosters)
    roster.merge(moves)
    return roster.read()
