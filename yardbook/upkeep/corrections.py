"""Merge official play corrections into the stored table and restate the affected exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.names import export_name
from yardbook.functions.plays import basic_stat_aggregates
from yardbook.operators.joins import (
    join_lookup,
    filter_to_batch_keys,
    split_by_bloom_filter,
)
from yardbook.operators.player_stats import SEASON_KEY
from yardbook.operators.ranking import keep_max_by
from yardbook.operators.scope import (
    filter_credited_plays,
    is_in_seasons,
    collect_seasons,
)
from yardbook.sources import files
from yardbook.sources.export_folder import ExportFolder, rebalance_by_season
from yardbook.sources.scratch import materialize, create_scratch_folder, staged
from yardbook.sources.stored_table import StoredTable
from yardbook.sources.tables import read_tables

# Columns that an upsert overwrites, even with nulls. All other columns are preserved.
CORRECTED_COLUMNS = (
    "game_id",
    "season",
    "week",
    "season_type",
    "player_id",
    "play_type",
    "yards",
    "touchdown",
    "kick_distance",
)

_PRECEDENCE_COLUMNS = ["issued_at", "correction_id"]
_STAT_COLUMNS = ("plays", "yards", "touchdowns")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest upsert or delete per record, breaking ties by highest ``correction_id``."""
    changes = corrections.filter(F.col("change_type").isin("upsert", "delete"))
    is_deleted = (F.col("change_type") == "delete").alias("deleted")
    changes = changes.select(
        "record_id", *CORRECTED_COLUMNS, *_PRECEDENCE_COLUMNS, is_deleted
    )
    return keep_max_by(changes, ["record_id"], _PRECEDENCE_COLUMNS)


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop exact duplicates, comparing full rows only where ``record_id`` may be duplicated."""
    duplicate_ids = records.groupBy("record_id").count().filter(F.col("count") > 1)
    candidates, unique_records = split_by_bloom_filter(
        records, materialize(duplicate_ids.select("record_id")), "record_id"
    )
    return unique_records.union(candidates.distinct())


@dataclass(frozen=True)
class CorrectedPlays:
    """A stored plays table, partitioned by season, that corrections are merged into.

    Each record tracks its last applied correction, and deleted records are kept as tombstones.
    Merging a late-arriving older correction, or replaying the same one, is therefore a no-op.
    """

    spark: SparkSession
    path: str

    @property
    def table(self) -> StoredTable:
        return StoredTable(self.spark, self.path, rebalance=False)

    def store(self, plays: DataFrame) -> None:
        """Initialize the table with deduplicated ``plays``."""
        initial_metadata = {
            "issued_at": F.lit(None).cast("timestamp"),
            "correction_id": F.lit(None).cast("bigint"),
            "deleted": F.lit(False),
        }
        self.table.overwrite(_deduplicate_records(plays).withColumns(initial_metadata))

    def merge(self, corrections: DataFrame) -> list[int]:
        """Apply ``corrections`` in one commit and return the seasons that had to be rewritten."""
        latest_corrections = materialize(get_latest_corrections(corrections))
        stored_candidates, _ = split_by_bloom_filter(
            self.table.read(), latest_corrections, "record_id"
        )
        current_records = filter_to_batch_keys(
            stored_candidates, latest_corrections, ["record_id"]
        ).select(
            "record_id",
            F.col("season").alias("stored_season"),
            F.struct(*_PRECEDENCE_COLUMNS).alias("in_force"),
            *stored_candidates.drop(*latest_corrections.columns).columns,
        )
        is_newer = F.col("in_force").isNull() | (
            F.struct(*_PRECEDENCE_COLUMNS) > F.col("in_force")
        )
        changes = materialize(
            latest_corrections.join(current_records, "record_id", "left").filter(
                is_newer
            )
        )

        affected_season = F.explode(
            F.array_compact(F.array("season", "stored_season"))
        ).alias("season")
        seasons = collect_seasons(changes.select(affected_season))
        if seasons:
            candidates, unmatched = split_by_bloom_filter(
                self.table.read(seasons), changes, "record_id"
            )
            unchanged = unmatched.unionByName(
                candidates.join(changes, "record_id", "left_anti")
            )
            self.table.replace(
                changes.select(*stored_candidates.columns).unionByName(unchanged),
                seasons,
            )
        return seasons

    def read(self) -> DataFrame:
        """Return non-deleted records with the ``correction_id`` of their latest upsert, if any."""
        return self.table.read().filter(~F.col("deleted")).drop("issued_at", "deleted")


def _aggregate_player_stats(records: DataFrame) -> DataFrame:
    return (
        filter_credited_plays(records, "REG")
        .groupBy(*SEASON_KEY)
        .agg(*basic_stat_aggregates())
    )


def _select_stat_inputs(records: DataFrame) -> DataFrame:
    return records.select("record_id", "season_type", *SEASON_KEY, "yards", "touchdown")


def _diff_player_stats(old_stats: DataFrame, new_stats: DataFrame) -> DataFrame:
    def nest_stats(stats: DataFrame, version: str) -> DataFrame:
        return stats.select(*SEASON_KEY, F.struct(*_STAT_COLUMNS).alias(version))

    def extract_stat(version: str, name: str) -> Column:
        return F.col(version)[name].alias(f"{version}_{name}")

    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    stat_columns = (
        extract_stat(version, name)
        for name in _STAT_COLUMNS
        for version in ("old", "new")
    )
    return (
        nest_stats(old_stats, "old")
        .join(nest_stats(new_stats, "new"), list(SEASON_KEY), "full")
        .filter(~before.eqNullSafe(after))
        .select(*SEASON_KEY, change_type.alias("change"), *stat_columns)
    )


@dataclass(frozen=True)
class OfficialStats:
    """Exports of regular-season totals, built from deduplicated plays and their corrections."""

    spark: SparkSession
    output: str

    @property
    def folder(self) -> ExportFolder:
        return ExportFolder(
            self.spark, files.join(self.output, "official_stats"), "season_data"
        )

    @property
    def restatements(self) -> StoredTable:
        """The table of player stats restated by each season's latest refresh."""
        return StoredTable(self.spark, files.join(self.output, "restatements"))

    def export(self, plays: DataFrame) -> None:
        """Export totals for every season in ``plays`` without applying corrections."""
        stats = materialize(
            _aggregate_player_stats(_select_stat_inputs(plays).distinct())
        )
        self.folder.write(rebalance_by_season(stats), collect_seasons(stats), "REG")

    def _stored_lines(self, schema_source: DataFrame, seasons: list[int]) -> DataFrame:
        export_names = {
            export_name(self.folder.prefix, season, "REG") for season in seasons
        }
        return self.folder.read(
            schema_source.schema, export_names & set(self.folder.names())
        ).drop("export_name")

    def refresh(self, plays: DataFrame, corrections: DataFrame) -> DataFrame:
        """Re-export the seasons whose totals ``corrections`` change and return the changed rows.

        ``corrections`` must be the full correction history. Only the affected player seasons are
        recomputed and compared with the existing exports, so a rerun finds no changes. An affected
        season without a completed export is computed in full.
        """
        latest_corrections = materialize(get_latest_corrections(corrections))
        records = _select_stat_inputs(plays)
        # Include superseded upserts too: an earlier refresh may have credited their players.
        original_keys = filter_to_batch_keys(
            records, latest_corrections, ["record_id"]
        ).select(*SEASON_KEY)
        affected_keys = materialize(
            original_keys.union(corrections.select(*SEASON_KEY)).dropna().distinct()
        )
        affected_seasons = collect_seasons(affected_keys)
        existing_exports = self.folder.names()
        missing_seasons = [
            s
            for s in affected_seasons
            if export_name(self.folder.prefix, s, "REG") not in existing_exports
        ]
        affected_keys = affected_keys.union(
            records.filter(is_in_seasons(missing_seasons)).select(*SEASON_KEY)
        )

        affected_records = filter_to_batch_keys(
            filter_credited_plays(records.filter(is_in_seasons(affected_seasons))),
            affected_keys,
            SEASON_KEY,
        )
        upserts = _select_stat_inputs(latest_corrections.filter(~F.col("deleted")))
        corrected_records = (
            affected_records.distinct()
            .join(latest_corrections, "record_id", "anti")
            .unionByName(upserts)
        )
        new_stats = materialize(_aggregate_player_stats(corrected_records))
        old_stats = filter_to_batch_keys(
            self._stored_lines(new_stats, affected_seasons), affected_keys, SEASON_KEY
        )
        stats_diff = materialize(_diff_player_stats(old_stats, new_stats))

        # Write the diff first: it cannot be recomputed once the export is overwritten.
        changed_seasons = collect_seasons(stats_diff)
        self.restatements.replace(stats_diff, changed_seasons)
        exported_stats = self._stored_lines(new_stats, changed_seasons)
        unaffected_stats = join_lookup(
            exported_stats, affected_keys.distinct(), SEASON_KEY, "anti"
        )
        with staged(unaffected_stats.unionByName(new_stats)) as merged_stats:
            written_seasons = self.folder.write(
                rebalance_by_season(merged_stats), changed_seasons, "REG"
            )
        for season in set(changed_seasons) - set(written_seasons):
            self.folder.write_empty(new_stats.schema, season, "REG")
        return self.restatements.read(changed_seasons)


def query_play_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored plays after merging all corrections."""
    plays, corrections = read_tables(spark, data_dir, "plays", "play_corrections")
    corrected_plays = CorrectedPlays(spark, create_scratch_folder(spark, "plays"))
    corrected_plays.store(plays)
    corrected_plays.merge(corrections)
    return corrected_plays.read().select(
        "record_id", *CORRECTED_COLUMNS, "correction_id"
    )


def query_corrected_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player season stats restated by corrections."""
    plays, corrections = read_tables(spark, data_dir, "plays", "play_corrections")
    stats = OfficialStats(spark, create_scratch_folder(spark, "exports"))
    stats.export(plays)
    return stats.refresh(plays, corrections)
