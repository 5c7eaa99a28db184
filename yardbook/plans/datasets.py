"""Exportable dataset definitions: source tables, transformations and output names."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from yardbook.operators.cleaning import project_roster
from yardbook.operators.player_stats import (
    Measures,
    default_measures,
    season_stats,
    weekly_stats,
)
from yardbook.operators.scope import of_season_type
from yardbook.sources import files
from yardbook.sources.export_folder import ExportFolder
from yardbook.sources.schemas import (
    PLAYS,
    incomplete_columns,
    cast_to_declared_types,
    drop_incomplete_columns,
)
from yardbook.sources.season_folder import SeasonFolderFactory


@dataclass(frozen=True)
class Dataset:
    """The definition of an exportable dataset.

    Attributes:
        name: Folder name under the output root.
        prefix: Prefix for export names.
        table: Source table name.
        build: Transforms the input DataFrame into the rows to export for a season type.
        by_season_type: Whether the season type applies; if so, it is part of the export name.
        aggregated: Whether ``build`` shuffles, in which case rows are clustered by season
            before the write.
        split_by: Output column that assigns each row to a season's export.
    """

    name: str
    prefix: str
    table: str
    build: Callable[[DataFrame, str | None], DataFrame]
    by_season_type: bool = False
    aggregated: bool = False
    split_by: str = "season"

    def lines(self, df: DataFrame, season_type: str | None) -> DataFrame:
        """Build the rows to export. Fails if a required column is missing from any input file."""
        if incomplete_columns(df):
            self.build(drop_incomplete_columns(df), season_type)
        return self.build(df, season_type)

    def folder(
        self, spark: SparkSession, output: str, kind: SeasonFolderFactory = ExportFolder
    ):
        """Return the dataset's folder under the ``output`` root."""
        return kind(spark, files.join(output, self.name), self.prefix)


def stats_dataset(
    name: str,
    prefix: str,
    agg_fn: Callable[[DataFrame, str, Measures], DataFrame],
    measures_factory: Callable[[], Measures] = default_measures,
) -> Dataset:
    """Define a player statistics dataset at the grain produced by ``agg_fn``."""

    def build(plays: DataFrame, season_type: str) -> DataFrame:
        return agg_fn(
            cast_to_declared_types(plays, PLAYS), season_type, measures_factory()
        )

    return Dataset(name, prefix, "plays", build, by_season_type=True, aggregated=True)


SEASON_STATS = stats_dataset("season_stats", "season_data", season_stats)
WEEKLY_STATS = stats_dataset("weekly_stats", "weekly_data", weekly_stats)
ROSTER = Dataset(
    "roster_data", "roster_data", "rosters", lambda df, _: project_roster(df)
)
SCHEDULE = Dataset("schedule_data", "schedule_data", "schedules", lambda df, _: df)
RAW_PLAYS = Dataset(
    "play_data", "play_data", "plays", of_season_type, by_season_type=True
)

# The four datasets in a standard export run, keyed by name.
DATASETS = {
    dataset.name: dataset for dataset in (SEASON_STATS, WEEKLY_STATS, ROSTER, SCHEDULE)
}
