"""Input sources that exports can read in batches of seasons."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property
from threading import Lock
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardbook.operators.scope import (
    ANY_SEASON,
    DEFAULT_SEASONS,
    FULL_HISTORY,
    SeasonRange,
    Seasons,
    is_in_seasons,
)
from yardbook.sources import files
from yardbook.sources.failures import DATA_ERRORS
from yardbook.sources.file_index import SEASON_FOLDER_PATTERN, FileIndex
from yardbook.sources.layouts import FileFormat, union_scans
from yardbook.sources.schemas import require_columns
from yardbook.sources.tables import table_path


class SeasonSource(Protocol):
    """Interface for an export's input source."""

    def batches(self, seasons: Sequence[int]) -> list[list[int]]:
        """Group ``seasons`` into batches readable in one scan. Missing seasons may be omitted."""

    def load(self, seasons: Sequence[int]) -> DataFrame:
        """Load the rows for a batch, or for a subset of its seasons."""


class DataFrameSource:
    """A table with one schema for all seasons, filtered by season with predicate pushdown."""

    def __init__(self, scan: Callable[[], DataFrame]):
        self._scan = scan

    @cached_property
    def _rows(self) -> DataFrame:
        return self._scan()

    def batches(self, seasons: Sequence[int]) -> list[list[int]]:
        """Return ``seasons`` as one batch. An unreadable table raises here, failing all seasons."""
        return [list(seasons)] if seasons and self._rows.columns else []

    def load(self, seasons: Sequence[int]) -> DataFrame:
        return self._rows.filter(is_in_seasons(seasons))


def _group_seasons_by_layout(
    index: FileIndex, seasons: Sequence[int]
) -> list[list[int]]:
    """Group ``seasons`` by the schemas of their files, omitting seasons with no files."""
    groups = defaultdict(list)
    for season, layouts in index.layouts(seasons).items():
        groups[layouts].append(season)
    return [batch for layouts, batch in groups.items() if layouts]


class FileFolderSource:
    """A table stored as a folder of files, each with arbitrary seasons and its own schema.

    Each season takes its schema from the files that contain its rows, and only those are scanned.
    """

    def __init__(self, file_format: FileFormat, path: str):
        self._format, self._path = file_format, path

    @cached_property
    def _index(self) -> FileIndex:
        return FileIndex.of(self._format, self._path)

    def batches(self, seasons: Sequence[int]) -> list[list[int]]:
        return _group_seasons_by_layout(self._index, seasons)

    def load(self, seasons: Sequence[int]) -> DataFrame:
        return self._index.scan(seasons).filter(is_in_seasons(seasons))


class PartitionedSource:
    """A folder partitioned by season, where each partition is read with its own schema.

    Only the requested partitions are listed, so a corrupt season cannot affect the others.
    """

    def __init__(self, file_format: FileFormat, path: str, folders: dict[int, str]):
        self._format = file_format
        self._path = path
        self._folders = folders
        self._indexes: dict[frozenset[int], FileIndex] = {}
        self._lock = Lock()

    def _index(self, seasons: Sequence[int]) -> FileIndex:
        """Get or build a cached file index that covers the partitions of ``seasons``."""
        requested = frozenset(seasons)
        with self._lock:
            if not any(requested <= indexed for indexed in self._indexes):
                folders = [self._folders[season] for season in seasons]
                self._indexes[requested] = FileIndex.of(
                    self._format, self._path, folders
                )
            return next(
                index
                for indexed, index in self._indexes.items()
                if requested <= indexed
            )

    def batches(self, seasons: Sequence[int]) -> list[list[int]]:
        available = [season for season in seasons if season in self._folders]
        try:
            return (
                _group_seasons_by_layout(self._index(available), available)
                if available
                else []
            )
        except DATA_ERRORS:
            # Use one batch per season. A bad season raises again on load, for the caller to report.
            return [[season] for season in available]

    def load(self, seasons: Sequence[int]) -> DataFrame:
        return self._index(seasons).scan(seasons).drop("landed_season")


Source = SeasonSource | DataFrame | str | os.PathLike


def open_source(
    spark: SparkSession, source: Source, csv_types: StructType | None = None
) -> SeasonSource:
    """Create a source from a DataFrame, a table path or glob, or a season-partitioned folder.

    Paths are read as Parquet, or as CSV in the export dialect if ``csv_types`` is given. No data
    is read until seasons are loaded.
    """
    if isinstance(source, DataFrame):
        return DataFrameSource(lambda: source)
    if not isinstance(source, (str, os.PathLike)):
        return source

    path = os.fspath(source)
    file_format = FileFormat(spark, csv_types)
    matches = map(
        re.compile(SEASON_FOLDER_PATTERN).fullmatch,
        files.list_names(spark, path, "*season=*"),
    )
    folders = {int(match[1]): files.join(path, match[0]) for match in matches if match}
    if folders or (
        files.is_folder(spark, path) and not any(files.list_names(spark, path))
    ):
        return PartitionedSource(file_format, path, folders)
    if files.is_folder(spark, path) or files.is_glob(spark, path):
        return FileFolderSource(file_format, path)
    return DataFrameSource(lambda: file_format.scan(path))


def scan_with_schema_check(spark: SparkSession, path: str) -> DataFrame:
    """Scan a full Parquet table, marking columns missing from some files as incomplete."""
    parquet = FileFormat(spark)
    if files.is_folder(spark, path) or files.is_glob(spark, path):
        return FileIndex.of(parquet, path).scan_all()
    return parquet.scan(path)


def read_with_schema_check(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table using :func:`scan_with_schema_check`."""
    return scan_with_schema_check(spark, table_path(data_dir, table))


def scan_seasons(
    spark: SparkSession, source: Source, seasons: Seasons = DEFAULT_SEASONS
) -> DataFrame:
    """Scan the requested seasons, filling columns missing from a season with nulls."""
    requested = SeasonRange.of(seasons)
    season_source = open_source(spark, source)
    batches = season_source.batches(list(requested))
    if not batches and isinstance(season_source, FileFolderSource):
        return season_source.load(list(requested))
    if not batches:
        raise FileNotFoundError(f"none of the seasons {requested} has been landed")
    return union_scans([season_source.load(batch) for batch in batches])


def land_seasons(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet partitioned by season, overwriting only the seasons it contains.

    The partition column is a copy of ``season``, so the original keeps its position in the files.
    Columns missing from some input files are rejected, since the write would hide the mismatch.
    """
    require_columns(df, df.columns)
    (
        df.withColumn("landed_season", F.col("season"))
        .write.partitionBy("landed_season")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(os.fspath(path), mode="overwrite")
    )


def land_table(spark: SparkSession, source: Source, path: str) -> None:
    """Write all of ``source`` with :func:`land_seasons`, preserving each season's schema."""
    season_source = open_source(spark, source)
    for batch in season_source.batches(list(SeasonRange.of(ANY_SEASON))):
        land_seasons(season_source.load(batch), path)


def query_plays_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of plays."""
    return scan_seasons(spark, table_path(data_dir, "plays"), FULL_HISTORY)


def query_roster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of rosters, with all stored columns."""
    return scan_seasons(spark, table_path(data_dir, "rosters"), FULL_HISTORY)


def query_schedule_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of game schedules, with all stored columns."""
    return scan_seasons(spark, table_path(data_dir, "schedules"), FULL_HISTORY)
