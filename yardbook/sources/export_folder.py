"""A dataset folder of per-season CSV exports that supports parallel reads and writes.

An export is a directory of part files. Every part includes the header, and ``season`` is kept as a
column in the files. Each export is double-buffered across two copies::

    <folder>/export=roster_data_2025/export_copy=a/part-*.csv
    <folder>/export=roster_data_2025/export_copy=a/_COMPLETE-<revision>-<number of parts>
    <folder>/export=roster_data_2025/export_copy=b/...

The active copy is the one with the highest revision and no missing parts. A rerun writes the
inactive copy and activates it by creating an empty ``_COMPLETE`` marker. This is atomic on every
file system, so an interrupted run never leaves a season without its export, and a rerun does not
delete files from under a reader. The previous copy is retained until the next rerun.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardbook.functions.names import EXTENSION, export_name, export_stem, with_extension
from yardbook.session import map_concurrently
from yardbook.sources import files
from yardbook.sources.csv_format import csv_writer
from yardbook.sources.csv_parts import MAX_PART_BYTES, replace_csv_folders
from yardbook.sources.frames import create_local_dataframe
from yardbook.sources.season_folder import (
    SeasonRowCounter,
    SeasonFolder,
    select_export_columns,
)

_EXPORT = "export"
_COPY = "export_copy"
_NUMBER = "export_number"
_MARKER_PATTERN = re.compile(
    f"{_EXPORT}=(.+)/{_COPY}=([ab])/_COMPLETE-([0-9]+)-([0-9]+)"
)


def rebalance_by_season(df: DataFrame) -> DataFrame:
    """Rebalance partitions to co-locate each season's rows after a shuffle.

    A small season is then written as one file, while Spark splits a large one across tasks.
    """
    return df.hint("rebalance", "season")


class _CompletionMarker(NamedTuple):
    """The fields parsed from the path of a ``_COMPLETE`` marker file."""

    revision: int
    copy: str
    parts: int


@dataclass(frozen=True)
class ExportFolder(SeasonFolder):
    """Exports stored as directories of part files, each up to roughly ``max_part_bytes``."""

    max_part_bytes: int = MAX_PART_BYTES

    def locations(self) -> dict[str, str]:
        return self._locations(age=0)

    def _locations(self, age: int) -> dict[str, str]:
        """Map each export to its active copy or, if ``age`` is 1, its previous copy if any."""
        return {
            name: self._copy(name, copy)
            for name, markers in self._marks().items()
            for copy in islice(self._finished(name, markers), age + 1)
        }

    def before_reruns(self) -> SeasonFolder:
        """Return a view that reads each export as it was before its last rerun, if any."""
        return _PreviousExportView(self.spark, self.path, self.prefix)

    def location(self, name: str) -> str:
        """Return an export's active path, or its target path if it was never completed."""
        return self._copy(name, next(self._finished(name, self._marks()[name]), "a"))

    def unfinished(self) -> list[str]:
        export_dirs = files.list_names(self.spark, self.path, f"{_EXPORT}=*")
        names = {entry.partition("=")[2] + EXTENSION for entry in export_dirs}
        return sorted(names.difference(self.locations()))

    def gather(self, df: DataFrame) -> DataFrame:
        return rebalance_by_season(df)

    def write_empty(
        self, schema: StructType, season: int, season_type: str | None = None
    ):
        """Replace an export with a header-only file when all of its records have been removed."""
        name = export_name(self.prefix, season, season_type)
        markers = self._marks()[name]
        copy = self._spare(name, markers)
        writer = csv_writer(create_local_dataframe(self.spark, [], schema))
        writer.save(self._copy(name, copy), mode="overwrite")
        self._switch(name, copy, markers)

    def roll_back(self, name: str) -> None:
        """Restore the copy replaced by the last rerun. A second call undoes the rollback."""
        markers = self._marks()[name]
        previous_copies = list(self._finished(name, markers))[1:]
        if not previous_copies:
            raise FileNotFoundError(f"found no earlier copy of {name} in {self.path}")
        self._switch(name, *previous_copies, markers)

    def _publish(
        self,
        df: DataFrame,
        counter: SeasonRowCounter,
        season_type: str | None,
        split_by: str,
    ) -> None:
        markers = self._marks()
        names = {
            season: export_name(self.prefix, season, season_type)
            for season in counter.seasons
        }
        target_copies = {
            season: self._spare(name, markers[name]) for season, name in names.items()
        }
        is_copy_b = F.col(split_by).isin(
            [season for season, copy in target_copies.items() if copy == "b"]
        )
        first_season = min(names)
        season_span = max(names) - min(names) + 1
        routing_columns = {
            _EXPORT: export_stem(self.prefix, season_type, split_by),
            _COPY: F.when(is_copy_b, "b").otherwise("a"),
            _NUMBER: F.col(split_by).cast("int") - first_season,
        }
        export_df = select_export_columns(
            counter.watch(df, split_by).withColumns(routing_columns), split_by
        )
        replace_csv_folders(
            export_df,
            self.path,
            [_EXPORT, _COPY],
            _NUMBER,
            season_span,
            self.max_part_bytes,
        )

        def commit_season(season: int) -> None:
            self._switch(names[season], target_copies[season], markers[names[season]])

        map_concurrently(self.spark, commit_season, counter.records())

    def _scan(self, reader: DataFrameReader, locations: Sequence[str]) -> DataFrame:
        reader = reader.options(
            recursiveFileLookup=True, pathGlobFilter=f"*{EXTENSION}"
        )
        df = reader.load([files.escape_glob(location) for location in locations])
        path_suffix = F.substring_index(
            df.metadataColumn("_metadata").file_path, f"/{_EXPORT}=", -1
        )
        return df.withColumn(
            "export_name", with_extension(F.substring_index(path_suffix, "/", 1))
        )

    def _copy(self, name: str, copy: str) -> str:
        return files.join(
            self.path, f"{_EXPORT}={name.removesuffix(EXTENSION)}", f"{_COPY}={copy}"
        )

    def _marks(self) -> dict[str, list[_CompletionMarker]]:
        """Return the completion markers by export name, latest first."""
        markers = defaultdict(list)
        paths = files.glob(self.spark, self.path, f"{_EXPORT}=*/{_COPY}=*/_COMPLETE-*")
        for stem, copy, revision, parts in (
            m.groups() for m in map(_MARKER_PATTERN.fullmatch, paths) if m
        ):
            markers[stem + EXTENSION].append(
                _CompletionMarker(int(revision), copy, int(parts))
            )
        for export_markers in markers.values():
            export_markers.sort(reverse=True)
        return markers

    def _count_parts(self, name: str, copy: str) -> int:
        return files.count_matches(self.spark, self._copy(name, copy), f"*{EXTENSION}")

    def _finished(self, name: str, markers: list[_CompletionMarker]) -> Iterator[str]:
        """Yield the copies whose part count matches their latest marker, active copy first."""
        expected_parts = {}
        for marker in markers:
            expected_parts.setdefault(marker.copy, marker.parts)
        return (
            copy
            for copy, parts in expected_parts.items()
            if parts == self._count_parts(name, copy)
        )

    def _spare(self, name: str, markers: list[_CompletionMarker]) -> str:
        return "b" if next(self._finished(name, markers), None) == "a" else "a"

    def _switch(self, name: str, copy: str, markers: list[_CompletionMarker]) -> None:
        revision = 1 + max((marker.revision for marker in markers), default=0)
        marker = f"_COMPLETE-{revision}-{self._count_parts(name, copy)}"
        files.touch(self.spark, files.join(self._copy(name, copy), marker))


class _PreviousExportView(ExportFolder):
    def locations(self) -> dict[str, str]:
        return self._locations(age=1)
