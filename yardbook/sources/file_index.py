"""An index of a table's files by season range and layout (file schema), used for file pruning.

The index is a Spark table with one row per file, built on executors from file footers only. A scan
reads only the files that may contain the requested seasons, one layout at a time. The driver
collects one row per layout and season range, regardless of the number of files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from yardbook.functions.jvm import JavaCallBuilder
from yardbook.operators.scope import (
    ANY_SEASON,
    SeasonRange,
    is_in_seasons,
    collect_seasons,
)
from yardbook.session import map_concurrently
from yardbook.sources import files
from yardbook.sources.failures import DATA_ERRORS
from yardbook.sources.layouts import FileFormat, union_scans
from yardbook.sources.scratch import materialize

# Matches a season partition folder. Valid as both a Python and a Java regex.
SEASON_FOLDER_PATTERN = "(?:landed_)?season=([0-9]+)"
UNREADABLE = "unreadable"

_ALL_SEASONS = SeasonRange.of(ANY_SEASON)
_HAS_RECORDS = "records IS DISTINCT FROM 0"


def _may_contain_seasons(seasons: Collection[int]) -> Column:
    season_array = F.from_json(F.lit(str(sorted(seasons))), "array<int>")
    first = F.col("first_season")
    last = F.col("last_season")
    return F.exists(season_array, lambda season: season.between(first, last))


class FileIndex:
    """An index of the files whose ``uri`` is in ``listing``, under the folder or glob ``root``.

    A file that cannot be read is assigned the layout ``unreadable`` and fails only the scans of
    seasons it may contain. If ``strict`` is set, building the index fails instead.

    Attributes:
        entries: One row per file with its ``uri``, path (``file``), ``layout``, row count
            (``records``) if known, and ``first_season`` and ``last_season`` bounds. The bounds
            come from the partition folder name, falling back to file statistics, then 0 and 9999.
    """

    def __init__(
        self,
        file_format: FileFormat,
        root: str,
        listing: DataFrame,
        strict: bool = False,
    ):
        self._format, self._root = file_format, root
        self._layouts: dict[int, tuple[str, ...]] = {}
        self._lock = Lock()
        self.entries = materialize(self._describe(listing, strict))

    @classmethod
    def of(
        cls, file_format: FileFormat, root: str, folders: Sequence[str] = ()
    ) -> FileIndex:
        """Index all files under ``root``, or only those under ``folders`` if given."""
        return cls(
            file_format,
            root,
            files.list_data_files(file_format.spark, folders or [root]),
        )

    def _describe(self, listing: DataFrame, strict: bool) -> DataFrame:
        java = JavaCallBuilder(self._format.spark)
        uri = java.call(F.col("uri"), "toString", "java.lang.String")
        uri = java.static("java.net.URI.create", "java.net.URI", uri)
        path = java.new("org.apache.hadoop.fs.Path", uri)
        metadata = self._format.describe(path)
        metadata = metadata if strict else java.or_null(metadata)

        root = files.to_absolute_path(self._format.spark, self._root).rstrip("/")
        relative_path = F.substr("file", F.lit(len(root) + 1))
        path_season = F.regexp_extract(
            relative_path, f"/{SEASON_FOLDER_PATTERN}/", 1
        ).try_cast("int")
        return listing.select(
            "uri", java.text(path).alias("file"), metadata.alias("about")
        ).select(
            "uri",
            "file",
            F.coalesce("about.layout", F.lit(UNREADABLE)).alias("layout"),
            "about.records",
            F.coalesce(
                path_season, "about.first_season", F.lit(_ALL_SEASONS.first)
            ).alias("first_season"),
            F.coalesce(
                path_season, "about.last_season", F.lit(_ALL_SEASONS.last)
            ).alias("last_season"),
        )

    def summary(self) -> DataFrame:
        """Count non-empty files and records per layout and season range, with an example path."""
        grouped = self.entries.filter(_HAS_RECORDS).groupBy(
            "layout", "first_season", "last_season"
        )
        return grouped.agg(
            F.count("*").alias("files"),
            F.sum("records").alias("records"),
            F.min("file").alias("example"),
        )

    @cached_property
    def _spans(self) -> dict[str, list[Row]]:
        spans_by_layout = defaultdict(list)
        for span in sorted(self.summary().collect(), key=lambda span: span.example):
            spans_by_layout[span.layout].append(span)
        return dict(spans_by_layout)

    def layouts(self, seasons: Sequence[int]) -> dict[int, tuple[str, ...]]:
        """Map each of ``seasons`` to the layouts of the files that contain its rows."""
        with self._lock:
            if uncached := {
                season for season in seasons if season not in self._layouts
            }:
                spark = self._format.spark
                layouts = list(self._spans)
                season_sets = map_concurrently(
                    spark, lambda layout: self._held(layout, uncached), layouts
                )
                for season in uncached:
                    matching = (
                        layout
                        for layout, present in zip(layouts, season_sets)
                        if season in present
                    )
                    self._layouts[season] = tuple(matching)
        return {season: self._layouts[season] for season in seasons}

    def _held(self, layout: str, seasons: set[int]) -> set[int]:
        """Return the subset of ``seasons`` present in files with the given layout.

        Min/max statistics do not show which seasons occur between a file's bounds. This only
        matters when there are multiple layouts, in which case the season column is scanned.
        """
        spans = [(span.first_season, span.last_season) for span in self._spans[layout]]
        candidates = {
            s for s in seasons if any(first <= s <= last for first, last in spans)
        }
        confirmed = {
            bound
            for span in spans
            if span != (_ALL_SEASONS.first, _ALL_SEASONS.last)
            for bound in span
        }
        unconfirmed = candidates - confirmed
        if len(self._spans) == 1 or not unconfirmed:
            return candidates
        try:
            df = self._scan_layout(layout, _may_contain_seasons(unconfirmed)).filter(
                is_in_seasons(unconfirmed)
            )
            return (candidates & confirmed) | set(collect_seasons(df))
        except DATA_ERRORS:
            # The error is raised again when these seasons are scanned, so the caller can report it.
            return candidates

    def _scan_layout(self, layout: str, file_filter: Column) -> DataFrame:
        listing = self.entries.filter(_HAS_RECORDS).filter(
            (F.col("layout") == layout) & file_filter
        )
        if layout == UNREADABLE:
            # Retry in strict mode: raises the underlying error, or succeeds if it was transient.
            return FileIndex(self._format, self._root, listing, strict=True).scan_all()
        reader = self._format.reader(self._spans[layout][0].example)
        if files.is_folder(self._format.spark, self._root):
            reader.option("basePath", self._root)
        return files.load_listed_files(reader, listing)

    def scan(self, seasons: Sequence[int]) -> DataFrame:
        """Read the files that contain ``seasons``. The result may include other seasons' rows.

        Columns missing from some files are marked incomplete. If no files match, return an
        empty DataFrame with the schema of the whole table.
        """
        matching_layouts = {
            layout for layouts in self.layouts(seasons).values() for layout in layouts
        }
        file_filter = _may_contain_seasons(seasons)
        scans = [
            self._scan_layout(layout, file_filter)
            for layout in self._spans
            if layout in matching_layouts
        ]
        return union_scans(scans) if scans else self.scan_all().limit(0)

    def scan_all(self) -> DataFrame:
        """Read all files. Columns missing from any non-empty file are marked incomplete."""
        scans = [self._scan_layout(layout, F.lit(True)) for layout in self._spans]
        return union_scans(scans) if scans else self._format.scan(self._root).limit(0)
