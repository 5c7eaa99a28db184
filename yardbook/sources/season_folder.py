"""Base class for listing, sizing and reading folders of per-season CSV exports."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from yardbook.functions.names import EXTENSION, export_season, quoted, type_suffix
from yardbook.operators.scope import is_in_seasons, collect_seasons
from yardbook.sources import files
from yardbook.sources.csv_format import csv_reader, infer_header_schema
from yardbook.sources.frames import create_local_dataframe, union_by_name

# Records are counted during the write with one counter per season. Above this many seasons, it
# is cheaper to first collect the seasons that are present in the data.
_MAX_COUNTERS = 64


def select_export_columns(df: DataFrame, split_by: str) -> DataFrame:
    """Drop the ``split_by`` partition column from the output, unless it is ``season``."""
    return df if split_by == "season" else df.drop(split_by)


class PartialWriteError(OSError):
    """Raised when the seasons in ``records`` were written but those in ``errors`` failed."""

    def __init__(self, records: Mapping[int, int], errors: Mapping[int, str]):
        super().__init__(
            "; ".join(f"season {season}: {error}" for season, error in errors.items())
        )
        self.records, self.errors = records, errors


class SeasonRowCounter:
    """Counts rows per season during a write, using a Spark ``Observation``."""

    def __init__(self, seasons: Sequence[int]):
        self.seasons = seasons
        self._observation = Observation()

    def watch(self, df: DataFrame, season_expr: str) -> DataFrame:
        """Attach per-season row count metrics, based on the SQL expression ``season_expr``."""
        counters = (
            f"count_if({season_expr} = {year}) AS `{int(year)}`"
            for year in self.seasons
        )
        return df.observe(self._observation, *map(F.expr, counters))

    def records(self) -> dict[int, int]:
        """Return the row count of each non-empty season."""
        return {
            int(season): count
            for season, count in self._observation.get.items()
            if count
        }


@dataclass(frozen=True)
class SeasonFolder(ABC):
    """The exports under ``path`` whose names start with ``prefix``."""

    spark: SparkSession
    path: str
    prefix: str

    @abstractmethod
    def locations(self) -> dict[str, str]:
        """Map the name of each completed export, from any run, to its location."""

    @abstractmethod
    def _publish(
        self,
        df: DataFrame,
        counter: SeasonRowCounter,
        season_type: str | None,
        split_by: str,
    ) -> None:
        """Stage ``df`` alongside the existing exports of its seasons, then commit the new files."""

    @abstractmethod
    def _scan(self, reader: DataFrameReader, locations: Sequence[str]) -> DataFrame:
        """Read ``locations`` with ``reader`` and add an ``export_name`` column."""

    def gather(self, df: DataFrame) -> DataFrame:
        """Hook for repartitioning shuffled rows before :meth:`write`. A no-op by default."""
        return df

    def write(
        self,
        df: DataFrame,
        seasons: Sequence[int],
        season_type: str | None = None,
        split_by: str = "season",
    ) -> dict[int, int]:
        """Overwrite the exports of the non-empty ``seasons`` and return their record counts.

        Other exports are left unchanged. If the write fails or is interrupted at any point, a
        season that had a completed export still has either the old or the new version.
        """
        df = df.filter(is_in_seasons(seasons, split_by))
        if len(seasons) > _MAX_COUNTERS:
            seasons = collect_seasons(df, split_by)
        if not seasons:
            return {}
        counter = SeasonRowCounter(seasons)
        self._publish(df, counter, season_type, split_by)
        return counter.records()

    def names(self, season_type: str | None = None) -> list[str]:
        """Return the names of completed exports, optionally filtered by season type."""
        return list(self._located(season_type))

    def unfinished(self) -> list[str]:
        """Return the names taken by incomplete exports, which are not visible to readers."""
        return []

    def _located(self, season_type: str | None) -> dict[str, str]:
        suffix = type_suffix(season_type) + EXTENSION
        return {
            name: path
            for name, path in sorted(self.locations().items())
            if name.endswith(suffix)
        }

    def read(self, schema: StructType, names: Iterable[str] | None = None) -> DataFrame:
        """Read the named exports (default: all), with ``export_name`` prepended to ``schema``."""
        locations = self.locations()
        selected_names = locations if names is None else names
        return self.read_locations(schema, [locations[name] for name in selected_names])

    def read_locations(self, schema: StructType, locations: Sequence[str]) -> DataFrame:
        """Like :meth:`read`, but select exports by their paths from :meth:`locations`."""
        schema = schema.toNullable()
        if not locations:
            name_field = StructField("export_name", StringType())
            return create_local_dataframe(
                self.spark, [], StructType([name_field, *schema])
            )
        df = self._scan(csv_reader(self.spark, schema), locations)
        return df.select("export_name", *map(quoted, schema.names))

    def read_by_header(
        self,
        column_types: StructType | None = None,
        season_type: str | None = None,
        among: Collection[str] | None = None,
    ) -> DataFrame:
        """Union exports with different schemas, matching columns by header name.

        Columns missing from an export are null, and columns not in ``column_types`` are read as
        strings. ``export_columns`` holds the column count of each row's source export. Use
        ``season_type`` to filter exports by season type and ``among`` to filter them by name.
        """
        column_types, paths_by_schema = column_types or StructType(), defaultdict(list)
        for name, location in self._located(season_type).items():
            is_selected = among is None or name in among
            if is_selected and (
                schema := infer_header_schema(self.spark, location, column_types)
            ):
                paths_by_schema[schema].append(location)
        return union_by_name(
            self.read_locations(schema, locations).withColumn(
                "export_columns", F.lit(len(schema))
            )
            for schema, locations in (paths_by_schema or {column_types: []}).items()
        )

    def sizes(self) -> DataFrame:
        """Return each completed export's name, season, size and location from file metadata."""
        locations = self.locations()
        files_df = create_local_dataframe(
            self.spark, [], "export_name string, length bigint"
        )
        if locations:
            files_df = self._scan(
                self.spark.read.format("binaryFile"), list(locations.values())
            )
        season = export_season(F.substring_index("export_name", ".", 1))
        return (
            files_df.groupBy("export_name")
            .agg(F.sum("length").alias("size_bytes"))
            .select("export_name", season.alias("season"), "size_bytes")
            .withColumn("size_mb", F.bround(F.col("size_bytes") / 1024**2, 2))
            .withColumn(
                "location", self._full_locations(locations)[F.col("export_name")]
            )
        )

    def _full_locations(self, locations: Mapping[str, str]) -> Column:
        """Build a map column from export name to absolute path (local) or URI (remote)."""
        root = files.to_absolute_path(self.spark, self.path).removeprefix("file:")
        base_len = len(files.join(self.path))
        pairs = (
            value
            for name, path in locations.items()
            for value in (name, root + path[base_len:])
        )
        return F.create_map(*map(F.lit, pairs)).cast("map<string,string>")

    def manifest(self) -> DataFrame:
        """Return :meth:`sizes` plus a ``records`` count, computed by scanning each export."""
        counts_df = (
            self.read_by_header()
            .groupBy("export_name")
            .agg(F.count("*").alias("records"))
        )
        return (
            self.sizes()
            .join(counts_df, "export_name", "left")
            .fillna(0, ["records"])
            .select(
                "export_name", "season", "records", "size_bytes", "size_mb", "location"
            )
        )


# Creates a SeasonFolder from a session, path and prefix: a subclass, optionally with bound options.
SeasonFolderFactory = Callable[[SparkSession, str, str], SeasonFolder]
