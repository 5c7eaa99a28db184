"""A dataset's folder with one plain file per export, ``<folder>/roster_data_2025.csv``.

This is for readers that want a fixed name and a single header, such as spreadsheets and scripts.
One file has one writer, so a season's bytes pass through one task. Everything before that,
formatting the records included, is spread over the cluster and done once for all seasons. Each file
is then written by a job of its own, so one that fails costs the others no second attempt.
Seasons too large for one file belong in an :class:`~yardbook.sources.export_folder.ExportFolder`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F

from yardbook.functions.names import EXTENSION, export_name, quoted
from yardbook.session import allow_unsorted_writes, map_concurrently
from yardbook.sources import files
from yardbook.sources.csv_format import csv_record
from yardbook.sources.failures import DATA_ERRORS, describe_failure
from yardbook.sources.season_folder import (
    PartialWriteError,
    SeasonRowCounter,
    SeasonFolder,
    select_export_columns,
)
from yardbook.sources.tables import STRICT_READ_OPTIONS


class DeliveryFolder(SeasonFolder):
    """Single-file exports, each written to a hidden staging path and renamed once complete."""

    def locations(self) -> dict[str, str]:
        names = files.list_names(self.spark, self.path, f"*{EXTENSION}")
        return {name: files.join(self.path, name) for name in names}

    def _publish(
        self,
        df: DataFrame,
        counter: SeasonRowCounter,
        season_type: str | None,
        split_by: str,
    ) -> None:
        columns = select_export_columns(df, split_by).columns
        serialized_df = df.select(
            F.col(split_by).cast("int"), csv_record(*map(quoted, columns))
        )
        serialized_df = counter.watch(serialized_df.toDF("season", "line"), "season")
        errors: dict[int, str] = {}
        with self._drafts() as staging_folder:
            records_path = files.join(staging_folder, "records")
            allow_unsorted_writes(df.sparkSession)
            serialized_df.write.partitionBy("season").parquet(
                records_path, compression="zstd"
            )

            def publish_season(season: int) -> None:
                folder = files.join(staging_folder, str(season))
                target = files.join(
                    self.path, export_name(self.prefix, season, season_type)
                )
                try:
                    self._write_drafts(
                        self._lines(records_path, season, columns), folder
                    )
                    (part_file,) = files.list_names(self.spark, folder, "part-*")
                    files.replace(self.spark, files.join(folder, part_file), target)
                except DATA_ERRORS as error:
                    errors[season] = describe_failure(error)

            row_counts = counter.records()
            map_concurrently(
                self.spark,
                publish_season,
                sorted(row_counts, key=row_counts.get, reverse=True),
            )
        if errors:
            raise PartialWriteError(
                {s: n for s, n in row_counts.items() if s not in errors}, errors
            )

    def _lines(
        self, records_path: str, season: int, columns: Sequence[str]
    ) -> DataFrame:
        """Return a season's lines in one partition: the header, then rows flagged ``is_record``."""
        reader = self.spark.read.schema("line string").options(**STRICT_READ_OPTIONS)
        records_df = reader.parquet(
            files.escape_glob(files.join(records_path, f"season={season}"))
        )
        header = csv_record(*map(F.lit, columns)).alias("line")
        header_row = F.struct(F.lit(False).alias("is_record"), header)
        data_row = F.struct(F.lit(True).alias("is_record"), "line")
        lines = F.when(F.col("is_first"), F.array(header_row, data_row)).otherwise(
            F.array(data_row)
        )
        return (
            records_df.coalesce(1)
            .withColumn("is_first", F.monotonically_increasing_id() == 0)
            .select(F.lit(season).alias("season"), F.inline(lines))
        )

    def _write_drafts(self, lines_df: DataFrame, folder: str) -> None:
        lines_df.select("line").write.options(
            maxRecordsPerFile=0, compression="none"
        ).text(folder)

    @contextmanager
    def _drafts(self) -> Iterator[str]:
        """Yield a unique hidden staging folder next to the exports, and delete it on exit."""
        folder = files.join(self.path, f".drafts-{uuid.uuid4().hex}")
        file_system, staging_path = files.resolve_hadoop_path(self.spark, folder)
        try:
            yield folder
        finally:
            file_system.delete(staging_path, True)

    def _scan(self, reader: DataFrameReader, locations: Sequence[str]) -> DataFrame:
        df = reader.load([files.escape_glob(location) for location in locations])
        return df.withColumn("export_name", df.metadataColumn("_metadata").file_name)
