"""Run an export request and report the status of each season."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardbook.functions.names import export_name
from yardbook.plans.requests import ExportRequest
from yardbook.session import process_work_queue
from yardbook.sources.export_folder import ExportFolder
from yardbook.sources.failures import DATA_ERRORS, describe_failure
from yardbook.sources.frames import create_local_dataframe, union_by_name
from yardbook.sources.season_folder import (
    SeasonFolderFactory,
    PartialWriteError,
    SeasonFolder,
    select_export_columns,
)
from yardbook.sources.seasons import SeasonSource, Source, open_source

logger = logging.getLogger(__name__)

WRITTEN = "written"
EMPTY = "empty"
FAILED = "failed"

_STATUS_SCHEMA = "dataset string, season int, status string, records bigint, export_name string, error string"
_RECEIPT_SCHEMA = "export_name string, season int, status string, error string"


class SeasonOutcome(NamedTuple):
    """The export result for one requested season."""

    season: int
    status: str
    records: int = 0
    export_name: str | None = None
    error: str | None = None


class ExportFailed(RuntimeError):
    """Raised by :meth:`ExportRun.checked` when any season failed to export."""


@dataclass
class ExportRun:
    """Executes one export request and tracks the result for each season.

    Attributes:
        records: Number of records written per season, for completed writes only.
        errors: Error message for each failed season.
        schemas: Distinct schemas of the written exports.
    """

    request: ExportRequest
    folder: SeasonFolder
    records: dict[int, int] = field(default_factory=dict)
    errors: dict[int, str] = field(default_factory=dict)
    schemas: set[StructType] = field(default_factory=set)

    def export(self, source: Source, seasons: Sequence[int]) -> None:
        """Write ``seasons``, batching as many as possible into each Spark job.

        A successful run scans its input once. A failed batch is bisected and both halves are
        retried concurrently, so one corrupt season out of 27 is isolated in five steps and the
        others are still exported. There is no retry when the folder reports which seasons failed.
        """
        try:
            source = open_source(self.folder.spark, source)
            batches = source.batches(seasons)
        except DATA_ERRORS as error:
            message = describe_failure(error)
            for season in seasons:
                self.fail(season, message)
            return
        process_work_queue(self.folder.spark, partial(self._attempt, source), batches)

    def _attempt(
        self, source: SeasonSource, batch: Sequence[int]
    ) -> list[Sequence[int]]:
        """Write a batch of seasons. If a multi-season batch fails, return its halves to retry."""
        try:
            self._write(source.load(batch), batch)
        except DATA_ERRORS as error:
            message = describe_failure(error)
            if len(batch) > 1:
                logger.warning(
                    "halving seasons %d to %d after: %s", batch[0], batch[-1], message
                )
                return [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            if not _is_empty(source, batch):
                self.fail(batch[0], message)
        return []

    def _write(self, source_df: DataFrame, seasons: Sequence[int]) -> None:
        dataset = self.request.dataset
        season_type = self.request.season_type
        export_df = dataset.lines(source_df, season_type)
        export_df = self.folder.gather(export_df) if dataset.aggregated else export_df
        try:
            record_counts = self.folder.write(
                export_df, seasons, season_type, dataset.split_by
            )
        except PartialWriteError as error:
            record_counts = error.records
            for season, message in error.errors.items():
                self.fail(season, message)
        for season, record_count in record_counts.items():
            logger.info(
                "%s: season %d written, %d records", dataset.name, season, record_count
            )
        self.records.update(record_counts)
        self.schemas.add(select_export_columns(export_df, dataset.split_by).schema)

    def fail(self, season: int, message: str) -> None:
        logger.error(
            "%s: season %d failed: %s", self.request.dataset.name, season, message
        )
        self.errors[season] = message

    def outcome(self, season: int) -> SeasonOutcome:
        if season in self.errors:
            return SeasonOutcome(season, FAILED, error=self.errors[season])
        if season not in self.records:
            return SeasonOutcome(season, EMPTY)
        name = export_name(self.folder.prefix, season, self.request.season_type)
        return SeasonOutcome(season, WRITTEN, self.records[season], name)

    def outcomes(self) -> list[SeasonOutcome]:
        return [self.outcome(season) for season in self.request.seasons]

    def status(self) -> DataFrame:
        """Return one status row per requested season: ``written``, ``empty`` or ``failed``."""
        rows = [(self.request.dataset.name, *outcome) for outcome in self.outcomes()]
        return create_local_dataframe(self.folder.spark, rows, _STATUS_SCHEMA)

    def report(self) -> DataFrame:
        """Return :meth:`status` with the size and location of each export that this run wrote."""
        status = self.status()
        sizes = self.folder.sizes().drop("season")
        status_with_sizes = status.join(sizes, "export_name", "left")
        return status_with_sizes.select(
            *status.columns, "size_bytes", "size_mb", "location"
        )

    def receipt(self) -> DataFrame:
        """Return the ``file`` and its current record count for each written or failed season."""
        outcomes = {
            export_name(
                self.folder.prefix, season, self.request.season_type
            ): self.outcome(season)
            for season in {*self.records, *self.errors}
        }
        rows = [
            (name, outcome.season, outcome.status, outcome.error)
            for name, outcome in outcomes.items()
        ]
        stored_counts = (
            self.folder.read_by_header(among=outcomes).groupBy("export_name").count()
        )
        file = F.concat(F.lit(f"{self.request.dataset.name}/"), "export_name").alias(
            "file"
        )
        stored_records = F.coalesce("count", F.lit(0)).alias("stored_records")
        return (
            create_local_dataframe(self.folder.spark, rows, _RECEIPT_SCHEMA)
            .join(stored_counts, "export_name", "left")
            .select(file, "season", "status", stored_records, "error")
        )

    def summary(self) -> DataFrame:
        return summarize_runs(self.status())

    def checked(self) -> ExportRun:
        """Return this run, or raise :class:`ExportFailed` if any season failed."""
        if self.errors:
            season, message = min(self.errors.items())
            raise ExportFailed(
                f"{len(self.errors)} season(s) failed, first {season}: {message}"
            )
        return self

    def read_back(self) -> DataFrame:
        """Read every export currently in the folder using this run's schema.

        Columns missing from an export are null, and columns that this run did not write are read
        as strings. Raises :class:`ExportFailed` if any season failed.
        """
        locations = list(self.checked().folder.locations().values())
        if len(self.schemas) == 1 and len(locations) == len(self.records):
            return self.folder.read_locations(*self.schemas, locations)
        empty_dfs = [
            create_local_dataframe(self.folder.spark, [], schema)
            for schema in self.schemas
        ]
        merged_schema = union_by_name(empty_dfs).schema if empty_dfs else None
        return self.folder.read_by_header(merged_schema).drop("export_columns")


def _is_empty(source: SeasonSource, seasons: Sequence[int]) -> bool:
    """Return whether ``seasons`` are known to have no rows, and so should not count as failed."""
    try:
        return source.load(seasons).isEmpty()
    except DATA_ERRORS:
        return False


def run_export(
    spark: SparkSession,
    request: ExportRequest,
    source: Source,
    output: str,
    kind: SeasonFolderFactory = ExportFolder,
) -> ExportRun:
    """Export the requested seasons under ``output``, one CSV export per season.

    A rerun overwrites only the exports that it produces. A season that is empty or fails keeps its
    previous export, and failures are reported in the result instead of being raised.
    """
    run = ExportRun(request, request.dataset.folder(spark, output, kind))
    run.export(source, list(request.seasons))
    return run


def combine_run_statuses(runs: Iterable[ExportRun]) -> DataFrame:
    """Union the statuses of ``runs``, with one row per run and requested season."""
    return union_by_name(run.status() for run in runs)


def summarize_runs(status: DataFrame) -> DataFrame:
    """Return totals per dataset. Empty and failed seasons count as processed, not as created."""
    return status.groupBy("dataset").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count("*").alias("seasons_processed"),
        F.count_if(F.col("status") == WRITTEN).alias("outputs_created"),
        F.sum("records").alias("total_records"),
    )
