"""Multi-season backfills: concurrent exports of all datasets, or a resumable export of one."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from yardbook.operators.scope import (
    DEFAULT_SEASON_TYPE,
    DEFAULT_SEASONS,
    FULL_HISTORY,
    Seasons,
)
from yardbook.plans.datasets import DATASETS
from yardbook.plans.requests import ExportRequest
from yardbook.plans.runs import (
    FAILED,
    ExportRun,
    combine_run_statuses,
    run_export,
    summarize_runs,
)
from yardbook.session import map_concurrently
from yardbook.sources import files
from yardbook.sources.delivery_folder import DeliveryFolder
from yardbook.sources.export_folder import ExportFolder
from yardbook.sources.frames import create_local_dataframe, union_by_name
from yardbook.sources.journal import Journal
from yardbook.sources.scratch import create_scratch_folder
from yardbook.sources.season_folder import SeasonFolderFactory, SeasonFolder
from yardbook.sources.seasons import Source
from yardbook.sources.tables import table_path

_PROGRESS_COLUMNS = ("season", "records", "export_name", "attempt")
_PROGRESS_SCHEMA = "season int, records bigint, export_name string, attempt int"


def export_all(
    spark: SparkSession,
    sources: Mapping[str, Source],
    output: str,
    seasons: Seasons = FULL_HISTORY,
    season_type: str = DEFAULT_SEASON_TYPE,
    kind: SeasonFolderFactory = ExportFolder,
) -> list[ExportRun]:
    """Export season statistics, weekly statistics, rosters and the schedule concurrently.

    ``sources`` maps ``plays``, ``rosters`` and ``schedules`` to their inputs. A failed dataset or
    season is reported in its run and does not stop the others.
    """
    requests = [
        ExportRequest.of(dataset, seasons, season_type) for dataset in DATASETS.values()
    ]

    def run_request(request: ExportRequest) -> ExportRun:
        return run_export(spark, request, sources[request.dataset.table], output, kind)

    return map_concurrently(spark, run_request, requests)


def deliver_all(
    spark: SparkSession,
    sources: Mapping[str, Source],
    output: str,
    seasons: Seasons = DEFAULT_SEASONS,
    season_type: str = DEFAULT_SEASON_TYPE,
    kind: type[DeliveryFolder] = DeliveryFolder,
) -> DataFrame:
    """Run :func:`export_all` with one named file per season and return a row per expected file.

    ``file`` is the path relative to ``output``, and ``status`` is ``written`` or ``failed``, with
    the cause in ``error``. ``stored_records`` is counted by reading the file back, so a failed
    season reports the previous file's count, or 0 if there is none. Empty seasons keep their
    existing files and are not listed.
    """
    runs = export_all(spark, sources, output, seasons, season_type, kind)
    return union_by_name(run.receipt() for run in runs)


def get_source_paths(data_dir: str) -> dict[str, str]:
    """Map each input table of :func:`export_all` to its path under ``data_dir``."""
    return {
        dataset.table: table_path(data_dir, dataset.table)
        for dataset in DATASETS.values()
    }


@dataclass(frozen=True)
class ResumableBackfill:
    """An export that processes seasons in batches and resumes from its last checkpoint.

    A season is complete only once its progress record exists, which is written after its export
    is published. Partial output from an interrupted run is overwritten. Progress is keyed by the
    request and ``name``; use a new name to re-export the same seasons.
    """

    spark: SparkSession
    request: ExportRequest
    output: str
    name: str = "backfill"
    kind: SeasonFolderFactory = ExportFolder

    @property
    def folder(self) -> SeasonFolder:
        return self.request.dataset.folder(self.spark, self.output, self.kind)

    def _journal(self, kind: str) -> Journal:
        seasons = self.request.seasons
        season_type = self.request.season_type or "ALL"
        key = f"{self.name}_{seasons.first}_{seasons.last}_{season_type}"
        return Journal(self.spark, files.join(self.folder.path, "_progress", key, kind))

    def _finished(self) -> list[dict]:
        return [entry for batch in self._journal("steps").entries() for entry in batch]

    def progress(self) -> DataFrame:
        """Return the completed seasons with their export name (null if empty) and attempt."""
        rows = [
            [entry[name] for name in _PROGRESS_COLUMNS] for entry in self._finished()
        ]
        return create_local_dataframe(self.spark, rows, _PROGRESS_SCHEMA)

    def finished_exports(self) -> list[str]:
        """Return the names of the exports recorded as complete."""
        return [entry["export_name"] for entry in self._finished() if entry["records"]]

    def run(self, source: Source, seasons_per_step: int = 8) -> ExportRun:
        """Export pending and previously failed seasons, and report on the entire request.

        An interruption loses at most one batch, so lower ``seasons_per_step`` for large seasons.
        """
        completed_counts = {
            entry["season"]: entry["records"] for entry in self._finished()
        }
        pending = [
            season for season in self.request.seasons if season not in completed_counts
        ]
        attempt = self._journal("attempts").add({"pending": pending})
        written_counts = {
            season: count for season, count in completed_counts.items() if count
        }
        run = ExportRun(self.request, self.folder, written_counts)
        for start in range(0, len(pending), seasons_per_step):
            batch = pending[start : start + seasons_per_step]
            run.export(source, batch)
            succeeded = [
                outcome
                for outcome in map(run.outcome, batch)
                if outcome.status != FAILED
            ]
            self._journal("steps").add(
                [{**outcome._asdict(), "attempt": attempt} for outcome in succeeded]
            )
        return run


def query_full_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history of all four datasets and return each season's status."""
    output = create_scratch_folder(spark, "exports")
    runs = export_all(
        spark, get_source_paths(data_dir), output, FULL_HISTORY, "REG+POST"
    )
    return combine_run_statuses(runs).drop("error")


def query_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a playoff export of all four datasets and return the summary totals."""
    output = create_scratch_folder(spark, "exports")
    runs = export_all(spark, get_source_paths(data_dir), output, "2025:1999", "POST")
    return summarize_runs(combine_run_statuses(runs))
