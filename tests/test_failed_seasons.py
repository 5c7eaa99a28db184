"""Tests for per-season failure isolation and error reporting. All failures are simulated."""

import pytest
from pyspark.sql import functions as F

from yardbook.plans.datasets import SCHEDULE
from yardbook.plans.requests import ExportRequest
from yardbook.plans.runs import run_export
from yardbook.sources.delivery_folder import DeliveryFolder
from yardbook.sources.schemas import MissingColumns
from yardbook.sources.seasons import DataFrameSource

ALL_SEASONS = list(range(1999, 2026))


def games(spark):
    return spark.range(1999, 2026, numPartitions=1).selectExpr("int(id) AS season")


class FailingSource(DataFrameSource):
    """Source that raises for ``failing_seasons`` and records the batches that load successfully."""

    def __init__(self, df, failing_seasons):
        super().__init__(lambda: df)
        self.bad, self.loaded = set(failing_seasons), []

    def load(self, seasons):
        if self.bad.intersection(seasons):
            raise MissingColumns("missing required columns: yards")
        self.loaded.append(list(seasons))
        return super().load(seasons)


def test_file_delivery_failure_does_not_recompute_seasons(spark, tmp_path):
    class DiskFullFolder(DeliveryFolder):
        def _write_drafts(self, lines, folder):
            line = F.when(F.col("season") == 2023, F.raise_error("no room")).otherwise(
                lines.line
            )
            super()._write_drafts(lines.withColumn("line", line), folder)

    source = FailingSource(games(spark), [])
    run = run_export(
        spark, ExportRequest.of(SCHEDULE, "2022:2025"), source, tmp_path, DiskFullFolder
    )
    assert source.loaded == [[2022, 2023, 2024, 2025]]
    assert list(run.errors) == [2023] and "no room" in run.errors[2023]
    assert run.records == {2022: 1, 2024: 1, 2025: 1}
    file_contents = sorted(
        path.read_text() for path in (tmp_path / "schedule_data").iterdir()
    )
    assert file_contents == [f"season\n{season}\n" for season in (2022, 2024, 2025)]
