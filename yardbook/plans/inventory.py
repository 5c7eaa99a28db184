"""Export dry runs and folder inventories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.names import export_stem, with_extension
from yardbook.operators.scope import DEFAULT_SEASON_TYPE, FULL_HISTORY, Seasons
from yardbook.plans.backfill import get_source_paths
from yardbook.plans.datasets import DATASETS
from yardbook.plans.exports import export_roster
from yardbook.plans.requests import ExportRequest
from yardbook.session import map_concurrently
from yardbook.sources.file_index import FileIndex
from yardbook.sources.frames import union_by_name
from yardbook.sources.layouts import FileFormat
from yardbook.sources.scratch import create_scratch_folder
from yardbook.sources.seasons import Source, land_table, open_source
from yardbook.sources.tables import table_path


def preview_export(
    spark: SparkSession, request: ExportRequest, source: Source
) -> DataFrame:
    """Dry-run an export, returning the ``records`` count and ``export_name`` per requested season.

    Empty seasons, which an export would skip, have 0 records and a null name.
    """
    dataset = request.dataset
    reader = open_source(spark, source)
    count_dfs = [request.seasons.to_frame(spark).withColumn("records", F.lit(0))]
    for batch in reader.batches(list(request.seasons)):
        export_df = dataset.lines(reader.load(batch), request.season_type)
        count_dfs.append(export_df.select("season", F.lit(1).alias("records")))
    export_name = with_extension(export_stem(dataset.prefix, request.season_type))
    return (
        union_by_name(count_dfs)
        .groupBy(F.lit(dataset.name).alias("dataset"), "season")
        .agg(F.sum("records").alias("records"))
        .withColumn("export_name", F.when(F.col("records") > 0, export_name))
    )


def preview_all(
    spark: SparkSession,
    sources: Mapping[str, Source],
    seasons: Seasons = FULL_HISTORY,
    season_type: str = DEFAULT_SEASON_TYPE,
) -> DataFrame:
    """Run :func:`preview_export` for all four datasets and union the results."""
    requests = [
        ExportRequest.of(dataset, seasons, season_type) for dataset in DATASETS.values()
    ]
    previews = [
        preview_export(spark, request, sources[request.dataset.table])
        for request in requests
    ]
    return union_by_name(previews)


def landed_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Count ``records`` and schemas (``layouts``) per landed season, reading only file footers.

    An unreadable file counts as a layout and contributes no records.
    """
    index_summary = FileIndex.of(FileFormat(spark), path).summary()
    return index_summary.groupBy(F.col("first_season").alias("season")).agg(
        F.sum("records").alias("records"), F.count("*").alias("layouts")
    )


def query_landed_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land plays, rosters and schedules by season and return an inventory of the landed data."""

    def land_and_summarize(table: str) -> DataFrame:
        landing_dir = create_scratch_folder(spark, "landed")
        land_table(spark, table_path(data_dir, table), landing_dir)
        return landed_inventory(spark, landing_dir).select(
            F.lit(table).alias("source"), "*"
        )

    return union_by_name(
        map_concurrently(spark, land_and_summarize, get_source_paths(data_dir))
    )


def query_season_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a regular-season export would write, per dataset and season."""
    preview = preview_all(spark, get_source_paths(data_dir))
    return preview.filter(F.col("records") > 0).select("dataset", "season", "records")


def query_skip_empty_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the empty seasons a playoff export would skip, per dataset."""
    preview = preview_all(spark, get_source_paths(data_dir), season_type="POST")
    return preview.filter(F.col("records") == 0).select("dataset", "season")


def query_export_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of the exports a run including playoffs would write."""
    preview = preview_all(spark, get_source_paths(data_dir), season_type="REG+POST")
    return preview.filter(F.col("records") > 0).select(
        "dataset", "season", "export_name"
    )


def query_output_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster folder's manifest after two runs with overlapping seasons."""
    rosters_path = table_path(data_dir, "rosters")
    output = create_scratch_folder(spark, "exports")
    export_roster(spark, rosters_path, output, "1999:2022").checked()
    rerun = export_roster(spark, rosters_path, output, "2022:2025").checked()
    return rerun.folder.manifest().drop("location")
