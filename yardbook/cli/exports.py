"""Commands that write and inspect the per-season CSV exports."""

from __future__ import annotations

import logging
import os
from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from yardbook.audits.exports import audit_export, diff_exports, reconcile_exports
from yardbook.cli.common import (
    add_command,
    add_data_option,
    add_result_option,
    save_or_show,
)
from yardbook.operators.scope import (
    DEFAULT_SEASON_TYPE,
    DEFAULT_SEASONS,
    SEASON_TYPES,
    InvalidRequest,
    SeasonRange,
)
from yardbook.plans.backfill import ResumableBackfill
from yardbook.plans.datasets import DATASETS, RAW_PLAYS, SEASON_STATS
from yardbook.plans.inventory import preview_export
from yardbook.plans.requests import (
    SEASON_TYPE_SETTING,
    SEASONS_SETTING,
    ExportRequest,
    resolve_request,
)
from yardbook.plans.runs import ExportRun, run_export
from yardbook.players.catalogue import CATALOGUES, build_catalogue_source
from yardbook.rosters.archive import export_archive, read_archive
from yardbook.session import build_session, map_concurrently
from yardbook.sources.delivery_folder import DeliveryFolder
from yardbook.sources.export_folder import ExportFolder
from yardbook.sources.file_index import FileIndex
from yardbook.sources.layouts import FileFormat
from yardbook.sources.schemas import INPUT_TYPES
from yardbook.sources.season_folder import SeasonFolderFactory, SeasonFolder
from yardbook.sources.seasons import SeasonSource, open_source
from yardbook.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

_EXTRA_DATASETS = (RAW_PLAYS, *CATALOGUES)
_EXPORTABLE_DATASETS = DATASETS | {dataset.name: dataset for dataset in _EXTRA_DATASETS}

# Upper bound on report rows: a request covers at most 10,000 seasons and three season types.
_MAX_ROWS = 30_000


def add_commands(commands) -> None:
    export_parser = add_command(commands, "export", export)
    export_parser.add_argument(
        "dataset", help=f"all, or one of {', '.join(_EXPORTABLE_DATASETS)}"
    )
    export_parser.add_argument(
        "--source", help="the input itself: a table or landed seasons"
    )
    export_parser.add_argument(
        "--csv", action="store_true", help="--source is CSV, not Parquet"
    )
    export_parser.add_argument(
        "--resume", metavar="NAME", help="keep progress under this name"
    )
    export_parser.add_argument(
        "--dry-run", action="store_true", help="only count the records"
    )
    export_parser.add_argument(
        "--audit", action="store_true", help="only say which exports are stale"
    )
    export_parser.add_argument(
        "--model", help="for a catalogue: a stored expected points model"
    )
    export_parser.add_argument(
        "--part-mb", type=int, help="bound on the size of a part file"
    )
    export_parser.set_defaults(request_args=[])

    archive_parser = add_command(commands, "export-archive", export_roster_archive)
    archive_parser.add_argument(
        "--source", help="folder of CSV files (default: roster_files table)"
    )
    archive_parser.add_argument("--seasons", default=DEFAULT_SEASONS)

    for parser in (export_parser, archive_parser):
        add_data_option(parser)
        parser.add_argument(
            "--strict", action="store_true", help="exit with 1 if a season failed"
        )

    manifest_parser = add_command(commands, "manifest", manifest)
    manifest_parser.add_argument("dataset", choices=_EXPORTABLE_DATASETS)

    reconcile_parser = add_command(commands, "reconcile", reconcile)
    reconcile_parser.add_argument(
        "--season-type", choices=SEASON_TYPES, default=DEFAULT_SEASON_TYPE
    )
    add_result_option(reconcile_parser)

    diff_parser = add_command(commands, "diff", diff)
    diff_parser.add_argument("dataset", choices=_EXPORTABLE_DATASETS)
    diff_parser.add_argument(
        "--against", help="root of older exports (default: before the reruns)"
    )
    add_result_option(diff_parser)

    rollback_parser = add_command(commands, "roll-back", roll_back)
    rollback_parser.add_argument("dataset", choices=_EXPORTABLE_DATASETS)
    rollback_parser.add_argument(
        "name", help="the export, such as roster_data_2025.csv"
    )

    for parser in (export_parser, manifest_parser, reconcile_parser, diff_parser):
        parser.add_argument(
            "--single-files", action="store_true", help="one named file per season"
        )
    for parser in (
        export_parser,
        archive_parser,
        manifest_parser,
        reconcile_parser,
        diff_parser,
        rollback_parser,
    ):
        parser.add_argument(
            "--output", default="output", help="root of exports (default: output)"
        )

    layouts_parser = add_command(commands, "layouts", layouts)
    layouts_parser.add_argument("table", choices=INPUT_TYPES)
    add_data_option(layouts_parser)
    add_result_option(layouts_parser)


def _get_folder_kind(options: Namespace) -> SeasonFolderFactory:
    if options.single_files:
        return DeliveryFolder
    part_mb = getattr(options, "part_mb", None)
    return (
        partial(ExportFolder, max_part_bytes=part_mb << 20) if part_mb else ExportFolder
    )


def export(options: Namespace) -> int:
    """Export a dataset as one CSV export per season.

    Choose seasons with --seasons=2025 or --seasons=2022:2025 (default 2025) and, for statistics
    and plays, --season-type=REG, POST or REG+POST (default REG). The environment variables
    SEASONS and SEASON_TYPE override both flags.
    """
    names = list(DATASETS) if options.dataset == "all" else [options.dataset]
    requests = [
        resolve_request(n, options.request_args, os.environ, _EXPORTABLE_DATASETS)
        for n in names
    ]
    if options.source and len(requests) > 1:
        raise InvalidRequest(
            "bad_dataset", "all has three inputs: use --data, not --source"
        )
    for arg in options.request_args:
        if not arg.startswith((SEASONS_SETTING.flag, SEASON_TYPE_SETTING.flag)):
            logger.warning("ignoring unknown argument %s", arg)

    spark = build_session("yardbook export")
    if options.dry_run or options.audit:
        audit_fn = partial(
            audit_export, output=options.output, kind=_get_folder_kind(options)
        )
        report_fn = audit_fn if options.audit else preview_export
        for request in requests:
            report_df = report_fn(
                spark, request, _build_source(spark, request, options)
            )
            report_df.sort("season").show(_MAX_ROWS, truncate=False)
        return 0
    runs = map_concurrently(
        spark, lambda request: _run_request(spark, request, options), requests
    )
    return _report_runs(runs, options.strict)


def _build_source(
    spark: SparkSession, request: ExportRequest, options: Namespace
) -> SeasonSource:
    table = request.dataset.table
    path = options.source or table_path(options.data, table)
    logger.info(
        "%s: reading seasons %s from %s", request.dataset.name, request.seasons, path
    )
    source = open_source(spark, path, INPUT_TYPES[table] if options.csv else None)
    if request.dataset in CATALOGUES:
        schedules_df = read_table(spark, options.data, "schedules")
        return build_catalogue_source(source, schedules_df, request, options.model)
    return source


def _run_request(
    spark: SparkSession, request: ExportRequest, options: Namespace
) -> ExportRun:
    source = _build_source(spark, request, options)
    folder_factory = _get_folder_kind(options)
    if options.resume:
        return ResumableBackfill(
            spark, request, options.output, options.resume, folder_factory
        ).run(source)
    return run_export(spark, request, source, options.output, folder_factory)


def _report_runs(runs: list[ExportRun], strict: bool) -> int:
    for run in runs:
        run.report().sort("season").show(_MAX_ROWS, truncate=False)
        run.summary().show(truncate=False)
        print(f"Exports in {run.folder.path}:")
        run.folder.sizes().sort("export_name").show(_MAX_ROWS, truncate=False)
    return int(strict and any(run.errors for run in runs))


def export_roster_archive(options: Namespace) -> int:
    """Run the roster export over archived CSV files."""
    seasons = SeasonRange.of(options.seasons)
    spark = build_session("yardbook export-archive")
    if options.source:
        archive_df = read_archive(spark, options.source)
    else:
        archive_df = read_table(spark, options.data, "roster_files")
    return _report_runs(
        [export_archive(archive_df, options.output, seasons)], options.strict
    )


def _stored(
    dataset: str, output: str, kind: SeasonFolderFactory, season_type: str | None = None
) -> SeasonFolder:
    """Return the export folder, raising if no exports match so an empty comparison cannot pass."""
    folder = _EXPORTABLE_DATASETS[dataset].folder(build_session(), output, kind)
    for name in folder.unfinished():
        logger.warning("leaving out %s, which was never finished", name)
    if not folder.names(season_type):
        raise FileNotFoundError(f"found no matching exports in {folder.path}")
    return folder


def manifest(options: Namespace) -> None:
    """List a dataset's stored exports with their record counts, sizes and locations."""
    folder = _stored(options.dataset, options.output, _get_folder_kind(options))
    folder.manifest().sort("export_name").show(_MAX_ROWS, truncate=False)


def reconcile(options: Namespace) -> None:
    """List the players whose weekly exports do not add up to their season export."""
    spark = _stored(
        SEASON_STATS.name,
        options.output,
        _get_folder_kind(options),
        options.season_type,
    ).spark
    save_or_show(
        reconcile_exports(
            spark, options.output, options.season_type, _get_folder_kind(options)
        ),
        options,
    )


def diff(options: Namespace) -> None:
    """List the records that differ between a dataset's exports and an earlier version."""
    new_folder = _stored(options.dataset, options.output, _get_folder_kind(options))
    if options.against:
        old_folder = _stored(
            options.dataset, options.against, _get_folder_kind(options)
        )
    elif isinstance(new_folder, ExportFolder):
        old_folder = new_folder.before_reruns()
    else:
        raise InvalidRequest(
            "bad_dataset", "single files keep no earlier copy: use --against"
        )
    save_or_show(diff_exports(old_folder, new_folder), options)


def roll_back(options: Namespace) -> None:
    """Roll back an export to the version before its last rerun."""
    folder = _EXPORTABLE_DATASETS[options.dataset].folder(
        build_session(), options.output
    )
    folder.roll_back(options.name)
    print(folder.location(options.name))


def layouts(options: Namespace) -> None:
    """Count a table's files by schema and season range, reading only the file footers."""
    index = FileIndex.of(
        FileFormat(build_session()), table_path(options.data, options.table)
    )
    save_or_show(index.summary(), options)
