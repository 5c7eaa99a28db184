"""Commands for stateful jobs, which persist their state in a folder between runs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from yardbook.cli.common import (
    add_command,
    add_data_option,
    add_result_option,
    save_or_show,
)
from yardbook.players.sketches import update_player_sketches
from yardbook.rosters.archive import ingest_archive
from yardbook.session import build_session
from yardbook.sources.screened_table import ValidatedTable
from yardbook.sources.seasons import land_table, scan_with_schema_check
from yardbook.sources.stored_table import LoadBatch, StoredTable
from yardbook.sources.tables import read_table, read_tables, table_path
from yardbook.streaming.corrections import CorrectionMatches
from yardbook.streaming.landing import PlayLanding
from yardbook.streaming.monitoring import FeedDelay, GameSessions
from yardbook.streaming.scoreboard import Scoreboard
from yardbook.streaming.statistics import LiveSeasonExport, LiveWeeklyStats
from yardbook.upkeep.corrections import CorrectedPlays, OfficialStats
from yardbook.upkeep.final_scores import ScoredSchedule
from yardbook.upkeep.ingest import ingest_plays
from yardbook.upkeep.roster_moves import CurrentRoster
from yardbook.upkeep.season_totals import SeasonTotals

# Merge job name -> (target table class, initial load table, change table).
_MERGE_JOBS = {
    "corrections": (CorrectedPlays, "plays", "play_corrections"),
    "roster_moves": (CurrentRoster, "rosters", "roster_moves"),
    "final_scores": (ScoredSchedule, "schedules", "score_feed"),
}

# Streaming job name -> (job class, *static input tables).
_STREAMING_JOBS = {
    "weekly_stats": (LiveWeeklyStats,),
    "season_export": (LiveSeasonExport,),
    "plays_landing": (PlayLanding, "schedules"),
    "scoreboard": (Scoreboard,),
    "feed_delay": (FeedDelay,),
    "game_sessions": (GameSessions,),
    "correction_matches": (CorrectionMatches,),
}


def add_commands(commands) -> None:
    land_parser = add_command(commands, "land", land)
    land_parser.add_argument("table", choices=("plays", "rosters", "schedules"))

    ingest_parser = add_command(commands, "ingest", ingest)
    ingest_parser.add_argument("table", choices=("plays", "roster_files"))

    merge_parser = add_command(commands, "merge", merge)
    merge_parser.add_argument("changes", choices=_MERGE_JOBS)

    restate_parser = add_command(commands, "restate", restate)

    fold_parser = add_command(commands, "fold", fold)
    fold_parser.add_argument("summary", choices=("season_totals", "player_sketches"))
    fold_parser.add_argument(
        "--load", required=True, help="a name that identifies this delivery"
    )

    stream_parser = add_command(commands, "stream", stream)
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--interval", help='keep running, with a batch every e.g. "1 minute"'
    )

    for parser in (
        land_parser,
        ingest_parser,
        merge_parser,
        restate_parser,
        fold_parser,
        stream_parser,
    ):
        add_data_option(parser)
        parser.add_argument("--store", required=True, help="the job's own folder")
    for parser in (merge_parser, restate_parser, stream_parser):
        add_result_option(parser)


def _build_job_session(command: str) -> SparkSession:
    return build_session(f"yardbook {command}")


def land(options: Namespace) -> None:
    """Partition a table into one folder per season, the preferred source layout for exports."""
    land_table(
        _build_job_session("land"),
        table_path(options.data, options.table),
        options.store,
    )


def ingest(options: Namespace) -> None:
    """Ingest raw plays or archived roster files into a clean table, quarantining invalid rows."""
    spark = _build_job_session("ingest")
    raw_df = scan_with_schema_check(spark, table_path(options.data, options.table))
    if options.table == "plays":
        schedules_df = read_table(spark, options.data, "schedules")
        ingest_plays(raw_df, schedules_df, ValidatedTable(spark, options.store))
    else:
        ingest_archive(raw_df, options.store)


def merge(options: Namespace) -> None:
    """Merge changes into the target table, creating it on the first run."""
    spark = _build_job_session("merge")
    target_cls, base_table, change_table = _MERGE_JOBS[options.changes]
    target = target_cls(spark, options.store)
    if not target.table.exists():
        target.store(read_table(spark, options.data, base_table))
    target.merge(read_table(spark, options.data, change_table))
    save_or_show(target.read(), options)


def restate(options: Namespace) -> None:
    """Re-export seasons whose totals changed after corrections, and list the changed stat lines."""
    spark = _build_job_session("restate")
    plays_df, corrections_df = read_tables(
        spark, options.data, "plays", "play_corrections"
    )
    stats = OfficialStats(spark, options.store)
    if not stats.restatements.exists():
        stats.export(plays_df)
    save_or_show(stats.refresh(plays_df, corrections_df), options)


def fold(options: Namespace) -> None:
    """Incrementally update a stored summary with one batch of plays; reruns are idempotent."""
    spark = _build_job_session("fold")
    batch = LoadBatch(options.load)
    plays_df = read_table(spark, options.data, "plays")
    if options.summary == "season_totals":
        SeasonTotals(spark, options.store).add(plays_df, batch)
    else:
        teams_df = read_table(spark, options.data, "teams")
        update_player_sketches(
            StoredTable(spark, options.store), plays_df, teams_df, batch
        )


def stream(options: Namespace) -> None:
    """Run a streaming job over the files that have arrived since it last ran."""
    spark = _build_job_session("stream")
    job_cls, *static_tables = _STREAMING_JOBS[options.job]
    job = job_cls(
        spark, options.store, *read_tables(spark, options.data, *static_tables)
    )
    job.start(
        *job.open_feeds(options.data), interval=options.interval
    ).awaitTermination()
    save_or_show(job.result(), options)
