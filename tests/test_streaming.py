"""Verify that streaming jobs match batch results regardless of ordering, batching or restarts."""

import json
import shutil

import pytest

from tests.event_log import steps
from tests.support import (
    at,
    make_df,
    make_game,
    make_play,
    get_file_mtimes,
    collect_sorted_tuples,
)
from yardbook.functions.times import DAY
from yardbook.sources.schemas import PLAY_CORRECTIONS, PLAYS, SCHEDULES, SCORE_FEED
from yardbook.streaming.corrections import CorrectionMatches
from yardbook.streaming.landing import PlayLanding
from yardbook.streaming.monitoring import FeedDelay, GameSessions
from yardbook.streaming.scoreboard import Scoreboard
from yardbook.streaming.statistics import LiveSeasonExport, LiveWeeklyStats

JOBS = {
    "stream_weekly_stats": (LiveWeeklyStats,),
    "stream_season_export": (LiveSeasonExport,),
    "stream_plays_landing": (PlayLanding, "schedules"),
    "stream_scoreboard": (Scoreboard,),
    "stream_feed_delay": (FeedDelay,),
    "stream_game_sessions": (GameSessions,),
    "stream_correction_matches": (CorrectionMatches,),
}


def append_plays(spark, folder, *plays):
    make_df(spark, plays, PLAYS).coalesce(1).write.parquet(
        str(folder / "plays.parquet"), "append"
    )


def test_job_fails_to_resume_without_checkpoint(spark, tmp_path):
    append_plays(spark, tmp_path, make_play(1))
    (tmp_path / "job" / "sessions").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        GameSessions(spark, tmp_path / "job").catch_up(tmp_path)


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = GameSessions(spark, tmp_path / "job")
    initial_plays = [
        make_play(1),
        make_play(3, played_at=at(1200)),
        make_play(4, played_at=at(1800.000001)),
    ]
    append_plays(spark, tmp_path, *initial_plays)
    assert job.catch_up(tmp_path).count() == 3

    append_plays(
        spark, tmp_path, make_play(2, played_at=at(600)), make_play(5, played_at=None)
    )
    assert collect_sorted_tuples(job.catch_up(tmp_path)) == [
        ("g1", at(0), at(1200), 3, 1, 3),
        ("g1", at(1800.000001), at(1800.000001), 1, 4, 4),
    ]


def test_session_is_merged_across_week_partitions(spark, tmp_path):
    boundary = 7 * DAY - at(0).timestamp() % (7 * DAY)
    append_plays(
        spark,
        tmp_path,
        make_play(1, played_at=at(boundary - 300)),
        make_play(2, played_at=at(boundary + 300)),
    )
    job = GameSessions(spark, tmp_path / "job")
    assert collect_sorted_tuples(job.catch_up(tmp_path)) == [
        ("g1", at(boundary - 300), at(boundary + 300), 2, 1, 2)
    ]
    assert job.sessions.read().count() == 2


def test_correction_matches_late_play_within_inclusive_one_week_window(spark, tmp_path):
    issue_offsets = {1: -0.000001, 2: 0, 3: 7 * DAY, 4: 7 * DAY + 0.000001}
    corrections = [
        make_play(
            7,
            correction_id=correction_id,
            change_type="upsert",
            issued_at=at(seconds),
            yards=10,
        )
        for correction_id, seconds in issue_offsets.items()
    ]
    make_df(spark, corrections, PLAY_CORRECTIONS).write.parquet(
        f"{tmp_path}/play_corrections.parquet"
    )
    append_plays(spark, tmp_path, make_play(1))
    job = CorrectionMatches(spark, tmp_path / "job")
    query = job.start(*job.open_feeds(tmp_path), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_tuples(job.result(), "matched") == [(False,)] * 4
        append_plays(spark, tmp_path, make_play(7, logged_at=at(0)))
        query.processAllAvailable()
    finally:
        query.stop()
    changes = collect_sorted_tuples(
        job.result(), "correction_id", "matched", "yards_change"
    )
    assert changes == [(1, False, None), (2, True, 6), (3, True, 6), (4, False, None)]


def test_score_update_reads_only_affected_bucket(spark, tmp_path):
    def ingest_scores(revision, *game_ids):
        score = {
            "revision": revision,
            "state": "live",
            "home_score": revision,
            "away_score": 0,
        }
        payloads = (json.dumps({"game_id": game_id, **score}) for game_id in game_ids)
        rows = [
            dict(message_id=revision, received_at=at(0), payload=payload)
            for payload in payloads
        ]
        make_df(spark, rows, SCORE_FEED).write.parquet(
            f"{tmp_path}/score_feed.parquet", "append"
        )
        job.start(*job.open_feeds(tmp_path)).awaitTermination()

    job = Scoreboard(spark, tmp_path / "job")
    ingest_scores(1, "g1", "g2")
    buckets = dict(collect_sorted_tuples(job.scores.read(), "game_id", "bucket"))
    # Corrupt the other game's bucket so that any micro-batch reading it fails.
    for part in get_file_mtimes(*job.scores.folders(buckets["g2"])):
        part.write_text("not Parquet")
    ingest_scores(2, "g1")
    assert collect_sorted_tuples(
        job.scores.read([buckets["g1"]]), "game_id", "home_score"
    ) == [("g1", 2)]


def test_landing_shuffles_full_records_once_with_block_in_shuffle_key(
    spark, tmp_path, event_log, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    schedules_df = make_df(spark, [make_game("A", "B", game_id="g1")], SCHEDULES)
    job = PlayLanding(spark, tmp_path / "job", schedules_df)
    append_plays(spark, tmp_path, make_play(1))
    job.catch_up(tmp_path)
    append_plays(
        spark, tmp_path, make_play(1), make_play(2), make_play(2), make_play(5000)
    )
    with event_log.recording() as tag:
        landed_rows = collect_sorted_tuples(
            job.catch_up(tmp_path), "record_id", "opponent"
        )
    assert landed_rows == [(1, "B"), (2, "B"), (5000, "B")]

    plan_nodes = (node for plan in event_log.plans(tag) for node in steps(plan))
    (union_node,) = (node for node in plan_nodes if node["nodeName"] == "Union")
    node, shuffles = union_node, []
    while node["children"]:
        node = node["children"][0]
        shuffles += [node["simpleString"]] * (node["nodeName"] == "Exchange")
    assert len(shuffles) == 1 and "_block" in shuffles[0]


def test_feed_delay_does_not_modify_caller_session_config(spark, tmp_path):
    append_plays(spark, tmp_path, make_play(1))
    (stream_df,) = FeedDelay(spark, tmp_path / "job").open_feeds(tmp_path)
    job_conf = stream_df.sparkSession.conf
    caller_conf = spark.conf
    assert job_conf.get("spark.sql.shuffle.partitions") != caller_conf.get(
        "spark.sql.shuffle.partitions"
    )
    assert job_conf.get("spark.sql.session.timeZone") == caller_conf.get(
        "spark.sql.session.timeZone"
    )
