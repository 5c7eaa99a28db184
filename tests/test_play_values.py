"""Tests that expected-points calculations minimize shuffled rows for any game length."""

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, make_game, make_plays, collect_sorted_tuples
from yardbook.models.expected_points import expected_points_added, play_situations
from yardbook.sources.schemas import PLAYS, SCHEDULES


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_play_situations_shuffles_plays_once(spark, event_log):
    plays_df = make_df(spark, make_plays(20), PLAYS)
    games_df = make_df(
        spark,
        [make_game("A", "B", game_id="g0"), make_game("B", "A", game_id="g1")],
        SCHEDULES,
    )
    with event_log.shuffled() as shuffle_metrics:
        situations_df = play_situations(plays_df, games_df)
    assert collect_sorted_tuples(situations_df.groupBy("is_home").count()) == [
        (0, 100),
        (1, 100),
        (None, 1800),
    ]
    assert 0 < shuffle_metrics["rows"] < 1.2 * 2000


@pytest.mark.parametrize(("games", "length", "shuffles"), [(20, 100, 2), (2, 1000, 3)])
def test_computes_epa_within_shuffle_limit(spark, event_log, games, length, shuffles):
    records = make_plays(games, length)
    plays_df = make_df(spark, records + records[::97], PLAYS)
    situations_df = play_situations(plays_df, make_df(spark, [], SCHEDULES))
    scored_df = situations_df.withColumn("expected_points", F.col("play_no") * 1.0)
    with event_log.shuffled() as shuffle_metrics:
        actual = collect_sorted_tuples(
            expected_points_added(plays_df, scored_df), "record_id", "epa"
        )

    end_of_half_epa = {play_no: -play_no for play_no in (length // 2, length)}
    assert actual == [
        (r["record_id"], end_of_half_epa.get(r["play_no"], 1)) for r in records
    ]
    assert 0 < shuffle_metrics["rows"] < (shuffles + 0.3) * len(records)
