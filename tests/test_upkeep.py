import json
import random

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_game,
    make_play,
    get_file_mtimes,
    collect_sorted_tuples,
)
from yardbook.operators.player_stats import season_stats
from yardbook.sources.frames import create_local_dataframe
from yardbook.sources.schemas import (
    PLAY_CORRECTIONS,
    PLAYS,
    ROSTER_EXPORT,
    SCHEDULES,
    SCORE_FEED,
    MissingColumns,
)
from yardbook.sources.score_feed import parse_messages
from yardbook.sources.screened_table import ValidatedTable
from yardbook.sources.stored_table import LoadBatch, StoredTable
from yardbook.upkeep.corrections import CorrectedPlays, OfficialStats
from yardbook.upkeep.final_scores import ScoredSchedule
from yardbook.upkeep.ingest import ingest_plays
from yardbook.upkeep.roster_moves import CurrentRoster
from yardbook.upkeep.season_totals import SeasonTotals


def make_correction(correction_id, record_id, change_type, issued, **overrides):
    metadata = {
        "correction_id": correction_id,
        "change_type": change_type,
        "issued_at": at(issued),
    }
    return {**make_play(record_id, **overrides), **metadata}


def score(**overrides):
    defaults = {
        "game_id": "g",
        "revision": 1,
        "state": "final",
        "home_score": 7,
        "away_score": 3,
    }
    return json.dumps({**defaults, **overrides})


def make_score_feed_df(spark, *payloads, first_id=1):
    rows = [
        (message_id, at(0), payload)
        for message_id, payload in enumerate(payloads, first_id)
    ]
    return create_local_dataframe(spark, rows, SCORE_FEED)


def test_ingest_overwrites_clean_and_quarantined_records_by_season(spark, tmp_path):
    table = ValidatedTable(spark, tmp_path)
    schedules_df = make_df(spark, [make_game("A", "B", game_id="g1")], SCHEDULES)
    plays = [
        make_play(1, season=2023),
        make_play(2, play_type=" RUSH "),
        make_play(2, play_type=" RUSH "),
    ]
    ingest_plays(
        make_df(spark, [*plays, make_play(3, yards=150)], PLAYS), schedules_df, table
    )
    assert collect_sorted_tuples(table.quarantine(), "record_id", "verdict") == [
        (3, "bad_yards")
    ]

    ingest_plays(
        make_df(spark, [*plays[1:], make_play(3, yards=15)], PLAYS), schedules_df, table
    )
    assert table.quarantine().isEmpty()
    assert collect_sorted_tuples(
        table.clean(), "record_id", "season", "play_type", "copies"
    ) == [
        (1, 2023, "rush", 1),
        (2, 2024, "rush", 2),
        (3, 2024, "rush", 1),
    ]
    with pytest.raises(MissingColumns, match="note"):
        ingest_plays(make_df(spark, plays, PLAYS).drop("note"), schedules_df, table)


def test_correction_merge_is_order_independent(spark, tmp_path):
    plays = [
        make_play(1, note="kept"),
        make_play(2),
        make_play(3, season=2023),
        make_play(4, season=2021),
    ]
    older = [
        make_correction(9, 1, "upsert", 10, yards=50),
        make_correction(2, 2, "upsert", 10, yards=60),
    ]
    older += [make_correction(3, 3, "delete", 10, season=2023)]
    newer = [
        make_correction(4, 1, "upsert", 20, yards=None),
        make_correction(5, 2, "delete", 10),
    ]
    newer += [
        make_correction(6, 3, "upsert", 20, season=2022),
        make_correction(7, 4, "review", 30, season=2021),
    ]

    for name, batches in {
        "in_order": (older, newer),
        "reversed": (newer, older),
    }.items():
        corrected = CorrectedPlays(spark, tmp_path / name)
        corrected.store(make_df(spark, plays, PLAYS))
        folders_before = corrected.table.folders(2021)
        for corrections in batches:
            corrected.merge(make_df(spark, corrections, PLAY_CORRECTIONS))

        assert corrected.table.folders(2021) == folders_before
        assert collect_sorted_tuples(
            corrected.read(), "record_id", "season", "yards", "down", "note"
        ) == [
            (1, 2024, None, 1, "kept"),
            (3, 2022, 4, 1, None),
            (4, 2021, 4, 1, None),
        ]
    assert corrected.merge(make_df(spark, older + newer, PLAY_CORRECTIONS)) == []


def test_unique_uncorrected_records_are_not_shuffled(
    spark, tmp_path, event_log, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(1)
    records = [
        make_play(record_id, note=rng.randbytes(250).hex()) for record_id in range(2000)
    ]
    null_id_records = [
        {**make_play(1, yards=yards), "record_id": None} for yards in (1, 1, 2)
    ]
    corrections = [
        make_correction(1, 0, "upsert", 0, yards=9),
        make_correction(2, 1, "delete", 0),
    ]
    corrected = CorrectedPlays(spark, tmp_path)
    with event_log.shuffled() as shuffle_metrics:
        corrected.store(
            make_df(spark, records + records[::100] + null_id_records, PLAYS)
        )
        corrected.merge(make_df(spark, corrections, PLAY_CORRECTIONS))

    expected = [
        (0, 9),
        *((record_id, 4) for record_id in range(2, 2000)),
        (None, 1),
        (None, 2),
    ]
    assert collect_sorted_tuples(corrected.read(), "record_id", "yards") == expected
    assert (
        0
        < shuffle_metrics["bytes"]
        < sum(len(record["note"]) for record in records) / 5
    )


def test_refresh_reexports_only_seasons_with_changed_totals(spark, tmp_path):
    plays_df = make_df(
        spark, [make_play(n, season=2020 + n) for n in (1, 2, 3, 4)], PLAYS
    )
    corrections = [
        make_correction(1, 2, "upsert", 0, season=2022, week=5),
        make_correction(2, 3, "delete", 0, season=2023),
        make_correction(3, 4, "upsert", 0, yards=9),
    ]
    corrections_df = make_df(spark, corrections, PLAY_CORRECTIONS)
    stats = OfficialStats(spark, tmp_path)
    stats.export(plays_df)
    mtimes_before = {
        name: get_file_mtimes(path) for name, path in stats.folder.locations().items()
    }

    restated = collect_sorted_tuples(
        stats.refresh(plays_df, corrections_df), "season", "change", "new_yards"
    )
    assert restated == [(2023, "removed", None), (2024, "changed", 9)]
    mtimes_after = {
        name: get_file_mtimes(path) for name, path in stats.folder.locations().items()
    }
    unchanged = {
        name[-12:-8]
        for name in mtimes_after
        if mtimes_after[name] == mtimes_before[name]
    }
    assert unchanged == {"2021", "2022"}
    assert (
        dict(collect_sorted_tuples(stats.folder.manifest(), "season", "records"))[2023]
        == 0
    )
    assert stats.refresh(plays_df, corrections_df).isEmpty()
    assert stats.restatements.read().count() == 2


def test_refresh_handles_superseded_correction_and_missing_export(spark, tmp_path):
    records = [
        make_play(1),
        make_play(2, player_id="bystander"),
        make_play(3, season=2025),
    ]
    plays_df = make_df(
        spark, [*records, make_play(4, season=2025, player_id="bystander")], PLAYS
    )
    corrections = [make_correction(1, 1, "upsert", 0, player_id="p2")]
    stats = OfficialStats(spark, tmp_path)
    stats.export(plays_df.filter("season = 2024"))
    stats.refresh(plays_df, make_df(spark, corrections, PLAY_CORRECTIONS))

    corrections += [
        make_correction(2, 1, "upsert", 1, player_id="p3"),
        make_correction(3, 3, "delete", 1, season=2025),
    ]
    stats.refresh(plays_df, make_df(spark, corrections, PLAY_CORRECTIONS))
    exported = collect_sorted_tuples(
        stats.folder.read_by_header(), "season", "player_id"
    )
    assert exported == [("2024", "bystander"), ("2024", "p3"), ("2025", "bystander")]


def test_season_totals_recover_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    batches = {
        "a": [make_play(1), make_play(2, play_type="kick", kick_distance=40)],
        "b": [
            make_play(3),
            make_play(4, game_id="g2", yards=None),
            make_play(5, player_id="p2"),
        ],
        "c": [make_play(6, game_id="g2", yards=11), make_play(7, season=2025)],
    }
    totals = SeasonTotals(spark, tmp_path)

    def add_batch(name):
        totals.add(make_df(spark, batches[name], PLAYS), LoadBatch(name))

    def raise_interrupted(*args):
        raise InterruptedError

    add_batch("a")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "merge", raise_interrupted)
        add_batch("b")
    for name in "cbba":
        add_batch(name)

    expected_df = season_stats(make_df(spark, sum(batches.values(), []), PLAYS)).drop(
        "season_type"
    )
    assert_same_rows(totals.read().select(*expected_df.columns), expected_df)


def test_late_arriving_roster_move_does_not_overwrite_newer_move(spark, tmp_path):
    def make_moves_df(*rows):
        schema = "move_id bigint, gsis_id string, team string, moved_at timestamp"
        return create_local_dataframe(spark, rows, schema).selectExpr(
            "*", "2024 season", "'ACT' status"
        )

    roster = CurrentRoster(spark, tmp_path)
    roster_rows = [
        {"season": year, "gsis_id": "p1", "team": "A"} for year in (2023, 2024)
    ]
    roster.store(make_df(spark, roster_rows, ROSTER_EXPORT))
    folders_before = roster.table.folders(2023)
    roster.merge(make_moves_df((1, "p1", None, at(20)), (2, "p2", "B", at(20))))
    roster.merge(
        make_moves_df(
            (3, "p1", "C", at(10)), (4, "p2", "D", at(20)), (5, None, "E", at(0))
        )
    )

    assert roster.table.folders(2023) == folders_before
    assert collect_sorted_tuples(
        roster.read(), "season", "gsis_id", "team", "move_id", "inserted"
    ) == [
        (2023, "p1", "A", None, False),
        (2024, "p1", None, 1, False),
        (2024, "p2", "D", 4, True),
    ]


def test_only_strictly_well_formed_messages_are_valid(spark):
    valid = [
        score(),
        f" {score(desk={'remarks': [']']})}\n",
        score(revision=-(2**31), _end="x"),
    ]
    # Synthetic malformed payloads covering the cases a lenient JSON parser would accept.
    invalid = [
        None,
        "",
        score()[:-1],
        f"{score()} x",
        score() * 2,
        f"{score()},{score()}",
    ]
    invalid += [
        f"[{score()}]",
        f"{score()}]",
        score().replace('"', "'"),
        score(extra=float("nan")),
    ]
    invalid += [score(revision=value) for value in ("1", 1.0, True, None, 2**31, [1])]
    invalid += [
        score(game_id=7),
        score(state={"is": "final"}),
        score(state=None),
        "{}",
        "7",
    ]

    feed_df = make_score_feed_df(spark, *valid, *invalid)
    parsed = collect_sorted_tuples(
        parse_messages(feed_df), "message_id", "payload", "valid"
    )
    assert [row[1:] for row in parsed] == [
        (text, text in valid) for text in (*valid, *invalid)
    ]


def test_final_score_merge_is_order_independent_and_deduplicates_rejects(
    spark, tmp_path
):
    games = [
        make_game("A", "B", game_id="g"),
        make_game("A", "B", 7, 3, game_id="same"),
    ]
    schedule = ScoredSchedule(spark, tmp_path)
    schedule.store(
        make_df(
            spark, [*games, make_game("A", "B", game_id="old", season=2023)], SCHEDULES
        )
    )
    folders_before = schedule.table.folders(2023)
    newer_df = make_score_feed_df(
        spark, score(revision=5, home_score=14), score(game_id="other"), "{"
    )
    live_payload = score(game_id="old", state="live")
    older_df = make_score_feed_df(
        spark, score(), score(game_id="same"), live_payload, first_id=7
    )
    for feed_df in (newer_df, older_df, newer_df):
        schedule.merge(feed_df)

    assert schedule.table.folders(2023) == folders_before
    assert collect_sorted_tuples(
        schedule.read(), "game_id", "home_score", "revision", "changed"
    ) == [
        ("g", 14, 5, True),
        ("old", None, None, False),
        ("same", 7, 1, False),
    ]
    rejects = collect_sorted_tuples(schedule.quarantine.read(), "message_id", "reason")
    assert rejects == [(2, "unknown_game"), (3, "invalid")]
