from tests.support import at, make_df, make_game, make_play, collect_sorted_tuples
from yardbook.audits.completeness import play_gap_audit
from yardbook.audits.eligibility import inactive_player_audit
from yardbook.audits.scores import score_reconciliation
from yardbook.sources.frames import create_local_dataframe
from yardbook.sources.schemas import PLAYS, SCHEDULES


def test_score_reconciliation_deduplicates_scoring_plays(spark):
    scores = {"g1": (7, 3), "off": (0, 7), "silent": (7, 0), "unplayed": (None, 3)}
    games = [
        make_game("A", "B", *score, game_id=game_id)
        for game_id, score in scores.items()
    ]
    plays = [
        *[make_play(1, play_type="pass", touchdown=1)] * 2,
        make_play(2, play_no=1, play_type="target", touchdown=1),
        make_play(3, team="B", play_type="kick", outcome="good"),
        make_play(4, team=None, touchdown=1),
        make_play(5, game_id="off", touchdown=1),
        make_play(6, game_id="stray"),
    ]
    audit_df = score_reconciliation(
        make_df(spark, plays, PLAYS), make_df(spark, games, SCHEDULES)
    )
    assert collect_sorted_tuples(audit_df) == [
        ("g1", "match", 0, 0),
        ("off", "mismatch", -7, 7),
        ("silent", "no_plays", None, None),
        ("stray", "unscheduled", None, None),
        ("unplayed", "no_score", None, None),
    ]


def test_roster_move_is_effective_from_its_timestamp_and_only_in_its_season(spark):
    moves = [
        (1, 2023, "A", "CUT", at(-9000)),
        (2, 2024, "A", "ACT", at(10)),
        (3, 2024, "A", "RES", at(10)),
        (4, 2024, "B", None, at(90_000)),
    ]
    schema = (
        "move_id bigint, season int, team string, status string, moved_at timestamp"
    )
    play_times = {1: 9.999999, 2: 10, 3: 80_000, 4: 900_000}
    plays = [
        make_play(record_id, played_at=at(seconds))
        for record_id, seconds in play_times.items()
    ]
    audit_df = inactive_player_audit(
        make_df(spark, plays * 2, PLAYS),
        create_local_dataframe(spark, moves, schema).selectExpr("*", "'p1' AS gsis_id"),
    )
    assert collect_sorted_tuples(audit_df, "record_id", "move_id", "problem") == [
        (2, 3, "not_active"),
        (3, 3, "not_active"),
        (4, 4, "other_team"),
    ]


def test_detects_play_number_gaps_and_truncated_games(spark):
    play_numbers_by_game = {"whole": (1, 2, 2, 3), "gaps": (2, 5), "short": (1, 2)}
    plays = [
        make_play(
            play_no, game_id=game_id, seconds_left=900 if game_id == "short" else 20
        )
        for game_id, play_numbers in play_numbers_by_game.items()
        for play_no in play_numbers
    ]
    audit_df = play_gap_audit(make_df(spark, plays, PLAYS))
    assert collect_sorted_tuples(audit_df) == [
        ("gaps", 2, 3, 20, False),
        ("short", 2, 0, 900, True),
    ]
