"""Compare team ratings, seeding and expected points with local reference implementations."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby, product

import numpy as np
import pytest

from tests.support import collect_dicts, make_df, make_game, load, collect_sorted_tuples
from yardbook.sources.frames import create_local_dataframe
from yardbook.sources.schemas import SCHEDULES
from yardbook.teams.drives import query_drive_expected_points
from yardbook.teams.elo import query_team_elo_history, team_elo_history
from yardbook.teams.odds import query_playoff_odds
from yardbook.teams.ratings import query_team_power_ratings
from yardbook.teams.seeding import TIEBREAKERS, query_playoff_seeding


def get_team_results(games, game_types=("REG",)):
    """Return sorted (season, week, team, opponent, margin) tuples, two per completed game."""
    results = []
    for row in games:
        is_played = None not in (row["home_score"], row["away_score"])
        if (
            is_played
            and row["game_type"] in game_types
            and row["home_team"] != row["away_team"]
        ):
            week_key = (row["season"], row["week"])
            margin = row["home_score"] - row["away_score"]
            results.append((*week_key, row["home_team"], row["away_team"], margin))
            results.append((*week_key, row["away_team"], row["home_team"], -margin))
    return sorted(results)


def stored(spark, folder, games, leagues=None):
    """Write the schedules and teams (single-letter codes) to ``folder`` and return its path."""
    team_rows = [
        (team, league)
        for league, members in (leagues or {}).items()
        for team in members
    ]
    teams_df = create_local_dataframe(spark, team_rows, "team string, league string")
    teams_df.write.parquet(f"{folder}/teams.parquet")
    make_df(spark, games, SCHEDULES).write.parquet(f"{folder}/schedules.parquet")
    return str(folder)


def test_power_ratings_satisfy_linear_system(spark, rough_dir):
    ratings = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(query_team_power_ratings(spark, rough_dir))
    }
    terms = defaultdict(list)
    for season, _, team, opponent, margin in get_team_results(
        load(rough_dir, "schedules")
    ):
        terms[season, team].append(margin + ratings[season, opponent][1])

    assert ratings.keys() == terms.keys()
    for key, (game_count, rating) in ratings.items():
        assert game_count == len(terms[key])
        assert (game_count + 2) * rating == pytest.approx(
            200 + sum(terms[key]), abs=1e-8
        )


def test_elo_matches_sequential_reference(spark, tmp_path):
    rng, games = random.Random(1), []
    for season, week in [
        *((2023, week) for week in range(1, 13)),
        (2024, 1),
        (2024, 3),
        (2024, 4),
    ]:
        teams = rng.sample("ABCDEFG", 6)
        for home, away in zip(teams[:3], teams[3:]):
            scores = rng.choices([0, 3, 7, 7, None], k=2)
            games.append(make_game(home, away, *scores, season=season, week=week))
    games += [
        make_game("A", away, 7, 0, week=3, game_id=str(n))
        for n, away in enumerate("BBCNA")
    ]
    games += [
        make_game("B", "C", 3, 0, week=9, game_type=t, game_id=t)
        for t in ("PRE", "POST")
    ]

    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for week_key, results in groupby(
        get_team_results(games, ("REG", "POST")), key=lambda r: r[:2]
    ):
        deltas = Counter()
        for _, _, team, opponent, margin in results:
            win_prob = 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
            deltas[team] += 20 * ((np.sign(margin) + 1) / 2 - win_prob)
        for team, delta in deltas.items():
            expected[*week_key, team] = pytest.approx(
                (ratings[team], ratings[team] + delta), abs=1e-9
            )
            ratings[team] += delta

    history_df = query_team_elo_history(spark, stored(spark, tmp_path, games))
    history = collect_sorted_tuples(history_df)
    assert len(history) == len(expected)
    assert {row[:3]: row[3:] for row in history} == expected

    prior_df = history_df.filter("season = 2023 OR week < 4")
    incremental = collect_sorted_tuples(
        team_elo_history(make_df(spark, games, SCHEDULES), prior_df)
    )
    expected_incremental = {
        key: value for key, value in expected.items() if key[:2] >= (2024, 4)
    }
    assert {row[:3]: row[3:] for row in incremental} == expected_incremental


def reference_seeding(games_by_team, members, berths):
    """Compute one league's playoff seeds from each team's list of (opponent, margin)."""

    def win_pct(margins):
        margins = list(margins)
        points = sum((margin > 0) + (margin >= 0) for margin in margins)
        return Fraction(points, 2 * len(margins)) if margins else None

    def win_pct_against(team, opponents):
        return win_pct(
            margin for opponent, margin in games_by_team[team] if opponent in opponents
        )

    def combined_win_pct(teams):
        return (
            win_pct(margin for team in teams for _, margin in games_by_team[team]) or 0
        )

    def get_tiebreaker_scores(team, tied):
        common = set.intersection(
            *({opponent for opponent, _ in games_by_team[t]} for t in tied)
        )
        return (
            win_pct_against(team, tied),
            win_pct_against(team, common),
            combined_win_pct(
                opponent for opponent, margin in games_by_team[team] if margin > 0
            ),
            combined_win_pct(opponent for opponent, _ in games_by_team[team]),
            sum(margin for _, margin in games_by_team[team]),
            team == min(tied),
        )

    unseeded = set(members)
    seeds = []
    decided_by = defaultdict(lambda: "record")
    while unseeded and len(seeds) < berths:
        best_pct = max(combined_win_pct([team]) for team in unseeded)
        tied = {team for team in unseeded if combined_win_pct([team]) == best_pct}
        while len(tied) > 1:
            for index, tiebreaker in enumerate([*TIEBREAKERS, "team_code"]):
                scores = {
                    team: get_tiebreaker_scores(team, tied)[index] for team in tied
                }
                if None not in scores.values() and len(set(scores.values())) > 1:
                    decided_by.update(dict.fromkeys(tied, tiebreaker))
                    tied = {
                        team for team in tied if scores[team] == max(scores.values())
                    }
                    break
        (winner,) = tied
        seeds.append((len(seeds) + 1, winner, decided_by[winner]))
        unseeded.remove(winner)
    return seeds


def test_seeding_matches_reference_tiebreakers(spark, tmp_path):
    rng, games = random.Random(2), []
    leagues = {"east": "ABCDE", "west": "FGHI"}
    for season in range(1900, 2025):
        for week in range(1, rng.randint(2, 6)):
            teams = rng.sample("ABCDEFGHIX", 10)
            for home, away in zip(teams[:5], teams[5:]):
                scores = rng.choice([(7, 0), (0, 7), (7, 3), (3, 7), (3, 3), (None, 3)])
                games.append(make_game(home, away, *scores, season=season, week=week))

    expected = []
    for season, results in groupby(get_team_results(games), key=lambda r: r[0]):
        games_by_team = defaultdict(list)
        for _, _, team, opponent, margin in results:
            games_by_team[team].append((opponent, margin))
        for league, members in leagues.items():
            seeds = reference_seeding(
                games_by_team, games_by_team.keys() & set(members), berths=4
            )
            expected += [(season, league, *seed) for seed in seeds]
    assert {row[-1] for row in expected} == {"record", *TIEBREAKERS, "team_code"}

    seeding_df = query_playoff_seeding(spark, stored(spark, tmp_path, games, leagues))
    assert collect_sorted_tuples(seeding_df.drop("win_pct")) == expected


def test_drive_expected_points_satisfy_bellman_equations(spark, rough_dir):
    state_rows = collect_dicts(query_drive_expected_points(spark, rough_dir))
    states = {(row["down"], row["zone"]): row for row in state_rows}
    snaps = {}
    for row in sorted(load(rough_dir, "plays"), key=lambda row: row["record_id"]):
        has_valid_state = row["down"] in range(1, 5) and row["yards_to_goal"] in range(
            1, 100
        )
        is_snap = row["play_type"] in ("pass", "rush", "kick", "punt")
        if has_valid_state and is_snap and row["drive"] is not None:
            snaps.setdefault((row["game_id"], row["play_no"]), row)

    returns = defaultdict(list)
    next_state_value = Counter()
    for _, row in sorted(snaps.items(), reverse=True):
        state = (row["down"], -(-row["yards_to_goal"] // 10))
        drive = (row["game_id"], row["drive"])
        points = 7 if row["touchdown"] == 1 else 3 * (row["outcome"] == "good")
        returns[state].append(points + next_state_value[drive])
        next_state_value[drive] = states[state]["expected_points"]

    assert states.keys() == returns.keys()
    for state, row in states.items():
        assert row["plays"] == len(returns[state])
        assert row["expected_points"] == pytest.approx(
            np.mean(returns[state]), abs=1e-9
        )


def reference_odds(games, members):
    """Yield each team's expected wins and its first-place and top-two probabilities.

    Enumerates every outcome of the unplayed games.
    """
    games = [
        row for row in games if {row["home_team"], row["away_team"]} & set(members)
    ]
    unplayed = [row for row in games if None in (row["home_score"], row["away_score"])]
    home_wins = np.array(list(product([0, 1], repeat=len(unplayed))))
    spreads = np.nan_to_num(
        np.array([row["spread_line"] for row in unplayed], float), posinf=0
    )
    weights = abs(1 - home_wins - 1 / (1 + np.exp(-spreads / 5))).prod(axis=1)
    wins = {}
    for team in members:
        current_wins = sum(
            (np.sign(r[-1]) + 1) / 2 for r in get_team_results(games) if r[2] == team
        )
        home, away = (
            [row[side] == team for row in unplayed]
            for side in ("home_team", "away_team")
        )
        wins[team] = current_wins + home_wins @ home + (1 - home_wins) @ away
    win_matrix = np.array(list(wins.values()))
    for team, team_wins in wins.items():
        ahead, tied = (win_matrix > team_wins).sum(axis=0), (
            win_matrix == team_wins
        ).sum(axis=0)
        probabilities = (
            weights @ np.clip((top_n - ahead) / tied, 0, 1) for top_n in (1, 2)
        )
        yield team, (weights @ team_wins, *probabilities)


def test_playoff_odds_match_exhaustive_enumeration(spark, tmp_path):
    rng = random.Random(3)
    leagues = {"few open": "ABCD", "many open": "EFGHI", "over": "JKL"}
    spreads = [None, float("nan"), float("inf"), -7.0, 3.5, 1e9]
    matchups = [(*rng.sample("ABCDX", 2), rng.choice([None, 3, 7])) for _ in range(14)]
    matchups += [(*rng.sample("EFGHI", 2), None) for _ in range(15)]
    matchups += [("A", "E", None), ("J", "K", 3), ("K", "L", 3), ("L", "J", 3)]
    games = [
        make_game(*matchup, 3, week=week, spread_line=rng.choice(spreads))
        for week, matchup in enumerate(matchups)
    ]
    ignored_games = [
        make_game("A", "A"),
        make_game("A", "B", game_type="POST", week=99),
    ]
    odds_df = query_playoff_odds(
        spark, stored(spark, tmp_path, games + ignored_games, leagues)
    )
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(odds_df, "team", *odds_df.columns[-3:])
    }

    assert len(actual) == 12
    for league, members in leagues.items():
        tolerance = 0.015 if league == "many open" else 1e-9
        assert sum(actual[team][1] for team in members) == pytest.approx(1)
        for team, expected in reference_odds(games, members):
            assert actual[team] == pytest.approx(expected, abs=tolerance)


def test_block_sampled_odds_for_unplayed_season_are_within_tolerance(spark, tmp_path):
    # A and B play 201 games, so A finishes first if and only if it wins the majority.
    games = [make_game("A", "B", week=week, spread_line=0.5) for week in range(201)]
    p_home = 1 / (1 + math.exp(-0.1))
    p_first = sum(
        math.comb(201, n) * p_home**n * (1 - p_home) ** (201 - n)
        for n in range(101, 202)
    )
    odds_df = query_playoff_odds(spark, stored(spark, tmp_path, games, {"long": "AB"}))
    actual = collect_sorted_tuples(odds_df, "team", "first_chance", "playoff_chance")
    assert actual[0] == ("A", pytest.approx(p_first, abs=0.015), pytest.approx(1))
    assert actual[0][1] + actual[1][1] == pytest.approx(1)
