from datetime import date

from tests.support import make_df, make_game, get_executed_plan, collect_sorted_tuples
from yardbook.sources.schemas import SCHEDULES
from yardbook.teams.results import team_game_context


def test_computes_rest_days_and_prior_wins_without_broadcast(spark):
    day_by_week = {1: None, 2: 1, 3: 8, 4: 8, 5: 12}
    games = [
        make_game("A", "B", 7, 3, week=week, game_date=day and date(2024, 9, day))
        for week, day in day_by_week.items()
    ]
    context_df = team_game_context(make_df(spark, games, SCHEDULES))
    actual = collect_sorted_tuples(
        context_df.filter("team = 'A'"), "game_id", "rest_days", "wins_before"
    )
    assert [row[1:] for row in actual] == [
        (None, None),
        (None, 0),
        (7, 1),
        (7, 1),
        (4, 3),
    ]
    assert "Broadcast" not in get_executed_plan(context_df)
