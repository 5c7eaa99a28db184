from tests.support import make_df, make_plays, collect_sorted_tuples
from yardbook.players.catalogue import export_catalogue
from yardbook.sources.schemas import PLAYS, SCHEDULES


def test_both_aggregation_levels_reuse_one_join_of_plays_and_values(
    spark, tmp_path, event_log, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plays_df = make_df(spark, make_plays(30), PLAYS)
    games_df = make_df(spark, [], SCHEDULES)
    with event_log.shuffled() as shuffle_metrics:
        runs = export_catalogue(spark, plays_df, games_df, tmp_path, 2024)
    for run in runs:
        assert collect_sorted_tuples(run.read_back(), "team", "games", "carries") == [
            ("A", 30, 3000)
        ]
    # Allow one shuffle each for the situations, labels, values and join.
    assert 0 < shuffle_metrics["rows"] < 4.5 * 3000
