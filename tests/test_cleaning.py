from decimal import Decimal
from math import inf, nan

import pytest

from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_df,
    make_play,
    collect_sorted_tuples,
)
from yardbook.operators.cleaning import (
    profile_stat_columns,
    project_roster,
    stat_columns,
    zero_fill,
)
from yardbook.operators.player_stats import season_stats
from yardbook.sources.frames import create_local_dataframe
from yardbook.sources.schemas import PLAYS, ROSTER_EXPORT, MissingColumns

MIXED_SCHEMA = (
    "season int, week int, games int, name string, active boolean,"
    " jersey int, `a.b` decimal(3,1), rate double"
)


def test_zero_fill_replaces_only_missing_stats(spark):
    rows = [
        (2024, 1, 1, "a", True, 7, Decimal("-3.5"), 1.5),
        (2024, 2, 1, "b", False, None, None, nan),
        (2024, 3, 1, "c", True, 9, Decimal(0), -inf),
        (None,) * 8,
    ]
    df = create_local_dataframe(spark, rows, MIXED_SCHEMA)
    filled_df = zero_fill(df)

    assert stat_columns(df) == ["jersey", "a.b", "rate"]
    assert filled_df.dtypes == df.dtypes
    assert collect_sorted_tuples(filled_df) == [
        rows[0],
        (2024, 2, 1, "b", False, 0, 0, 0.0),
        rows[2],
        (None, None, None, None, None, 0, 0, 0.0),
    ]
    assert_same_rows(zero_fill(filled_df), filled_df)


def test_excluded_column_names_are_case_sensitive(spark):
    assert collect_sorted_tuples(
        zero_fill(make_df(spark, [{}], "Week int, games int"))
    ) == [(0, None)]


def test_dataframe_without_stat_columns_is_unchanged(spark):
    df = make_df(spark, [{}], "season int, name string")
    assert collect_sorted_tuples(zero_fill(df)) == [(None, None)]
    assert profile_stat_columns(df).isEmpty()


def test_zero_fill_runs_after_aggregation(spark):
    kicks = [
        make_play(1, play_type="kick", kick_distance=-5),
        make_play(2, play_type="kick"),
    ]
    (row,) = collect_dicts(season_stats(make_df(spark, kicks, PLAYS)))
    assert (row["longest_kick"], row["rush_yards"], row["yards_per_rush"]) == (
        -5,
        0,
        0.0,
    )


def test_project_roster_requires_exact_export_column_names(spark):
    roster_df = make_df(spark, [], ROSTER_EXPORT).withColumnRenamed(
        "college", "College"
    )
    with pytest.raises(MissingColumns, match="college"):
        project_roster(roster_df)
