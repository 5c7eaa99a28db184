"""Tests that models beat simple baselines on a holdout season without data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    make_game,
    make_play,
    run_sql,
    collect_sorted_tuples,
)
from yardbook.functions.plays import PLAY_TYPES
from yardbook.models import (
    archetypes,
    expected_points,
    field_goals,
    fourth_downs,
    margin_forecast,
    pass_calls,
    win_probability,
    yards_projection,
)
from yardbook.models.linear import Classification, Regression
from yardbook.sources.frames import create_local_dataframe
from yardbook.sources.journal import Journal
from yardbook.sources.schemas import PLAYS, SCHEDULES
from yardbook.sources.tables import read_table

EXAMPLES_SCHEMA = "season int, x double, y int"
CLASSIFIER = Classification(lambda: {"x": F.col("x")}, label="y", output="estimate")
REGRESSOR = Regression(lambda: {"x": F.col("x")}, label="y", output="estimate")


@pytest.fixture(scope="module")
def sample():
    return data_dir("sf0.01")


@pytest.fixture
def plays(spark, sample):
    return read_table(spark, sample, "plays")


@pytest.fixture
def schedules(spark, sample):
    return read_table(spark, sample, "schedules")


KICKS_SQL = """
    SELECT DISTINCT record_id, season, (outcome = 'good')::INT AS label,
           kick_distance // 10 AS band, nullif(player_id, 'P00-000000') AS owner
    FROM plays
    WHERE play_type = 'kick' AND outcome IN ('good', 'missed') AND kick_distance IS NOT NULL
"""
CALLS_SQL = """
    SELECT DISTINCT record_id, season, (play_type = 'pass')::INT AS label,
           down AS band, team AS owner
    FROM plays
    WHERE play_type IN ('pass', 'rush') AND down BETWEEN 1 AND 4 AND yards_to_go IS NOT NULL
"""
GAME_STATES_SQL = """
    SELECT DISTINCT record_id, p.season, sign(score_margin) AS band,
           ((team = home_team) = (home_score > away_score))::INT AS label
    FROM plays p JOIN schedules USING (game_id)
    WHERE play_type IN ('pass', 'rush', 'kick', 'punt') AND score_margin IS NOT NULL
      AND seconds_left IS NOT NULL AND (team = home_team) <> (team = away_team)
      AND home_score <> away_score
"""


def error_ratio(predictions, label_column, examples):
    """Return the ratio of the model's holdout MSE to that of the training mean per ``band``."""
    examples_pdf = examples.to_pandas()
    train_pdf = examples_pdf[examples_pdf.season < 2025]
    holdout_pdf = examples_pdf[examples_pdf.season >= 2025]
    baseline = holdout_pdf.band.map(train_pdf.groupby("band").label.mean()).fillna(
        train_pdf.label.mean()
    )
    predictions = predictions.toPandas()
    expected_labels = sorted(zip(holdout_pdf.record_id, holdout_pdf.label))
    assert (
        sorted(zip(predictions.record_id, predictions[label_column])) == expected_labels
    )
    assert predictions.probability.between(0, 1).all()
    mse = ((predictions.probability - predictions[label_column]) ** 2).mean()
    return mse / ((baseline - holdout_pdf.label) ** 2).mean()


def residuals_by_owner(scored_df, examples):
    joined_pdf = examples.to_pandas().merge(
        scored_df.select("record_id", "probability").toPandas()
    )
    return (
        joined_pdf.assign(surplus=joined_pdf.label - joined_pdf.probability)
        .groupby("owner")
        .surplus
    )


def test_field_goal_model_matches_distance_baseline_and_rates_kickers(spark, sample):
    scored_df = field_goals.query_field_goal_model(spark, sample)
    kicks = run_sql(KICKS_SQL, sample)
    assert error_ratio(scored_df, "made", kicks) < 1.02
    kickers_df = field_goals.query_kickers_over_expected(spark, sample)
    expected = pytest.approx(residuals_by_owner(scored_df, kicks).sum().to_dict())
    assert (
        dict(collect_sorted_tuples(kickers_df, "player_id", "over_expected"))
        == expected
    )


def test_pass_model_beats_per_down_baseline_and_rates_teams(spark, sample):
    scored_df = pass_calls.query_pass_call_model(spark, sample)
    calls = run_sql(CALLS_SQL, sample)
    assert error_ratio(scored_df, "is_pass", calls) < 0.98
    teams_df = pass_calls.query_pass_rate_over_expected(spark, sample)
    expected = pytest.approx(residuals_by_owner(scored_df, calls).mean().to_dict())
    assert dict(collect_sorted_tuples(teams_df, "team", "over_expected")) == expected


def test_win_model_beats_score_margin_sign_baseline(spark, sample):
    scored_df = win_probability.query_win_probability_model(spark, sample)
    assert error_ratio(scored_df, "won", run_sql(GAME_STATES_SQL, sample)) < 0.98


def test_yards_projection_beats_previous_week_baseline(spark, sample):
    appearances_sql = """
        SELECT season, week, player_id, coalesce(sum(yards), 0)::BIGINT AS yards FROM plays
        WHERE season_type = 'REG' AND player_id <> 'P00-000000' GROUP BY ALL ORDER BY ALL
    """
    weekly_pdf = run_sql(appearances_sql, sample).to_pandas()
    baseline_errors = (
        weekly_pdf.yards - weekly_pdf.groupby("player_id").yards.shift().fillna(0)
    ).abs()
    projections_pdf = yards_projection.query_player_yards_projection(
        spark, sample
    ).toPandas()

    assert len(projections_pdf) == (weekly_pdf.season >= 2025).sum()
    assert np.isfinite(projections_pdf.projected_yards).all()
    mae = (projections_pdf.projected_yards - projections_pdf.yards).abs().mean()
    assert mae < 0.9 * baseline_errors[weekly_pdf.season >= 2025].mean()


def test_margin_forecast_beats_mean_margin_baseline(spark):
    games_df = read_table(spark, data_dir("sf0.1"), "schedules").where(
        "game_type <> 'PRE'"
    )
    (mean_margin,) = (
        games_df.where("season < 2025")
        .selectExpr("avg(home_score - away_score)")
        .first()
    )
    forecasts_pdf = margin_forecast.query_game_margin_forecast(
        spark, data_dir("sf0.1")
    ).toPandas()

    assert len(forecasts_pdf) == games_df.where("season >= 2025").count()
    assert np.isfinite(forecasts_pdf.forecast).all()
    mse = ((forecasts_pdf.forecast - forecasts_pdf.margin) ** 2).mean()
    assert mse < 0.98 * ((mean_margin - forecasts_pdf.margin) ** 2).mean()


def test_features_do_not_leak_current_or_future_weeks(plays, schedules):
    def assert_no_leakage(build_examples, source_df, column, label_column):
        perturbed_column = F.expr(f"if(season = 2025 AND week >= 3, 99, {column})")
        perturbed_df = source_df.withColumn(column, perturbed_column)
        example_dfs = (
            build_examples(df).where("season = 2025 AND week <= 3")
            for df in (source_df, perturbed_df)
        )
        assert_same_rows(
            *(examples_df.drop(label_column) for examples_df in example_dfs)
        )

    assert_no_leakage(yards_projection.appearance_examples, plays, "yards", "yards")
    assert_no_leakage(margin_forecast.game_examples, schedules, "home_score", "margin")


@pytest.mark.parametrize("model", [CLASSIFIER, REGRESSOR], ids=["chance", "quantity"])
class TestLinearModels:
    def test_saved_model_ignores_holdout_and_scores_unlabeled_rows(
        self, spark, tmp_path, model
    ):
        train_rows = [(2024, float(x), int(x > 0)) for x in range(-10, 10)]
        inverted_holdout_rows = [(2025, float(x), int(x < 0)) for x in range(-100, 100)]
        model.train(
            create_local_dataframe(
                spark, train_rows + inverted_holdout_rows, EXAMPLES_SCHEMA
            ),
            tmp_path,
        )
        model.train(
            create_local_dataframe(
                spark, train_rows[::-1], EXAMPLES_SCHEMA
            ).repartition(3),
            tmp_path,
        )
        with_holdout, without_holdout = Journal(spark, tmp_path).entries()
        assert with_holdout == without_holdout

        unlabeled_df = create_local_dataframe(
            spark, [(1, -8.0), (2, None), (3, 8.0)], "id int, x double"
        )
        low, missing, high = (
            row[-1]
            for row in collect_sorted_tuples(model.score(unlabeled_df, tmp_path))
        )
        assert low < 0.2 < missing < 0.8 < high

    @pytest.mark.parametrize(
        "past", [[], [(2024, 1.0, 1)] * 3], ids=["none", "one_sided"]
    )
    def test_predicts_with_empty_or_constant_training_data(
        self, spark, tmp_path, model, past
    ):
        examples_df = create_local_dataframe(
            spark, [*past, (2025, 1.0, 0)], EXAMPLES_SCHEMA
        )
        assert 0 <= model.train_and_score(examples_df, tmp_path).first().estimate <= 1


def test_rejects_saved_model_with_mismatched_features(spark, tmp_path):
    Journal(spark, tmp_path).add(
        {"equations": [{"intercept": 0.0, "weights": {"z": 1.0}}]}
    )
    with pytest.raises(ValueError, match="other features"):
        REGRESSOR.score(create_local_dataframe(spark, [], EXAMPLES_SCHEMA), tmp_path)


def test_computes_over_expected_metrics_for_kickers_and_teams(spark):
    rows = [(2025, "a", 1, 0.25), (2025, "a", 0, 0.25), (2025, None, 1, 0.5)]
    kicks_df = create_local_dataframe(
        spark, rows, "season int, player_id string, made int, probability double"
    )
    calls_df = kicks_df.toDF("season", "team", "is_pass", "probability")
    assert collect_sorted_tuples(field_goals.kickers_over_expected(kicks_df)) == [
        (2025, "a", 2, 1, 0.5, 0.5)
    ]
    assert collect_sorted_tuples(pass_calls.pass_rate_over_expected(calls_df)) == [
        (2025, "a", 2, 0.5, 0.25, 0.25)
    ]


def test_epa_handles_possession_changes_scores_and_half_boundaries(spark):
    records = [
        make_play(1, play_type="pass", outcome="interception", team=None),
        make_play(11, play_no=1, play_type="target", outcome="interception"),
        make_play(2, team="B"),
        make_play(3, team="B", touchdown=1),
        make_play(4, seconds_left=1210),
        make_play(5, seconds_left=1200),
        make_play(7, seconds_left=1000, play_type="kick", outcome="good"),
        make_play(8, seconds_left=900),
    ]
    plays_df = make_df(spark, records + records[:1], PLAYS)
    games_df = make_df(spark, [make_game("A", "B", game_id="g1")], SCHEDULES)
    situations_df = expected_points.next_score_examples(plays_df, games_df)
    labels = dict(collect_sorted_tuples(situations_df, "play_no", "next_score"))
    assert labels == {1: -7, 2: 7, 3: 7, 4: 0, 5: 3, 7: 3, 8: None}

    scored_df = situations_df.withColumn("expected_points", F.col("play_no") * 1.0)
    epa_df = expected_points.expected_points_added(plays_df, scored_df)
    actual = collect_sorted_tuples(epa_df, "record_id", "epa")
    assert actual == [
        (1, -3),
        (2, 1),
        (3, 4),
        (4, -4),
        (5, None),
        (7, -4),
        (8, None),
        (11, -3),
    ]
    rushing_df = expected_points.player_points_added(epa_df).where("play_type = 'rush'")
    assert collect_sorted_tuples(rushing_df) == [
        (2024, "p1", "rush", 3, 1.0, 1 / 3, 2 / 3)
    ]


def test_expected_points_predict_next_score_on_holdout_season(
    plays, schedules, tmp_path
):
    situations_df = expected_points.next_score_examples(plays, schedules)
    scored_pdf = expected_points.EXPECTED_POINTS_MODEL.train_and_score(
        situations_df, tmp_path
    ).toPandas()
    residuals = scored_pdf.next_score - scored_pdf.expected_points

    assert (residuals**2).mean() < 0.87 * scored_pdf.next_score.var()
    assert abs(residuals.mean()) < 0.3
    mean_by_zone = (
        scored_pdf[scored_pdf.down == 1]
        .groupby(scored_pdf.yards_to_goal // 20)
        .expected_points.mean()
    )
    assert mean_by_zone.is_monotonic_decreasing


def test_epa_covers_all_records_and_aggregates_per_player(spark):
    input_dir = data_dir("sf0.001")
    epa_pdf = expected_points.query_expected_points_added(spark, input_dir).toPandas()
    sql = "SELECT DISTINCT record_id, touchdown, outcome FROM plays"
    records_pdf = run_sql(sql, input_dir).to_pandas()
    assert sorted(epa_pdf.record_id) == sorted(records_pdf.record_id)
    pdf = epa_pdf.merge(records_pdf).dropna(subset="epa")
    assert len(pdf) > 0.95 * len(records_pdf)
    assert (
        pdf[pdf.touchdown == 1].epa.mean()
        > 1
        > -1
        > pdf[pdf.outcome == "fumble"].epa.mean()
    )

    attributed_pdf = pdf[
        pdf.play_type.isin(PLAY_TYPES) & (pdf.player_id != "P00-000000")
    ]
    expected = (
        attributed_pdf.groupby(["season", "player_id", "play_type"]).epa.sum().to_dict()
    )
    player_rows = collect_sorted_tuples(
        expected_points.query_player_points_added(spark, input_dir)
    )
    assert {row[:3]: row[4] for row in player_rows} == pytest.approx(expected, abs=1e-6)


def test_fourth_down_values_reflect_field_position_and_match_outcomes(
    plays, schedules, tmp_path
):
    situations_df = expected_points.play_situations(plays, schedules)
    late_downs_df = fourth_downs.late_downs(plays, situations_df)
    fourth_downs.train_decision_models(situations_df, late_downs_df, tmp_path)
    scored_df = fourth_downs.evaluate_options(late_downs_df, tmp_path)
    join_keys = ["game_id", "play_no"]
    outcomes_df = expected_points.with_next_score(situations_df).select(
        *join_keys, "next_score"
    )
    pdf = scored_df.join(outcomes_df, join_keys).toPandas()

    assert not pdf.duplicated(join_keys).any() and pdf.points_lost.min() == 0
    assert (
        pdf[(pdf.yards_to_go >= 10) & (pdf.yards_to_goal > 70)].best == "punt"
    ).mean() > 0.9
    assert (
        pdf[(pdf.yards_to_go == 1) & (pdf.yards_to_goal < 50)].best == "go"
    ).mean() > 0.8
    for option, option_pdf in pdf[pdf.season == 2025].groupby("choice"):
        assert abs((option_pdf[option] - option_pdf.next_score).mean()) < 0.7
    teams_pdf = fourth_downs.summarize_team_decisions(scored_df).toPandas()
    assert teams_pdf.points_lost.sum() == pytest.approx(pdf.points_lost.sum())


def test_counts_all_fourth_downs_per_team(spark):
    sql = """
        SELECT season, team, count(*) AS fourth_downs FROM (
            SELECT max(season) AS season, max(team) AS team FROM plays GROUP BY game_id, play_no
            HAVING max(down) = 4 AND max(yards_to_go) > 0 AND max(yards_to_goal) BETWEEN 1 AND 99
               AND bool_or(play_type IN ('pass', 'rush', 'kick', 'punt'))
        ) WHERE team IS NOT NULL GROUP BY ALL
    """
    teams_df = fourth_downs.query_fourth_down_decisions(spark, data_dir("sf0.001"))
    expected = run_sql(sql, data_dir("sf0.001"))
    assert_same_rows(teams_df.select(expected.column_names), expected)


def test_archetypes_have_lower_inertia_than_primary_role_baseline(spark, rough_dir):
    profiles_df = archetypes.usage_profiles(read_table(spark, rough_dir, "plays"))
    clustered_df = archetypes.query_player_archetypes(spark, rough_dir)
    joined_pdf = clustered_df.join(
        profiles_df, ["season", "player_id", "plays"], "full"
    ).toPandas()
    usage_shares = np.stack(joined_pdf.profile)

    def compute_inertia(labels):
        clusters = (usage_shares[labels == label] for label in set(labels))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    assert set(joined_pdf.archetype) == set(range(6))
    assert (
        joined_pdf.groupby(joined_pdf.profile.map(tuple)).archetype.nunique().max() == 1
    )
    assert compute_inertia(joined_pdf.archetype.to_numpy()) < compute_inertia(
        usage_shares.argmax(axis=1)
    )


@pytest.mark.parametrize("distinct", [0, 2, 6])
def test_all_archetypes_are_used_even_if_one_role_dominates(spark, tmp_path, distinct):
    rows = [([1 - n / 30, n / 30, 0.0, 0.0, 0.0],) for n in range(distinct)] * 3
    profiles_df = create_local_dataframe(spark, rows, "profile array<double>")
    archetypes.train_archetypes(profiles_df, tmp_path)

    assignments = collect_sorted_tuples(
        archetypes.assign_archetypes(profiles_df, tmp_path).distinct(), "archetype"
    )
    assert assignments == [(n,) for n in range(distinct)]
    rush_means = sorted(
        cluster["mean_profile"]["rush"] for cluster in Journal(spark, tmp_path).latest()
    )
    assert rush_means == pytest.approx([n / 30 for n in range(distinct)])
