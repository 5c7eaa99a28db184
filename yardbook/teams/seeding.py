"""Playoff seeding with sequential tiebreakers.

Teams are seeded by win percentage. Within a group of tied teams, the first tiebreaker that
separates them eliminates all but the best-scoring teams:

1. ``head_to_head``: win percentage in games among the tied teams, if each has played one.
2. ``common_opponents``: win percentage against opponents that all tied teams have played.
3. ``strength_of_victory``: combined win percentage of the opponents a team has beaten.
4. ``strength_of_schedule``: combined win percentage of all its opponents.
5. ``point_difference``.
6. ``team_code``: the lowest code, a deterministic substitute for a coin toss.

If multiple teams remain, they restart at step 1. Once the seed is assigned, all other teams in the
group restart for the next seed. Tie groups across all leagues and seasons are processed together,
one elimination per iteration, so the number of iterations does not grow with data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.plays import rate
from yardbook.operators.joins import join_lookup
from yardbook.operators.ranking import with_rank
from yardbook.sources.frames import union_by_name
from yardbook.sources.scratch import materialize
from yardbook.sources.tables import read_tables
from yardbook.teams.results import matchups

TIEBREAKERS = (
    "head_to_head",
    "common_opponents",
    "strength_of_victory",
    "strength_of_schedule",
    "point_difference",
)

_TIE_GROUP_KEY = ["season", "league", "win_pct"]


def playoff_seeding(
    schedules: DataFrame, teams: DataFrame, berths: int = 4
) -> DataFrame:
    """Assign the top ``berths`` seeds per league and season, based on completed games.

    ``decided_by`` is ``record`` for a team that was not tied, and otherwise the last tiebreaker
    that separated it from another team. Teams missing from ``teams`` are not seeded.
    """
    played_matchups = materialize(matchups(schedules).filter(F.col("played") > 0))
    team_records = _compute_team_records(played_matchups).join(
        teams.select("team", "league"), "team"
    )
    ranked = materialize(
        with_rank(team_records, ["season", "league"], ["win_pct"], "seed")
        .filter(F.col("seed") <= berths)
        .withColumns({"contending": F.lit(True), "decided_by": F.lit("record")})
    )
    group_status = ranked.groupBy(*_TIE_GROUP_KEY).agg(
        (F.count("*") == 1).alias("settled")
    )
    tiebreak_state = materialize(join_lookup(ranked, group_status, _TIE_GROUP_KEY))
    is_resolved, seeded_dfs = F.col("settled"), []
    while True:
        seeded_dfs.append(tiebreak_state.filter(is_resolved & F.col("contending")))
        unseeded_teams = (
            tiebreak_state.filter(~(is_resolved & F.col("contending")))
            .withColumn("seed", F.col("seed") + is_resolved.cast("int"))
            .withColumn("contending", F.col("contending") | is_resolved)
            .filter(F.col("seed") <= berths)
            .drop("settled")
        )
        if unseeded_teams.isEmpty():
            break
        tiebreak_state = materialize(
            _apply_next_tiebreaker(unseeded_teams, played_matchups)
        )
    return union_by_name(seeded_dfs).select(
        "season", "league", F.col("seed").cast("int"), "team", "win_pct", "decided_by"
    )


def _compute_team_records(played_matchups: DataFrame) -> DataFrame:
    """Compute the per-team metrics that do not depend on the tie group."""
    opponent_totals = played_matchups.groupBy(
        "season", F.col("team").alias("opponent")
    ).agg(
        F.sum("played").alias("opponent_played"),
        F.sum("earned").alias("opponent_earned"),
    )

    def opponents_win_pct(weight: Column) -> Column:
        weighted_wins = weight * F.col("opponent_earned")
        weighted_games = weight * F.col("opponent_played")
        return rate(F.sum(weighted_wins), F.sum(weighted_games))

    return (
        join_lookup(played_matchups, opponent_totals, ["season", "opponent"])
        .groupBy("season", "team")
        .agg(
            (F.sum("earned") / F.sum("played")).alias("win_pct"),
            opponents_win_pct(F.col("wins")).alias("strength_of_victory"),
            opponents_win_pct(F.col("played")).alias("strength_of_schedule"),
            F.sum("margin").alias("point_difference"),
        )
    )


def _compute_tiebreak_scores(
    contenders: DataFrame, played_matchups: DataFrame
) -> DataFrame:
    """Compute ``head_to_head`` and ``common_opponents`` per contender; null if no games qualify."""
    group_sizes = contenders.groupBy(*_TIE_GROUP_KEY).agg(F.count("*").alias("tied"))
    games = contenders.join(played_matchups, ["season", "team"])
    opponents = (
        games.select(*_TIE_GROUP_KEY, "opponent", F.lit(False).alias("is_rival"))
        .union(contenders.select(*_TIE_GROUP_KEY, "team", F.lit(True)))
        .groupBy(*_TIE_GROUP_KEY, "opponent")
        .agg(
            F.bool_or("is_rival").alias("is_rival"),
            F.count_if(~F.col("is_rival")).alias("met"),
        )
    )

    def win_pct(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("earned"))) / F.sum(
            F.when(condition, F.col("played"))
        )

    return (
        join_lookup(
            games,
            join_lookup(opponents, group_sizes, _TIE_GROUP_KEY),
            [*_TIE_GROUP_KEY, "opponent"],
        )
        .groupBy("season", "team")
        .agg(
            win_pct(F.col("is_rival")).alias("head_to_head"),
            win_pct(F.col("met") == F.col("tied")).alias("common_opponents"),
        )
    )


def _apply_next_tiebreaker(
    unseeded_teams: DataFrame, played_matchups: DataFrame
) -> DataFrame:
    """Apply the first tiebreaker that separates the contenders in each tie group.

    A group is marked ``settled`` when only one contender remains.
    """
    is_contending = F.col("contending")
    scores = _compute_tiebreak_scores(
        unseeded_teams.filter(is_contending).select(*_TIE_GROUP_KEY, "team"),
        played_matchups,
    )
    scored_teams = unseeded_teams.join(scores, ["season", "team"], "left")

    def name_if_applicable(tiebreaker: str) -> Column:
        return F.when(
            (F.count(tiebreaker) == F.count("*"))
            & (F.min(tiebreaker) < F.max(tiebreaker)),
            tiebreaker,
        )

    def is_best_if_selected(tiebreaker: str) -> Column:
        return F.when(
            F.col("step") == tiebreaker, F.col(tiebreaker) == F.col("best")[tiebreaker]
        )

    def resolves_tie_if_applicable(tiebreaker: str) -> Column:
        first_best_team = F.min(F.struct(-F.col(tiebreaker), "team"))["team"]
        last_best_team = F.max(F.struct(tiebreaker, "team"))["team"]
        return F.when(
            name_if_applicable(tiebreaker).isNotNull(),
            first_best_team == last_best_team,
        )

    fallback_tiebreaker = F.when(F.count("*") > 1, "team_code")
    selected_tiebreakers = (
        scored_teams.filter(is_contending)
        .groupBy(*_TIE_GROUP_KEY)
        .agg(
            F.coalesce(
                *map(name_if_applicable, TIEBREAKERS), fallback_tiebreaker
            ).alias("step"),
            F.struct(
                *(F.max(tiebreaker).alias(tiebreaker) for tiebreaker in TIEBREAKERS)
            ).alias("best"),
            F.min("team").alias("first_code"),
            F.coalesce(
                *map(resolves_tie_if_applicable, TIEBREAKERS), F.lit(True)
            ).alias("settled"),
        )
    )
    is_best = F.coalesce(
        *map(is_best_if_selected, TIEBREAKERS), F.col("team") == F.col("first_code")
    )
    return (
        join_lookup(scored_teams, selected_tiebreakers, _TIE_GROUP_KEY)
        .withColumn(
            "decided_by", F.coalesce(F.when(is_contending, F.col("step")), "decided_by")
        )
        .withColumn("contending", is_contending & is_best)
        .select(*unseeded_teams.columns, "settled")
    )


def query_playoff_seeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's playoff seeds and the criterion that decided each one."""
    return playoff_seeding(*read_tables(spark, data_dir, "schedules", "teams"))
