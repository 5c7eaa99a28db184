"""The full catalogue of player statistics derived from plays, and the extended stats subset.

Both are sets of measures for :mod:`yardbook.operators.player_stats`, so they are computed in one
aggregation at season or week level and can be exported like the default statistics. The catalogue
also includes each player's team, target share and expected points added (EPA) in each role.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.fantasy import fantasy_hundredths, is_reception
from yardbook.functions.plays import has_outcome, is_type, rate, total
from yardbook.models.valued_plays import ValuedPlays
from yardbook.operators.player_stats import (
    SEASON_KEY,
    WEEK_KEY,
    season_stats,
    weekly_stats,
)
from yardbook.operators.ranking import keep_min_by
from yardbook.operators.scope import (
    DEFAULT_SEASON_TYPE,
    DEFAULT_SEASONS,
    FULL_HISTORY,
    Seasons,
    of_season_type,
)
from yardbook.plans.datasets import Dataset
from yardbook.plans.requests import ExportRequest
from yardbook.plans.runs import ExportRun, run_export
from yardbook.session import map_concurrently
from yardbook.sources.frames import union_by_name
from yardbook.sources.schemas import PLAYS, cast_to_declared_types
from yardbook.sources.scratch import create_scratch_folder
from yardbook.sources.seasons import SeasonSource, Source, open_source
from yardbook.sources.tables import read_table, table_path

# Maps each stat category to its play type.
ROLES = {"passing": "pass", "rushing": "rush", "receiving": "target"}

# Columns of the plays table required to compute the catalogue.
_INPUT_COLUMNS = (
    *(
        "game_id",
        "play_no",
        "season",
        "week",
        "season_type",
        "team",
        "player_id",
        "play_type",
    ),
    *("outcome", "yards", "yards_to_go", "touchdown", "kick_distance"),
)

# Field goal distance buckets: (column suffix, min distance, max distance), bounds inclusive.
KICK_DISTANCE_BUCKETS = (
    ("0_19", 0, 19),
    ("20_29", 20, 29),
    ("30_39", 30, 39),
    ("40_49", 40, 49),
    ("50_59", 50, 59),
    ("60_plus", 60, 2**31 - 1),
)

# Maps each extended stats column to its catalogue measure.
EXTENDED_STAT_COLUMNS = {
    "attempts": "attempts",
    "completions": "completions",
    "interceptions": "interceptions",
    "sacks": "sacks",
    "completion_rate": "completion_rate",
    "targets": "targets",
    "receptions": "receptions",
    "receiving_yards": "receiving_yards",
    "fumbles": "fumbles",
    "kicks_tried": "fg_att",
    "kicks_made": "kicks_made",
    "longest_made": "fg_long",
}


def _yardage_measures(category: str, condition: Column) -> dict[str, Column]:
    is_touchdown = F.col("touchdown") == 1
    is_first_down = is_touchdown | (F.col("yards") >= F.col("yards_to_go"))
    return {
        f"{category}_yards": total("yards", condition),
        f"{category}_tds": total("touchdown", is_type(ROLES[category])),
        f"{category}_first_downs": F.count_if(condition & is_first_down),
        f"{category}_long": F.max(F.when(condition, F.col("yards"))),
    }


def _passer_rating(measures: dict[str, Column]) -> Column:
    """Compute passer rating (0 to 158.3) from four per-attempt components clamped to [0, 2.375]."""

    def per_attempt(name: str) -> Column:
        return F.try_divide(measures[name], measures["attempts"])

    components = (
        (per_attempt("completions") - 0.3) * 5,
        (per_attempt("passing_yards") - 3) * 0.25,
        per_attempt("passing_tds") * 20,
        2.375 - per_attempt("interceptions") * 25,
    )
    clamped_sum = sum(
        F.least(F.greatest(c, F.lit(0.0)), F.lit(2.375)) for c in components
    )
    return F.when(measures["attempts"] > 0, clamped_sum / 6 * 100)


def _passing_measures() -> dict[str, Column]:
    is_pass = is_type("pass")
    is_completion = is_pass & has_outcome("complete")
    is_sack = is_pass & has_outcome("sack")
    measures = {
        "completions": F.count_if(is_completion),
        "attempts": F.count_if(
            is_pass & has_outcome("complete", "incomplete", "interception")
        ),
        **_yardage_measures("passing", is_completion),
        "interceptions": F.count_if(is_pass & has_outcome("interception")),
        "sacks": F.count_if(is_sack),
        "sack_yards_lost": -total("yards", is_sack),
    }
    return {
        **measures,
        "completion_rate": F.try_divide(measures["completions"], measures["attempts"]),
        "yards_per_attempt": F.try_divide(
            measures["passing_yards"], measures["attempts"]
        ),
        "passer_rating": _passer_rating(measures),
    }


def _rushing_measures() -> dict[str, Column]:
    is_rush = is_type("rush")
    return {
        "carries": F.count_if(is_rush),
        **_yardage_measures("rushing", is_rush),
        "rushing_fumbles": F.count_if(is_rush & has_outcome("fumble")),
        "yards_per_carry": F.try_divide(total("yards", is_rush), F.count_if(is_rush)),
    }


def _receiving_measures() -> dict[str, Column]:
    targets = F.count_if(is_type("target"))
    receptions = F.count_if(is_reception())
    return {
        "receptions": receptions,
        "targets": targets,
        **_yardage_measures("receiving", is_reception()),
        "catch_rate": F.try_divide(receptions, targets),
        "yards_per_reception": F.try_divide(total("yards", is_reception()), receptions),
    }


def _kicking_measures() -> dict[str, Column]:
    is_made, is_missed = (
        is_type("kick") & has_outcome(outcome) for outcome in ("good", "missed")
    )
    distance = F.col("kick_distance")
    return {
        "kicks_made": F.count_if(is_made),
        "fg_att": F.count_if(is_made | is_missed),
        "fg_missed": F.count_if(is_missed),
        "fg_long": F.max(F.when(is_made, distance)),
        "fg_made_distance": total("kick_distance", is_made),
        "fg_missed_distance": total("kick_distance", is_missed),
        "fg_pct": F.try_divide(F.count_if(is_made), F.count_if(is_made | is_missed)),
        **{
            f"fg_{result}_{bucket}": F.count_if(
                condition & distance.between(min_yards, max_yards)
            )
            for result, condition in (("made", is_made), ("missed", is_missed))
            for bucket, min_yards, max_yards in KICK_DISTANCE_BUCKETS
        },
        "punts": F.count_if(is_type("punt")),
    }


def catalogue_measures() -> dict[str, Column]:
    """Return all passing, rushing, receiving, kicking and fantasy measures, in export order."""
    points_hundredths = F.sum(fantasy_hundredths())
    return {
        **_passing_measures(),
        **_rushing_measures(),
        **_receiving_measures(),
        **_kicking_measures(),
        "fumbles": F.count_if(has_outcome("fumble")),
        "fantasy_points": points_hundredths / 100,
        "fantasy_points_ppr": (points_hundredths + 100 * F.count_if(is_reception()))
        / 100,
    }


def _with_team_and_target_share(
    stats: DataFrame, plays: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each player's primary ``team`` (by play count) and their share of that team's targets."""
    period_columns = [name for name in keys if name != "player_id"]
    player_teams = (
        plays.filter(F.col("team").isNotNull())
        .groupBy(*keys, "team")
        .agg(
            F.count("*").alias("plays"), F.count_if(is_type("target")).alias("targets")
        )
    )
    team_targets = F.sum("targets").over(Window.partitionBy(*period_columns, "team"))
    primary_teams = keep_min_by(
        player_teams.withColumn("of_team", team_targets),
        keys,
        [-F.col("plays"), "team"],
    )
    shares = primary_teams.select(
        *keys, "team", rate("targets", "of_team").alias("target_share")
    )
    measure_columns = stats.drop(*keys).columns
    joined = stats.join(shares.hint("merge"), list(keys), "left").fillna(
        0.0, ["target_share"]
    )
    return joined.select(*keys, "team", *measure_columns, "target_share")


def _exported_measures() -> dict[str, Column]:
    epa_measures = {
        f"{category}_epa": total("epa", is_type(role))
        for category, role in ROLES.items()
    }
    return catalogue_measures() | epa_measures


def season_catalogue(
    plays: DataFrame, season_type: str = DEFAULT_SEASON_TYPE
) -> DataFrame:
    """Compute the full catalogue per season and player. ``plays`` must have an ``epa`` column."""
    plays = of_season_type(cast_to_declared_types(plays, PLAYS), season_type)
    return _with_team_and_target_share(
        season_stats(plays, season_type, _exported_measures()), plays, SEASON_KEY
    )


def weekly_catalogue(
    plays: DataFrame, season_type: str = DEFAULT_SEASON_TYPE
) -> DataFrame:
    """Compute the full catalogue per week and player. ``plays`` must have an ``epa`` column."""
    plays = of_season_type(cast_to_declared_types(plays, PLAYS), season_type)
    # Count distinct games separately to avoid a second shuffle of all the other measures.
    game_counts = weekly_stats(
        plays, season_type, {"games": F.count_distinct("game_id")}
    )
    stats = weekly_stats(plays, season_type, _exported_measures())
    return _with_team_and_target_share(
        game_counts.join(stats.hint("merge"), list(WEEK_KEY)), plays, WEEK_KEY
    )


def build_catalogue_source(
    plays: SeasonSource,
    schedules: DataFrame,
    request: ExportRequest,
    model_path: str | None = None,
) -> ValuedPlays:
    """Build the source for both catalogues: plays with EPA for the requested seasons and type."""

    def filter_and_project(df: DataFrame) -> DataFrame:
        unused_columns = (
            name for name in df.columns if name.lower() not in _INPUT_COLUMNS
        )
        return of_season_type(df, request.season_type).drop(*unused_columns)

    return ValuedPlays(
        plays, schedules, request.seasons, model_path, filter_and_project
    )


# Both datasets read from :func:`build_catalogue_source`. Their rows are wide, so the tasks that
# compute them also write them, avoiding another shuffle to repartition by season.
CATALOGUES = tuple(
    Dataset(name, prefix, "plays", build, by_season_type=True)
    for name, prefix, build in (
        ("season_catalogue", "season_data", season_catalogue),
        ("weekly_catalogue", "weekly_data", weekly_catalogue),
    )
)


def export_catalogue(
    spark: SparkSession,
    source: Source,
    schedules: DataFrame,
    output: str,
    seasons: Seasons = DEFAULT_SEASONS,
    season_type: str = DEFAULT_SEASON_TYPE,
    model_path: str | None = None,
) -> list[ExportRun]:
    """Export the season and weekly catalogues, and return their runs in that order.

    ``model_path`` is the folder of a saved expected points model. If omitted, one is trained first.
    """
    requests = [
        ExportRequest.of(dataset, seasons, season_type) for dataset in CATALOGUES
    ]
    plays = build_catalogue_source(
        open_source(spark, source), schedules, requests[0], model_path
    )
    return map_concurrently(
        spark, lambda request: run_export(spark, request, plays, output), requests
    )


def extended_season_stats(
    plays: DataFrame, season_type: str = DEFAULT_SEASON_TYPE
) -> DataFrame:
    """Compute passing, receiving and kicking stats per season and player."""
    catalogue = catalogue_measures()
    measures = {
        name: catalogue[measure] for name, measure in EXTENDED_STAT_COLUMNS.items()
    }
    return season_stats(plays, season_type, measures).drop("season_type", "games")


def query_extended_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season passing, receiving and kicking stats."""
    return extended_season_stats(read_table(spark, data_dir, "plays"))


def query_full_stat_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both catalogues for the regular season and read back their main columns.

    ``week`` is null on season-level rows.
    """
    plays_path = table_path(data_dir, "plays")
    schedules = read_table(spark, data_dir, "schedules")
    runs = export_catalogue(
        spark,
        plays_path,
        schedules,
        create_scratch_folder(spark, "exports"),
        FULL_HISTORY,
    )
    return union_by_name(run.read_back() for run in runs).select(
        *("season", "week", "player_id", "team", "games"),
        *("attempts", "completions", "interceptions", "sacks"),
        *("passing_yards", "passing_tds", "passing_epa"),
        *("carries", "rushing_yards", "rushing_tds", "rushing_epa"),
        *("targets", "receptions", "receiving_yards", "receiving_tds", "receiving_epa"),
        *("target_share", "kicks_made"),
    )
