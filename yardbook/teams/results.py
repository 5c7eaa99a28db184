"""Team-level views of the schedule: game context, standings and strength of schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.games import win_share
from yardbook.operators.joins import join_lookup
from yardbook.operators.ranking import with_rank
from yardbook.sources.tables import read_table, read_tables


def team_games(schedules: DataFrame) -> DataFrame:
    """Unpivot each game into one row per ``side``, with that team's points and ``margin``."""

    def build_side_struct(side: str, opponent_side: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_team").alias("team"),
            F.col(f"{opponent_side}_team").alias("opponent"),
            F.col(f"{side}_score").alias("points_for"),
            F.col(f"{opponent_side}_score").alias("points_against"),
        )

    sides = F.inline(
        F.array(build_side_struct("home", "away"), build_side_struct("away", "home"))
    )
    margin = F.col("points_for") - F.col("points_against")
    return schedules.select("*", sides).withColumn("margin", margin)


def matchups(schedules: DataFrame) -> DataFrame:
    """Aggregate regular-season games by season, team and opponent.

    ``earned`` (wins plus half the ties) and ``margin`` (total margin) cover only ``played`` games.
    """
    margin = F.col("margin")
    return (
        team_games(schedules.filter(F.col("game_type") == "REG"))
        .filter(F.col("team") != F.col("opponent"))
        .groupBy("season", "team", "opponent")
        .agg(
            F.count(margin).alias("played"),
            F.count_if(margin.isNull()).alias("remaining"),
            F.count_if(margin > 0).alias("wins"),
            F.coalesce(F.sum(win_share(margin)), F.lit(0.0)).alias("earned"),
            F.sum(margin).alias("margin"),
        )
    )


def team_game_context(schedules: DataFrame) -> DataFrame:
    """Return rest days, prior wins and the margin against the spread for each team and game.

    Prior games are those on an earlier date in the same season, so running values are computed
    once per team and date. Games without a date have null ``rest_days`` and ``wins_before``.
    """
    games = team_games(schedules)
    season_window = Window.partitionBy("season", "team").orderBy("game_date")
    daily_stats = (
        games.filter(F.col("game_date").isNotNull())
        .groupBy("season", "team", "game_date")
        .agg(F.count_if(F.col("margin") > 0).alias("wins"))
        .withColumn(
            "rest_days", F.datediff("game_date", F.lag("game_date").over(season_window))
        )
        .withColumn("wins_before", F.sum("wins").over(season_window) - F.col("wins"))
    )
    spread = F.col("spread_line")
    expected_margin = F.when(F.col("side") == "home", spread).otherwise(-spread)
    # Force a sort-merge join: daily_stats has about as many rows as games, but Spark
    # underestimates its size and would broadcast it.
    return join_lookup(
        games, daily_stats.hint("merge"), ["season", "team", "game_date"]
    ).select(
        *(
            "game_id",
            "side",
            "season",
            "team",
            "opponent",
            "rest_days",
            "wins_before",
            "margin",
        ),
        (F.col("margin") - expected_margin).alias("spread_margin"),
    )


def standings(schedules: DataFrame, teams: DataFrame) -> DataFrame:
    """Rank each league's teams by regular-season win percentage, then point differential.

    Teams missing from ``teams`` have a null league and are ranked as a separate group.
    """
    margin = F.col("margin")
    team_records = (
        team_games(schedules.filter(F.col("game_type") == "REG"))
        .filter(margin.isNotNull())
        .groupBy("season", "team")
        .agg(
            F.count_if(margin > 0).alias("wins"),
            F.count_if(margin < 0).alias("losses"),
            F.count_if(margin == 0).alias("ties"),
            F.sum("points_for").alias("points_for"),
            F.sum("points_against").alias("points_against"),
        )
    )
    wins = F.col("wins")
    losses = F.col("losses")
    ties = F.col("ties")
    team_stats = team_records.join(
        teams.select("team", "league"), "team", "left"
    ).select(
        *(
            "season",
            "team",
            "league",
            "wins",
            "losses",
            "ties",
            "points_for",
            "points_against",
        ),
        ((wins + ties / 2) / (wins + losses + ties)).alias("win_pct"),
        (F.col("points_for") - F.col("points_against")).alias("difference"),
    )
    ranked = with_rank(
        team_stats, ["season", "league"], ["win_pct", "difference"], "league_rank"
    )
    return ranked.drop("difference").withColumn(
        "league_rank", F.col("league_rank").cast("int")
    )


def strength_of_schedule(schedules: DataFrame) -> DataFrame:
    """Compute each team's mean opponent strength, separately for played and remaining games.

    An opponent's strength is its win percentage excluding games against this team, so a team's
    own wins do not lower its strength of schedule.
    """
    team_matchups = matchups(schedules)
    opponent_totals = team_matchups.groupBy(
        "season", F.col("team").alias("opponent")
    ).agg(
        F.sum("played").alias("opponent_played"),
        F.sum("earned").alias("opponent_earned"),
    )
    head_to_head_losses = F.col("played") - F.col("earned")
    strength = F.try_divide(
        F.col("opponent_earned") - head_to_head_losses,
        F.col("opponent_played") - F.col("played"),
    )

    def weighted_mean_strength(count_column: str) -> Column:
        rated_games = F.sum(F.when(strength.isNotNull(), F.col(count_column)))
        return F.try_divide(F.sum(strength * F.col(count_column)), rated_games).alias(
            f"{count_column}_strength"
        )

    return (
        join_lookup(team_matchups, opponent_totals, ["season", "opponent"])
        .groupBy("season", "team")
        .agg(
            F.sum("played").alias("played"),
            F.sum("remaining").alias("remaining"),
            weighted_mean_strength("played"),
            weighted_mean_strength("remaining"),
        )
    )


def query_team_game_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game context for both teams in every game."""
    return team_game_context(read_table(spark, data_dir, "schedules"))


def query_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's regular-season standings."""
    return standings(*read_tables(spark, data_dir, "schedules", "teams"))


def query_strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's strength of schedule for played and remaining games."""
    return strength_of_schedule(read_table(spark, data_dir, "schedules"))
