"""Each team's probability of finishing first or making the playoffs, given the remaining games.

Probabilities are estimated by stratified Monte Carlo sampling, where a scenario assigns a winner
to every remaining game in a league. Each combination of outcomes of the first 14 remaining games
is a stratum, which is weighted by its exact probability and allocated that share of 16,384 seeded
samples of the other games. The standard error is at most 0.004, or 0 if there are no other games.

Each league is collected into one row holding its teams and remaining games. Its scenarios are split
into blocks that are generated and evaluated within tasks; only per-team sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.games import win_share
from yardbook.operators.joins import join_lookup
from yardbook.sources.scratch import materialize
from yardbook.sources.tables import read_tables
from yardbook.teams.results import team_games

# Points of spread per unit of log-odds of winning.
SPREAD_SCALE = 5
STRATIFIED_GAMES = 14
NUM_SIMULATIONS = 16_384

_LEAGUE_KEY = ["season", "league"]
_GAMES_PER_BLOCK, _MAX_BLOCKS = 64, 256
_MAX_RESULTS_PER_CHUNK = 1 << 20
_ODDS_COLUMNS = ["season", "team", "first_chance", "playoff_chance"]


def _home_win_probability() -> Column:
    """Convert the point spread to a home win probability; a null or non-finite spread gives 0.5."""
    spread = F.when(
        F.abs("spread_line") < float("inf"), F.col("spread_line")
    ).otherwise(0.0)
    log_odds = F.least(F.greatest(spread / SPREAD_SCALE, F.lit(-35.0)), F.lit(35.0))
    return 1 / (1 + F.exp(-log_odds))


def _build_stratified_scenarios(
    home_win_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each scenario's stratum (a bitmask of home wins in the first games) and weight."""
    weights = np.ones(1)
    for prob in home_win_probs[:STRATIFIED_GAMES]:
        weights = np.concatenate([weights * (1 - prob), weights * prob])
    # If every game is stratified, each stratum is deterministic and needs only one sample.
    sample_counts = (
        np.ceil(weights * NUM_SIMULATIONS * (len(home_win_probs) > STRATIFIED_GAMES))
        .astype(int)
        .clip(1)
    )
    return np.arange(len(weights)).repeat(sample_counts), (
        weights / sample_counts
    ).repeat(sample_counts)


def _top_n_probability(wins: np.ndarray, n: int) -> np.ndarray:
    """Return the probability of a top-``n`` finish per scenario and team, with random tiebreaks."""
    n = min(n, wins.shape[1])
    cutoff = np.partition(wins, -n, axis=1)[:, -n, None]
    above_cutoff = wins > cutoff
    at_cutoff = wins == cutoff
    return above_cutoff + at_cutoff * (
        n - above_cutoff.sum(axis=1, keepdims=True)
    ) / at_cutoff.sum(1, keepdims=True)


def _simulate_block(league: pa.StructScalar, berths: int) -> np.ndarray:
    """Return one scenario block's partial sums of first-place and playoff probability per team."""
    teams = league["teams"].values
    games = league["games"].values
    home_win_probs = games.field("home_chance").to_numpy()
    block_id = league["block"].as_py()
    # Wins by teams from other leagues go to an extra column, which is dropped below.
    home_idx, away_idx = (
        pc.index_in(games.field(side), teams.field("team"))
        .fill_null(len(teams))
        .to_numpy()
        for side in ("home", "away")
    )
    strata, weights = (
        values[block_id :: league["blocks"].as_py()]
        for values in _build_stratified_scenarios(home_win_probs)
    )
    bit_positions = np.arange(len(games))[:STRATIFIED_GAMES]
    rng = np.random.default_rng(block_id)
    chunk_size = max(1, _MAX_RESULTS_PER_CHUNK // (len(games) + len(teams)))
    partial_sums = np.zeros((2, len(teams)))
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(strata), chunk_size)
    ):
        home_wins = rng.random((len(strata[chunk]), len(games))) < home_win_probs
        home_wins[:, bit_positions] = strata[chunk, None] >> bit_positions & 1
        wins = np.zeros((len(home_wins), len(teams) + 1))
        np.add.at(
            wins,
            (np.arange(len(wins))[:, None], np.where(home_wins, home_idx, away_idx)),
            1.0,
        )
        wins = wins[:, :-1] + teams.field("wins").to_numpy()
        partial_sums += [
            weights[chunk] @ _top_n_probability(wins, n) for n in (1, berths)
        ]
    return partial_sums


def _simulate_batches(
    batches: Iterator[pa.RecordBatch], berths: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_sums = np.hstack(
            [_simulate_block(league, berths) for league in batch.to_struct_array()]
        )
        seasons = batch["season"].take(pc.list_parent_indices(batch["teams"]))
        yield pa.record_batch(
            [seasons, batch["teams"].flatten().field("team"), *partial_sums],
            _ODDS_COLUMNS,
        )


def playoff_odds(schedules: DataFrame, teams: DataFrame, berths: int = 2) -> DataFrame:
    """Compute current wins, expected wins, and first-place and playoff odds per season and team.

    Teams are ranked by regular-season wins, with a tied game counting as half a win and equal
    totals ordered at random. A game missing either score is treated as unplayed. Teams missing
    from ``teams`` are excluded.
    """
    is_unplayed = F.col("margin").isNull()
    is_home = F.col("side") == "home"
    team_schedule = materialize(
        team_games(schedules.filter(F.col("game_type") == "REG"))
        .filter(F.col("team") != F.col("opponent"))
        .join(teams.select("team", "league"), "team")
        .select(
            *_LEAGUE_KEY,
            "team",
            "game_id",
            "side",
            "margin",
            _home_win_probability().alias("home_chance"),
        )
    )
    win_prob = F.when(is_home, F.col("home_chance")).otherwise(1 - F.col("home_chance"))
    team_records = team_schedule.groupBy("season", "team", "league").agg(
        F.coalesce(F.sum(win_share(F.col("margin"))), F.lit(0.0)).alias("wins"),
        F.count_if(is_unplayed).alias("remaining"),
        F.sum(F.coalesce(win_share(F.col("margin")), win_prob)).alias("expected_wins"),
    )
    remaining_games = (
        team_schedule.filter(is_unplayed)
        .groupBy(*_LEAGUE_KEY, "game_id", "home_chance")
        .agg(
            F.max(F.when(is_home, F.col("team"))).alias("home"),
            F.max(F.when(~is_home, F.col("team"))).alias("away"),
        )
    )

    def collect_by_league(df: DataFrame, output_column: str, *fields: str) -> DataFrame:
        sorted_structs = F.sort_array(F.collect_list(F.struct(*fields)))
        return df.groupBy(*_LEAGUE_KEY).agg(sorted_structs.alias(output_column))

    league_games = collect_by_league(
        remaining_games, "games", "game_id", "home", "away", "home_chance"
    )
    num_blocks = F.least(
        F.floor(F.size("games") / _GAMES_PER_BLOCK) + 1, F.lit(_MAX_BLOCKS)
    )
    output_schema = (
        team_records.select("season", "team", "wins", "wins")
        .toDF(*_ODDS_COLUMNS)
        .schema
    )
    probabilities = (
        join_lookup(
            collect_by_league(team_records, "teams", "team", "wins"),
            league_games,
            _LEAGUE_KEY,
        )
        .withColumn("games", F.coalesce("games", F.array()))
        .withColumn("blocks", num_blocks)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .repartition(
            schedules.sparkSession.sparkContext.defaultParallelism,
            *_LEAGUE_KEY,
            "block",
        )
        .mapInArrow(
            partial(_simulate_batches, berths=berths), output_schema.toNullable()
        )
        .groupBy("season", "team")
        .agg(
            *(
                F.least(F.sum(name), F.lit(1.0)).alias(name)
                for name in _ODDS_COLUMNS[2:]
            )
        )
    )
    return team_records.join(probabilities, ["season", "team"])


def query_playoff_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's probability of winning its league and of finishing in the top two."""
    return playoff_odds(*read_tables(spark, data_dir, "schedules", "teams"))
