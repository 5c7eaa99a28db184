"""A play source that enriches every row with expected points added (EPA)."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from threading import Lock

from pyspark.sql import DataFrame

from yardbook.models.expected_points import (
    PLAY_KEY,
    play_situations,
    compute_play_values,
    with_expected_points,
    with_play_values,
)
from yardbook.operators.scope import FULL_HISTORY, SeasonRange
from yardbook.sources.failures import DATA_ERRORS
from yardbook.sources.frames import create_local_dataframe, union_by_name
from yardbook.sources.schemas import (
    PLAYS,
    cast_to_declared_types,
    drop_incomplete_columns,
)
from yardbook.sources.scratch import materialize
from yardbook.sources.seasons import SeasonSource


class ValuedPlays:
    """Adds an ``epa`` column to the given ``seasons`` of ``plays``, computed once on first load.

    EPA comes from the expected points model saved at ``model``, or, if none is given, from one
    trained on historical data. An unreadable season is excluded from training, and its error is
    raised only when that season is requested.

    Each batch of seasons is joined with its EPA values and materialized once, then reused across
    loads and scans. ``narrow`` can filter rows and prune columns before the join.
    """

    def __init__(
        self,
        plays: SeasonSource,
        schedules: DataFrame,
        seasons: SeasonRange,
        model: str | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._plays = plays
        self._schedules = schedules
        self._model = model
        self._needed = sorted(
            {*seasons, *([] if model else SeasonRange.of(FULL_HISTORY))}
        )
        self._narrow = narrow
        self._values: DataFrame | None = None
        self._loaded: dict[frozenset[int], DataFrame] = {}
        self._errors: dict[int, Exception] = {}
        self._lock = Lock()

    def batches(self, seasons: Sequence[int]) -> list[list[int]]:
        return self._plays.batches(seasons)

    def load(self, seasons: Sequence[int]) -> DataFrame:
        cache_key = frozenset(seasons)
        with self._lock:
            if self._values is None:
                self._values = self._value_plays()
            for season in seasons:
                if season in self._errors:
                    raise self._errors[season]
            if cache_key not in self._loaded:
                df = self._narrow(self._plays.load(seasons))
                self._loaded[cache_key] = materialize(
                    with_play_values(df, self._values)
                )
            return self._loaded[cache_key]

    def _situations(self, seasons: Sequence[int]) -> Iterator[DataFrame]:
        """Yield a batch's play situations, retrying each season separately on a data error."""
        try:
            df = self._plays.load(seasons)
            if len(seasons) > 1 or not df.isEmpty():
                df = cast_to_declared_types(drop_incomplete_columns(df), PLAYS)
                yield play_situations(df, self._schedules)
        except DATA_ERRORS as error:
            if len(seasons) == 1:
                self._errors[seasons[0]] = error
            else:
                yield from (
                    season_df
                    for season in seasons
                    for season_df in self._situations([season])
                )

    def _value_plays(self) -> DataFrame:
        situation_dfs = [
            df for batch in self.batches(self._needed) for df in self._situations(batch)
        ]
        if not situation_dfs:
            spark = self._schedules.sparkSession
            return create_local_dataframe(
                spark, [], "game_id string, play_no int, epa double"
            )
        epa_df = compute_play_values(
            with_expected_points(union_by_name(situation_dfs), self._model)
        )
        return epa_df.select(*PLAY_KEY, "epa")
