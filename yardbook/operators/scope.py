"""Season ranges and season type filters that define a job's scope."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.sources.tables import read_table

DEFAULT_SEASONS = "2025"
DEFAULT_SEASON_TYPE = "REG"
FULL_HISTORY = "1999:2025"
ANY_SEASON = "0:9999"

# Maps each supported season type to the stored values it matches.
SEASON_TYPES = {"REG": ("REG",), "POST": ("POST",), "REG+POST": ("REG", "POST")}

# A single year or a colon-separated range. Valid as both a Python and a Java regular expression.
SEASONS_PATTERN = "[0-9]{1,4}(?::[0-9]{1,4})?"


class InvalidRequest(ValueError):
    """A validation error raised before any data is read; ``verdict`` names the failed rule."""

    def __init__(self, verdict: str, message: str):
        super().__init__(message)
        self.verdict = verdict


@dataclass(frozen=True)
class SeasonRange:
    """An inclusive range of seasons."""

    first: int
    last: int

    @classmethod
    def of(cls, seasons: Seasons) -> SeasonRange:
        """Parse ``2025``, ``"2025"`` or a range such as ``"2022:2025"`` in either order."""
        text = str(seasons)
        if not re.fullmatch(SEASONS_PATTERN, text):
            raise InvalidRequest(
                "bad_seasons",
                f"seasons must be a year or a range such as 2022:2025, not {text!r}",
            )
        years = [int(year) for year in text.split(":")]
        return cls(min(years), max(years))

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    def __str__(self) -> str:
        return f"{self.first}:{self.last}"

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per season, for reporting seasons missing from a table."""
        years = spark.range(self.first, self.last + 1, numPartitions=1)
        return years.select(F.col("id").cast("int").alias("season"))


Seasons = SeasonRange | str | int


def stored_season_types(season_type: str) -> tuple[str, ...]:
    """Return the stored ``season_type`` values for a requested type (case-sensitive)."""
    if season_type not in SEASON_TYPES:
        raise InvalidRequest(
            "bad_type",
            f"season type must be one of {', '.join(SEASON_TYPES)}, not {season_type!r}",
        )
    return SEASON_TYPES[season_type]


def collect_seasons(df: DataFrame, season_col: str = "season") -> list[int]:
    """Return the sorted distinct seasons in ``df``. Triggers a Spark job over that one column."""
    seasons = df.select(F.col(season_col).cast("int")).dropna().distinct()
    return sorted(season for (season,) in seasons.collect())


def is_in_seasons(seasons: Collection[int], season_col: str = "season") -> Column:
    """Build a predicate matching ``seasons``, using a range check if they are consecutive."""
    if seasons and len(set(seasons)) == max(seasons) - min(seasons) + 1:
        return F.col(season_col).between(min(seasons), max(seasons))
    return F.col(season_col).isin(list(seasons))


def filter_seasons(df: DataFrame, seasons: Seasons = DEFAULT_SEASONS) -> DataFrame:
    """Filter to the requested seasons with a predicate that prunes partitions and row groups."""
    return df.filter(is_in_seasons(list(SeasonRange.of(seasons))))


def of_season_type(
    plays: DataFrame, season_type: str = DEFAULT_SEASON_TYPE
) -> DataFrame:
    """Filter to the regular season, the playoffs or both. Preseason rows are always excluded."""
    return plays.filter(F.col("season_type").isin(*stored_season_types(season_type)))


def filter_credited_plays(
    plays: DataFrame, season_type: str = DEFAULT_SEASON_TYPE
) -> DataFrame:
    """Filter to plays used in player statistics: matching season type, non-null ``player_id``."""
    return of_season_type(plays, season_type).filter(F.col("player_id").isNotNull())


def query_season_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games for the full history, requested as a reversed range."""
    return filter_seasons(read_table(spark, data_dir, "schedules"), "2025:1999")


def query_season_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season and playoff plays."""
    return of_season_type(read_table(spark, data_dir, "plays"), "REG+POST")
