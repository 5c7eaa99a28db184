"""Helpers for quoting column names and for building and parsing export names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXTENSION = ".csv"


def quoted(column_name: str) -> str:
    """Quote a column name so that dots, spaces and backticks in it are treated literally."""
    return "`" + column_name.replace("`", "``") + "`"


def type_suffix(season_type: str | None) -> str:
    return f"_{season_type}" if season_type else ""


def export_name(prefix: str, season: int, season_type: str | None = None) -> str:
    """For example ``season_data_2025_REG.csv`` or ``roster_data_2025.csv``."""
    return f"{prefix}_{season}{type_suffix(season_type)}{EXTENSION}"


def export_stem(
    prefix: str, season_type: str | None, season_col: str = "season"
) -> Column:
    """Build each row's :func:`export_name` from ``season_col``, without the extension."""
    year = F.col(season_col).cast("int").cast("string")
    return F.concat(F.lit(f"{prefix}_"), year, F.lit(type_suffix(season_type)))


def with_extension(stem: Column | str) -> Column:
    return F.concat(stem, F.lit(EXTENSION))


def export_season(stem: Column | str) -> Column:
    """Extract the season from an :func:`export_stem`."""
    return F.regexp_extract(stem, r"_(\d+)(?:_[^_]+)?$", 1).try_cast("int")
