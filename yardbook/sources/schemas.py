"""Input table schemas and schema validation helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from yardbook.functions.names import quoted

_BOOLEAN = BooleanType()
_DATE = DateType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PLAYS = _build_schema(
    record_id=_LONG,
    game_id=_STRING,
    play_no=_INT,
    season=_INT,
    week=_INT,
    season_type=_STRING,
    team=_STRING,
    player_id=_STRING,
    play_type=_STRING,
    outcome=_STRING,
    yards=_INT,
    touchdown=_INT,
    kick_distance=_INT,
    drive=_INT,
    quarter=_INT,
    seconds_left=_INT,
    down=_INT,
    yards_to_go=_INT,
    yards_to_goal=_INT,
    score_margin=_INT,
    played_at=_TIMESTAMP,
    logged_at=_TIMESTAMP,
    note=_STRING,
)

# The 30 published roster columns, in export order.
ROSTER_EXPORT = _build_schema(
    season=_INT,
    team=_STRING,
    position=_STRING,
    depth_chart_position=_STRING,
    jersey_number=_INT,
    status=_STRING,
    full_name=_STRING,
    first_name=_STRING,
    last_name=_STRING,
    birth_date=_DATE,
    height=_INT,
    weight=_INT,
    college=_STRING,
    gsis_id=_STRING,
    espn_id=_STRING,
    sportradar_id=_STRING,
    yahoo_id=_STRING,
    rotowire_id=_STRING,
    pff_id=_STRING,
    pfr_id=_STRING,
    fantasy_data_id=_STRING,
    sleeper_id=_STRING,
    years_exp=_INT,
    headshot_url=_STRING,
    ngs_position=_STRING,
    week=_INT,
    game_type=_STRING,
    status_description_abbr=_STRING,
    football_name=_STRING,
    esb_id=_STRING,
)
ROSTER_COLUMNS = tuple(ROSTER_EXPORT.names)
PROVIDER_ID_COLUMNS = tuple(
    name for name in ROSTER_COLUMNS if name.endswith("_id") and name != "gsis_id"
)

SCHEDULES = _build_schema(
    game_id=_STRING,
    season=_INT,
    game_type=_STRING,
    week=_INT,
    game_date=_DATE,
    game_time=_STRING,
    home_team=_STRING,
    away_team=_STRING,
    home_score=_INT,
    away_score=_INT,
    overtime=_BOOLEAN,
    neutral_site=_BOOLEAN,
    spread_line=_DOUBLE,
    total_line=_DOUBLE,
    roof=_STRING,
    surface=_STRING,
    temperature=_INT,
    wind=_INT,
    stadium=_STRING,
    note=_STRING,
)

PLAY_CORRECTIONS = _build_schema(
    correction_id=_LONG,
    record_id=_LONG,
    change_type=_STRING,
    issued_at=_TIMESTAMP,
    game_id=_STRING,
    season=_INT,
    week=_INT,
    season_type=_STRING,
    player_id=_STRING,
    play_type=_STRING,
    yards=_INT,
    touchdown=_INT,
    kick_distance=_INT,
)

SCORE_FEED = _build_schema(message_id=_LONG, received_at=_TIMESTAMP, payload=_STRING)


# The declared schema of each input table, keyed by table name.
INPUT_TYPES = {
    "plays": PLAYS,
    "rosters": ROSTER_EXPORT,
    "schedules": SCHEDULES,
    "play_corrections": PLAY_CORRECTIONS,
    "score_feed": SCORE_FEED,
}

_INCOMPLETE_METADATA_KEY = "incomplete"


class MissingColumns(ValueError):
    """Raised when the input is missing required columns."""


def mark_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Flag ``columns`` in the schema metadata as missing from some source files of ``df``."""
    for name in columns:
        df = df.withColumn(
            name,
            df[quoted(name)].alias(name, metadata={_INCOMPLETE_METADATA_KEY: True}),
        )
    return df


def incomplete_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if _INCOMPLETE_METADATA_KEY in field.metadata
    ]


def drop_incomplete_columns(df: DataFrame) -> DataFrame:
    """Drop columns missing from some source files, so that referencing them fails."""
    return df.drop(*incomplete_columns(df))


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise :class:`MissingColumns` if any column is missing or incomplete (case-sensitive)."""
    present = set(df.columns).difference(incomplete_columns(df))
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumns(f"missing required columns: {', '.join(missing)}")


def cast_to_declared_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns of ``df`` whose types differ from those declared in ``schema``."""
    actual_types = {field.name: field.dataType for field in df.schema}
    mismatched = (
        f for f in schema if actual_types.get(f.name, f.dataType) != f.dataType
    )
    return df.withColumns({f.name: df[f.name].cast(f.dataType) for f in mismatched})


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``.

    A missing column raises an error. Passing the schema to a Parquet reader instead would
    silently fill that column with nulls.
    """
    require_columns(df, schema.names)
    return df.to(schema)
