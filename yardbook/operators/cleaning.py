"""Pre-export cleaning: zero-fill stat columns and select the published roster columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from yardbook.functions.names import quoted
from yardbook.sources.schemas import ROSTER_COLUMNS, require_columns
from yardbook.sources.seasons import read_with_schema_check
from yardbook.sources.tables import read_table

# Numeric columns treated as dimensions rather than measures; their nulls are preserved.
NON_STAT_COLUMNS = ("season", "week", "games")

_PROFILE_TYPE = "array<struct<column_name:string,nulls:bigint,nans:bigint,infinities:bigint,zeros:bigint>>"


def stat_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns except season, week and games."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in NON_STAT_COLUMNS
    ]


def zero_fill(df: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in stat columns only, preserving types and infinities."""
    return df.fillna(0, subset=[quoted(name) for name in stat_columns(df)])


def profile_stat_columns(df: DataFrame) -> DataFrame:
    """Count nulls, NaNs, infinities and zeros per season and stat column to audit zero-filling.

    All columns are profiled in a single aggregation, so only one row per season is unpivoted.
    """

    def profile_column(name: str) -> Column:
        value = F.col(quoted(name)).cast("double")
        return F.struct(
            F.lit(name),
            F.count_if(value.isNull()),
            F.count_if(F.isnan(value)),
            F.count_if(F.abs(value) == float("inf")),
            F.count_if(value == 0),
        )

    profiles = F.array(*map(profile_column, stat_columns(df))).cast(_PROFILE_TYPE)
    return (
        df.groupBy("season")
        .agg(F.count("*").alias("records"), profiles.alias("profiles"))
        .select("season", "records", F.inline("profiles"))
        .select(
            "season", "column_name", "records", "nulls", "nans", "infinities", "zeros"
        )
        .withColumn(
            "missing_share", (F.col("nulls") + F.col("nans")) / F.col("records")
        )
    )


def project_roster(rosters: DataFrame) -> DataFrame:
    """Select the 30 published columns in order, raising if any is missing. Keeps duplicate rows."""
    require_columns(rosters, ROSTER_COLUMNS)
    return rosters.select(*ROSTER_COLUMNS)


def query_stat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracking feed's stat columns without filling missing values."""
    tracking = read_table(spark, data_dir, "tracking_stats")
    return tracking.select(*map(quoted, stat_columns(tracking)))


def query_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracking feed with missing stats filled with 0."""
    return zero_fill(read_table(spark, data_dir, "tracking_stats"))


def query_stat_columns_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, infinite and zero values in the tracking feed per season and stat column."""
    return profile_stat_columns(read_table(spark, data_dir, "tracking_stats"))


def query_roster_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published roster columns, raising if any file is missing one of them."""
    return project_roster(read_with_schema_check(spark, data_dir, "rosters"))
