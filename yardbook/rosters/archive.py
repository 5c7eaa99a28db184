"""Parse, validate and export archived roster CSV files with schema drift.

The input has one row per file: ``file_id``, ``season``, ``file_name`` and the full ``content``.
Each file is parsed against its own header, and files are distributed across tasks as ordinary rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField

from yardbook.functions.csv_text import (
    ends_inside_quotes,
    first_line,
    split_fields,
    split_records,
)
from yardbook.operators.joins import join_lookup
from yardbook.operators.scope import (
    DEFAULT_SEASONS,
    FULL_HISTORY,
    Seasons,
    filter_seasons,
    collect_seasons,
)
from yardbook.plans.datasets import ROSTER, Dataset
from yardbook.plans.requests import ExportRequest
from yardbook.plans.runs import ExportRun
from yardbook.sources.csv_format import MISSING
from yardbook.sources.schemas import ROSTER_COLUMNS, ROSTER_EXPORT
from yardbook.sources.scratch import create_scratch_folder
from yardbook.sources.screened_table import ValidatedTable
from yardbook.sources.tables import read_table

# Patterns a value must match before it is cast; Spark's casts alone are more lenient.
_VALUE_PATTERNS = {
    IntegerType(): "-?[0-9]+",
    DateType(): "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV file under ``path`` as one row. Its season is the first year in its name."""
    file_name = F.col("_metadata.file_name")
    reader = spark.read.options(pathGlobFilter="*.csv", recursiveFileLookup=True)
    return reader.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.regexp_extract(file_name, r"(?<!\d)\d{4}(?!\d)", 0)
        .try_cast("int")
        .alias("season"),
        file_name.alias("file_name"),
        F.col("value").alias("content"),
    )


def _required_columns() -> Column:
    return F.lit(list(ROSTER_COLUMNS))


def _with_header(archive: DataFrame) -> DataFrame:
    """Split each file into ``header`` and ``records``, and list ``missing`` required columns."""
    lines_df = archive.select(
        "file_id",
        F.col("season").alias("file_season"),
        split_records("content").alias("lines"),
    )
    return (
        lines_df.withColumn(
            "header", F.coalesce(split_fields(F.get("lines", 0)), F.array())
        )
        .withColumn("width", F.size("header"))
        .withColumn("records", F.slice("lines", 2, F.size("lines")))
        .withColumn("missing", F.array_except(_required_columns(), "header"))
        .withColumn(
            "positions",
            F.transform(_required_columns(), lambda n: F.array_position("header", n)),
        )
        .drop("lines")
    )


def _with_fields(records_df: DataFrame) -> DataFrame:
    """Parse each ``record`` into ``fields``, reporting any structural error in ``damage``."""
    missing_error = F.concat(F.lit("missing columns: "), F.array_join("missing", ", "))
    parse_error = (
        F.when(F.size("missing") > 0, missing_error)
        .when(F.array_size("fields") != F.col("width"), "wrong number of fields")
        .when(ends_inside_quotes(F.col("record")), "unclosed quote")
    )
    return records_df.withColumn("fields", split_fields(F.col("record"))).withColumn(
        "damage", parse_error
    )


def _parse_records(archive: DataFrame) -> DataFrame:
    return _with_fields(
        _with_header(archive).withColumn("record", F.explode("records"))
    )


def _string_columns() -> list[Column]:
    """Return a record's 30 export columns as strings, with empty fields and ``NA`` as null."""
    columns = []
    for index, name in enumerate(ROSTER_COLUMNS):
        value = F.get("fields", (F.col("positions")[index] - 1).cast("int"))
        columns.append(F.when(~value.isin("", MISSING), value).alias(name))
    return columns


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    is_well_formed = raw_value.rlike(rf"\A{_VALUE_PATTERNS[field.dataType]}\z")
    return F.when(is_well_formed, raw_value.try_cast(field.dataType))


def validate_archive(archive: DataFrame) -> DataFrame:
    """Return one typed row per record, with a rejection ``reason`` that is null if it is valid.

    A file with a missing or duplicate required column yields a single row with a null ``record``.
    """

    def is_duplicate_column(name: Column) -> Column:
        return F.col("width") - F.size(F.array_remove("header", name)) > 1

    has_valid_header = (F.size("missing") == 0) & (F.size("repeated") == 0)
    records_df = (
        _with_header(archive)
        .withColumn("repeated", F.filter(_required_columns(), is_duplicate_column))
        .withColumn(
            "record",
            F.explode(
                F.when(has_valid_header, F.col("records")).otherwise(F.lit([None]))
            ),
        )
    )
    duplicate_error = F.concat(
        F.lit("repeated columns: "), F.array_join("repeated", ", ")
    )
    parse_error = F.coalesce(
        "damage", F.when(F.size("repeated") > 0, duplicate_error)
    ).alias("reason")
    lineage_columns = ("file_id", "file_season", "record")
    raw_df = _with_fields(records_df).select(
        *lineage_columns, parse_error, *_string_columns()
    )

    typed_columns = {
        f.name: _cast_field(f) for f in ROSTER_EXPORT if f.dataType in _VALUE_PATTERNS
    }
    cast_errors = (
        F.when(F.col(name).isNotNull() & value.isNull(), f"bad value in {name}")
        for name, value in typed_columns.items()
    )
    return raw_df.withColumns(
        {"reason": F.coalesce("reason", *cast_errors), **typed_columns}
    )


def ingest_archive(archive: DataFrame, path: str) -> ValidatedTable:
    """Write the valid records as typed rows and quarantine the rest with their ``reason``.

    Overwrites every season that has files in ``archive``.
    """
    table = ValidatedTable(archive.sparkSession, path, "file_season")
    is_valid = F.isnull("reason")
    validated_df = validate_archive(archive).withColumn(
        "record", F.when(~is_valid, F.col("record"))
    )
    table.replace(validated_df, is_valid, collect_seasons(archive))
    return table


_ARCHIVED_ROSTER = Dataset(
    ROSTER.name,
    ROSTER.prefix,
    "roster_files",
    lambda archive, _: _parse_records(archive).select(
        "file_season", *_string_columns()
    ),
    split_by="file_season",
)


def export_archive(
    archive: DataFrame, output: str, seasons: Seasons = DEFAULT_SEASONS
) -> ExportRun:
    """Run the roster export over an archive, passing values through without type validation.

    Any malformed record fails its entire season, because a partial export could be mistaken for
    a complete one. A file without records cannot fail its season.
    """
    spark = archive.sparkSession
    request = ExportRequest.of(_ARCHIVED_ROSTER, seasons)
    run = ExportRun(request, ROSTER.folder(spark, output))
    failures_df = (
        _parse_records(filter_seasons(archive, request.seasons))
        .groupBy("file_season")
        .agg(
            F.min(F.concat(F.format_string("file %d: ", "file_id"), "damage")).alias(
                "example"
            )
        )
        .dropna()
    )
    for season, sample_error in failures_df.collect():
        run.fail(season, sample_error)
    valid_seasons = [season for season in request.seasons if season not in run.errors]
    run.export(archive, valid_seasons)
    return run


def detect_schema_drift(archive: DataFrame) -> DataFrame:
    """Count the files per season that lack each required column or contain each unexpected one."""
    header = F.when(F.col("line") != "", split_fields(F.col("line"))).otherwise(
        F.array()
    )
    missing = F.array_except(_required_columns(), "header")
    extra = F.array_except("header", _required_columns())
    drift_type = F.when(
        F.col("column_name").isin(*ROSTER_COLUMNS), "missing"
    ).otherwise("extra")
    drift_counts_df = (
        archive.groupBy("season", first_line("content").alias("line"))
        .agg(F.count("*").alias("files"))
        .withColumn("header", header)
        .withColumn("column_name", F.explode(F.concat(missing, extra)))
        .groupBy("season", "column_name", drift_type.alias("drift"))
        .agg(F.sum("files").alias("files"))
    )
    season_counts_df = archive.groupBy("season").agg(F.count("*").alias("season_files"))
    return join_lookup(drift_counts_df, season_counts_df, ["season"])


def query_roster_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's valid records as one typed table."""
    archive = read_table(spark, data_dir, "roster_files")
    table = ingest_archive(archive, create_scratch_folder(spark, "roster-archive"))
    return table.clean().select("file_id", *ROSTER_COLUMNS)


def query_roster_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the roster export from the archive and return the status of each season."""
    archive = read_table(spark, data_dir, "roster_files")
    run = export_archive(archive, create_scratch_folder(spark, "exports"), FULL_HISTORY)
    return run.status().drop("dataset")


def query_roster_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected columns in the archive's headers, per season."""
    return detect_schema_drift(read_table(spark, data_dir, "roster_files"))
