"""Detect each file's layout (its schema) and read files that share a layout.

Spark either infers a folder's schema from one file, which drops columns, or merges schemas and
fills in nulls, which hides missing columns. Instead, tasks here read every file's footer or
header, using the same Hadoop file system as Spark's built-in readers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructType

from yardbook.functions.jvm import JavaCallBuilder
from yardbook.operators.scope import ANY_SEASON, SeasonRange
from yardbook.sources.csv_format import csv_reader, infer_header_schema
from yardbook.sources.frames import union_by_name
from yardbook.sources.schemas import incomplete_columns, mark_incomplete
from yardbook.sources.tables import STRICT_READ_OPTIONS

_ALL_SEASONS = SeasonRange.of(ANY_SEASON)
_HEADER_BYTES = 1 << 16
_PARQUET_PACKAGE = "org.apache.parquet"
_METADATA_PACKAGE = f"{_PARQUET_PACKAGE}.hadoop.metadata"
# Parquet types whose min/max statistics use numeric ordering.
_NUMBER_TYPES = ("INT32", "INT64", "FLOAT", "DOUBLE")


def _file_metadata_struct(
    schema_text: Column, row_count: Column, first_season: Column, last_season: Column
) -> Column:
    return F.struct(
        F.sha2(schema_text, 256).alias("layout"),
        row_count.cast("long").alias("records"),
        first_season.alias("first_season"),
        last_season.alias("last_season"),
    )


def _row_group_season_range(java: JavaCallBuilder, row_group: Column) -> Column:
    """Return a row group's min and max season, or the full range if it lacks usable statistics."""

    def is_season_column(chunk: Column) -> Column:
        column_path = java.text(
            java.call(chunk, "getPath", f"{_METADATA_PACKAGE}.ColumnPath")
        )
        return F.lower(column_path) == "[season]"

    def get_bounds(chunk: Column) -> Column:
        statistics = java.call(
            chunk, "getStatistics", f"{_PARQUET_PACKAGE}.column.statistics.Statistics"
        )
        low, high = (
            java.text(java.call(statistics, getter, "java.lang.String")).try_cast(
                "double"
            )
            for getter in ("minAsString", "maxAsString")
        )
        is_numeric = java.text(java.call(chunk, "getType", "java.lang.Enum")).isin(
            *_NUMBER_TYPES
        )
        has_min_max = java.call(statistics, "hasNonNullValue", BooleanType())
        is_usable = has_min_max & (is_numeric | (low == high)) & ~F.isnan(low + high)
        clamped = (
            F.least(F.greatest(bound, F.lit(-1)), F.lit(_ALL_SEASONS.last + 1))
            for bound in (low, high)
        )
        return F.when(is_usable, F.array(*clamped).cast("array<int>"))

    chunks = java.elements(
        row_group, "getColumns", f"{_METADATA_PACKAGE}.ColumnChunkMetaData"
    )
    season_bounds = F.get(
        F.transform(F.filter(chunks, is_season_column), get_bounds), 0
    )
    return F.coalesce(season_bounds, F.lit([_ALL_SEASONS.first, _ALL_SEASONS.last]))


def _describe_parquet(java: JavaCallBuilder, path: Column) -> Column:
    def get_row_count(group: Column) -> Column:
        return java.call(group, "getRowCount", LongType())

    def parse_footer(footer: Column) -> Column:
        metadata = java.call(
            footer, "getFileMetaData", f"{_METADATA_PACKAGE}.FileMetaData"
        )
        schema = java.call(
            metadata, "getSchema", f"{_PARQUET_PACKAGE}.schema.MessageType"
        )
        schema_text = java.text(java.call(schema, "getFields", "java.lang.Object"))
        row_groups = java.elements(
            footer, "getBlocks", f"{_METADATA_PACKAGE}.BlockMetaData"
        )
        non_empty = F.filter(row_groups, lambda group: get_row_count(group) > 0)
        row_count = F.aggregate(
            non_empty,
            F.lit(0).cast("long"),
            lambda acc, group: acc + get_row_count(group),
        )
        seasons = F.flatten(
            F.transform(non_empty, lambda group: _row_group_season_range(java, group))
        )
        return _file_metadata_struct(
            schema_text, row_count, F.array_min(seasons), F.array_max(seasons)
        )

    read_method = f"{_PARQUET_PACKAGE}.hadoop.ParquetFileReader.readFooter"
    footer = java.static(
        read_method,
        f"{_METADATA_PACKAGE}.ParquetMetadata",
        java.hadoop_settings(),
        path,
    )
    # Bind the footer to a lambda argument so it is read once, however often it is referenced.
    return F.transform(F.array(footer), parse_footer)[0]


def _describe_csv(java: JavaCallBuilder, path: Column) -> Column:
    def parse_header(head: Column) -> Column:
        header = F.substring_index(head, "\n", 1)
        is_empty = (F.length(head) <= F.length(header) + 1) & (
            F.length(head) < _HEADER_BYTES
        )
        return _file_metadata_struct(
            header,
            F.when(is_empty, 0),
            F.lit(_ALL_SEASONS.first),
            F.lit(_ALL_SEASONS.last),
        )

    open_method = (
        "org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream"
    )
    stream = java.static(
        open_method, "java.io.InputStream", java.hadoop_settings(), path
    )
    max_bytes = F.lit(_HEADER_BYTES).cast("long")
    stream = java.new(
        "org.apache.commons.io.input.BoundedInputStream", stream, max_bytes
    )
    stream = java.new("org.apache.commons.io.input.AutoCloseInputStream", stream)
    head = F.decode(java.call(stream, "readAllBytes", BinaryType()), "ISO-8859-1")
    return F.transform(F.array(head), parse_header)[0]


@dataclass(frozen=True)
class FileFormat:
    """A table's file format: Parquet by default, or export-dialect CSV if ``csv_types`` is set."""

    spark: SparkSession
    csv_types: StructType | None = None

    def describe(self, path: Column) -> Column:
        """Return ``layout``, ``records``, ``first_season`` and ``last_season`` for a Hadoop path.

        Files share a layout if their column names, order and types match. ``records`` is null
        for a CSV file with data rows. Evaluating the expression raises an error if the file
        cannot be read.
        """
        describe = _describe_parquet if self.csv_types is None else _describe_csv
        return describe(JavaCallBuilder(self.spark), path)

    def reader(self, sample_path: str) -> DataFrameReader:
        """Return a reader for files with the same layout as ``sample_path``."""
        if self.csv_types is None:
            return self.spark.read.format("parquet").options(**STRICT_READ_OPTIONS)
        schema = (
            infer_header_schema(self.spark, sample_path, self.csv_types)
            or self.csv_types
        )
        return csv_reader(self.spark, schema)

    def scan(self, path: str) -> DataFrame:
        """Read a path whose files all have the same schema."""
        return self.reader(path).load(path)


def union_scans(scans: Sequence[DataFrame]) -> DataFrame:
    """Union ``scans`` by name, marking columns missing from any of them as incomplete."""
    df = union_by_name(scans)
    complete_columns = (
        set(scan.columns).difference(incomplete_columns(scan)) for scan in scans
    )
    common_columns = set.intersection(*complete_columns)
    return mark_incomplete(df, set(df.columns) - common_columns)
