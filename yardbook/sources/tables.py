"""Readers for input tables stored at ``<folder>/<table>.parquet``, as a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardbook.sources import files

# Corrupt or missing files must fail the job regardless of the session config. Skipping them would
# make a partial season look complete.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def table_path(data_dir: str, table: str) -> str:
    return files.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, merging the schemas of all its files."""
    return spark.read.options(**STRICT_READ_OPTIONS, mergeSchema=True).parquet(
        table_path(data_dir, table)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]
