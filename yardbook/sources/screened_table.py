"""A stored table that separates a validation job's valid and quarantined records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.sources.stored_table import StoredTable


class ValidatedTable:
    """A table with ``zone=clean`` and ``zone=quarantine`` subpartitions for each season.

    Both are written in one pass and committed together, so each record is in exactly one zone.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str = "season"):
        self.stored = StoredTable(
            spark, path, partition_by, rebalance=False, subfolders=("zone",)
        )

    def replace(self, df: DataFrame, is_valid: Column, seasons: Iterable[int]) -> None:
        zone = F.when(is_valid, "clean").otherwise("quarantine")
        self.stored.replace(df.withColumn("zone", zone), seasons)

    def clean(self) -> DataFrame:
        return self._zone("clean")

    def quarantine(self) -> DataFrame:
        return self._zone("quarantine")

    def _zone(self, name: str) -> DataFrame:
        return self.stored.read().filter(F.col("zone") == name).drop("zone")
