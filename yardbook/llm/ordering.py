"""Row numbers and running sums per key, without sending all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.llm.corpus import materialize, unique_column_name
from yardbook.operators.joins import join_lookup
from yardbook.sources.scratch import IterationCheckpointer

PLACES_PER_SLICE = 4096


def with_row_number(
    df: DataFrame, key: str, order: Sequence[str], name: str
) -> DataFrame:
    """Add ``name``, a zero-based row number per ``key``, sorted by ``order`` with nulls first.

    Rows are sorted into evenly sized range partitions, which can split a skewed key and even tied
    rows. Only each key's per-partition row counts go through a window function.
    """
    row_id, partition_id = (
        unique_column_name(df, base_name) for base_name in ("row", "stretch")
    )
    checkpointer = IterationCheckpointer(df.sparkSession)
    sort_cols = [key, *order, row_id]
    indexed = materialize(
        df.withColumn(row_id, F.monotonically_increasing_id()), checkpointer
    )
    sorted_df = indexed.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    id_cols = {
        row_id: F.monotonically_increasing_id(),
        partition_id: F.spark_partition_id(),
    }
    indexed = materialize(sorted_df.withColumns(id_cols), checkpointer)

    n_preceding = F.sum(F.count("*")).over(
        Window.partitionBy(key).orderBy(partition_id)
    ) - F.count("*")
    offsets = indexed.groupBy(key, partition_id).agg(
        (n_preceding - F.min(row_id)).alias(name)
    )
    with_offsets = join_lookup(indexed, offsets, [key, partition_id])
    return with_offsets.withColumn(name, F.col(name) + F.col(row_id)).drop(
        row_id, partition_id
    )


def with_running_sums(
    df: DataFrame,
    key: str,
    position: str,
    prefix_sums: Mapping[str, Column],
    suffix_sums: Mapping[str, Column],
) -> DataFrame:
    """Add per-``key`` ``prefix_sums`` up to each row's ``position`` and ``suffix_sums`` from it.

    Both include every row at that position. Positions must be integers shared by only a few rows
    per key, so that a slice of positions fits in one task. ``df`` is read twice.
    """
    df = df.withColumn("_slice", F.floor(F.col(position) / PLACES_PER_SLICE))
    specs = [(name, value, F.asc) for name, value in prefix_sums.items()]
    specs += [(name, value, F.desc) for name, value in suffix_sums.items()]

    def sum_preceding_slices(value: Column, direction) -> Column:
        key_window = Window.partitionBy(key).orderBy(direction("_slice"))
        return F.sum(F.sum(value)).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    offset_cols = (
        sum_preceding_slices(value, direction).alias(f"_{name}")
        for name, value, direction in specs
    )
    offsets = df.groupBy(key, "_slice").agg(*offset_cols)
    offsets = offsets.dropna("all", subset=offsets.columns[2:])
    slice_window = Window.partitionBy(key, "_slice")
    local_sums = {
        name: F.sum(value).over(slice_window.orderBy(direction(position)))
        for name, value, direction in specs
    }
    return (
        df.withColumns(local_sums)
        .join(offsets, [key, "_slice"], "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(f"_{name}", F.lit(0))
                for name in local_sums
            }
        )
        .drop(*offsets.columns[1:])
    )
