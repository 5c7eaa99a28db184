"""Skew-resistant window operations that avoid processing a key's full history in one task.

Each key's history is split into ordered slices. Most of the work runs per slice, and only one
or two boundary rows from each slice enter a window over the entire key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yardbook.operators.joins import join_lookup
from yardbook.sources.scratch import materialize


def _cross_slice_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    """Build a window partitioned by key for ``_edge`` rows, and by key and slice for the rest."""
    return Window.partitionBy(*keys, F.when(~F.col("_edge"), F.col("_slice"))).orderBy(
        order_col
    )


def _is_slice_boundary(slice_window: WindowSpec) -> Column:
    return (
        F.lag("_slice").over(slice_window).isNull()
        | F.lead("_slice").over(slice_window).isNull()
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_expr: Column,
    value_cols: Sequence[str],
    shuffle_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``next``, a struct of the next row's ``value_cols`` that is null on a key's last row.

    ``order_col`` must be unique within a key, and ``slice_expr`` non-decreasing in that order.

    Each slice's first row is copied into the previous slice, so the input is shuffled only once.
    It is scanned up to three times, so materialize it if it is expensive to compute. If no key
    spans multiple slices, the result is partitioned by ``slice_expr`` and ``shuffle_keys`` (a
    subset of ``keys``, all by default), so grouping by those downstream needs no shuffle.
    """
    helper_cols = {"_slice": slice_expr, "_lent": F.lit(False)}
    previous_slice = F.lag(F.struct("_slice")).over(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    slice_starts = (
        df.withColumns(helper_cols)
        .groupBy(*keys, "_slice")
        .agg(F.min(order_col).alias(order_col))
    )
    slice_starts = materialize(
        slice_starts.select(*keys, order_col, previous_slice.alias("_to")).dropna(
            subset="_to"
        )
    )
    if slice_starts.isEmpty():
        sliced = df.repartition(*(shuffle_keys or keys), slice_expr).withColumns(
            helper_cols
        )
    else:
        boundary_rows = join_lookup(df, slice_starts, [*keys, order_col], "inner")
        sliced = df.withColumns(helper_cols).union(
            boundary_rows.select(*df.columns, "_to._slice", F.lit(True))
        )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(order_col)
    next_values = F.struct(
        *(F.lead(name).over(slice_window).alias(name) for name in value_cols)
    )
    return (
        sliced.withColumn(
            "next", F.when(F.lead("_lent").over(slice_window).isNotNull(), next_values)
        )
        .filter(~F.col("_lent"))
        .drop("_slice", "_lent")
    )


def collapse_to_intervals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_expr: Column,
    state_cols: Sequence[str],
) -> DataFrame:
    """Collapse consecutive rows with equal ``state_cols`` (null-safe) into validity intervals.

    Each interval has ``valid_from``, an exclusive ``valid_to`` (null for a key's last interval)
    and a ``rows`` count. ``order_col`` must be unique within a key.
    """
    current_state = F.struct(*state_cols)

    def differs_from_previous(window: WindowSpec) -> Column:
        return ~current_state.eqNullSafe(F.lag(current_state).over(window))

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(order_col)
    partial_intervals = (
        df.withColumn("_slice", slice_expr)
        .withColumn("_starts", differs_from_previous(slice_window))
        .withColumn("_piece", F.count_if("_starts").over(slice_window))
        .groupBy(*keys, "_slice", "_piece", *state_cols)
        .agg(F.min(order_col).alias(order_col), F.count("*").alias("rows"))
        .withColumns(
            {
                "_until": F.lead(order_col).over(slice_window),
                "_edge": _is_slice_boundary(slice_window),
            }
        )
    )
    # Only a slice's first interval can continue an earlier one: the previous slice's last.
    boundary_window = _cross_slice_window(keys, order_col)
    return (
        partial_intervals.withColumn(
            "_starts", (F.col("_piece") > 1) | differs_from_previous(boundary_window)
        )
        .withColumn(
            "_until", F.coalesce("_until", F.lead(order_col).over(boundary_window))
        )
        .withColumn(
            "valid_from",
            F.max(F.when(F.col("_starts"), F.col(order_col))).over(boundary_window),
        )
        .groupBy(*keys, "valid_from", *state_cols)
        .agg(
            F.max_by("_until", order_col).alias("valid_to"), F.sum("rows").alias("rows")
        )
        .select(*keys, "valid_from", "valid_to", *state_cols, "rows")
    )
