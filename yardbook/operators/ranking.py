"""Ranking and top-row selection that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.operators.joins import join_lookup


def _count_values(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys, *value_cols).agg(F.count("*").alias("_rows"))


def with_rank(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based rank per group by descending ``order_cols``. Ties share a rank and leave gaps.

    Only each group's distinct values are sorted, and their ranks are joined back to the input.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_cols))
    preceding_count = F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (F.coalesce(preceding_count, F.lit(0)) + 1).alias(output_col)
    ranks = _count_values(df, keys, order_cols).select(*keys, *order_cols, rank)
    return join_lookup(df, ranks, [*keys, *order_cols])


def with_percentile(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add the percentage of rows in the group whose ``order_col`` is at most the current row's."""
    window = Window.partitionBy(*keys)
    cume_dist = F.sum("_rows").over(window.orderBy(order_col)) / F.sum("_rows").over(
        window
    )
    percentiles = _count_values(df, keys, [order_col]).select(
        *keys, order_col, (100 * cume_dist).alias(output_col)
    )
    return join_lookup(df, percentiles, [*keys, order_col])


def keep_max_by(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the largest ``order_cols`` values for each key.

    A single ordering column must be non-null; with several, nulls sort lowest. This is an
    aggregation, so each task shuffles only one row per key.
    """
    return _keep_one_per_key(df, keys, order_cols, F.max_by)


def keep_min_by(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the smallest ``order_cols`` values per key. See :func:`keep_max_by`."""
    return _keep_one_per_key(df, keys, order_cols, F.min_by)


def _keep_one_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], agg_fn
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_cols) == 1:
        # Avoiding structs lets Spark use hash rather than sort aggregation on numeric columns.
        result = df.groupBy(*keys).agg(
            *(agg_fn(name, order_cols[0]).alias(name) for name in value_cols)
        )
    else:
        result = df.groupBy(*keys).agg(
            agg_fn(F.struct(*value_cols), F.struct(*order_cols)).alias("_row")
        )
        result = result.select(*keys, "_row.*")
    return result.select(*df.columns)
