"""As-of join: match each event to the latest change for its key at or before the event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.operators.joins import join_lookup
from yardbook.sources.frames import union_by_name
from yardbook.sources.scratch import materialize

# Keys with at most this many changes have their full history joined to each event as an array.
SHORT_HISTORY_THRESHOLD = 64


def join_as_of(
    events: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: str,
    slices: Column,
    values: Sequence[str],
) -> DataFrame:
    """Add a ``latest`` struct with the ``order`` and ``values`` of the effective change, or null.

    Both inputs must have non-null ``keys`` and ``order``. ``slices`` buckets ``order`` into ranges.
    Ties on ``order`` are broken by taking the greatest ``values``.

    The strategy depends on the number of changes per key. Short histories are joined to events as
    arrays; long ones are resolved by sorting within slices. In both cases each event joins to at
    most one row, so a hot key can be split across tasks.
    """
    keys, latest_change = list(keys), F.max(F.struct(order, *values)).alias("latest")
    changes = materialize(changes.groupBy(*keys, order).agg(latest_change))
    hot_keys = materialize(
        changes.groupBy(*keys).count().filter(F.col("count") > SHORT_HISTORY_THRESHOLD)
    )
    if hot_keys.isEmpty():
        return _as_of_by_lookup(events, changes, keys, order)

    event_times = join_lookup(
        events.select(*keys, order).distinct(), hot_keys, keys, "left_semi"
    )
    long_histories, short_histories = (
        join_lookup(changes, hot_keys, keys, how) for how in ("left_semi", "left_anti")
    )
    resolved = _as_of_by_sorting(event_times, long_histories, keys, order, slices)
    return (
        join_lookup(
            _as_of_by_lookup(events, short_histories, keys, order),
            resolved,
            [*keys, order],
        )
        .withColumn("latest", F.coalesce("latest", "_sorted"))
        .drop("_sorted")
    )


def _as_of_by_lookup(
    events: DataFrame, changes: DataFrame, keys: list[str], order: str
) -> DataFrame:
    histories = changes.groupBy(*keys).agg(F.collect_list("latest").alias("latest"))
    candidates = F.filter("latest", lambda change: change[order] <= F.col(order))
    return join_lookup(events, histories, keys).withColumn(
        "latest", F.array_max(candidates)
    )


def _as_of_by_sorting(
    event_times: DataFrame,
    changes: DataFrame,
    keys: list[str],
    order: str,
    slices: Column,
) -> DataFrame:
    """Forward-fill changes within each slice, seeded with the latest change of earlier slices."""
    timeline = union_by_name([event_times.withColumn("_asked", F.lit(True)), changes])
    timeline = timeline.withColumn("_slice", slices)
    preceding_slices = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices = preceding_slices.rowsBetween(Window.unboundedPreceding, -1)
    initial_states = (
        timeline.groupBy(*keys, "_slice")
        .agg(F.max("latest").alias("latest"))
        .withColumn("latest", F.max("latest").over(preceding_slices))
        .withColumn(order, F.col("latest")[order])
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(order)
    return (
        union_by_name([timeline, initial_states])
        .withColumn("latest", F.max("latest").over(slice_window))
        .filter("_asked")
        .select(*keys, order, F.col("latest").alias("_sorted"))
    )
