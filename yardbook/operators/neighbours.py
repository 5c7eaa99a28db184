"""Exact k-nearest-neighbour search over low-dimensional integer coordinates.

Points are indexed in a hierarchy of grids whose cell width doubles at each level. The finest
level at which a point's cell contains enough neighbours gives an upper bound on its search
radius, and the point is joined only with that level's cells within the radius. Dense regions
therefore use small cells and sparse regions large ones, so the number of candidate pairs grows
linearly rather than quadratically with the number of points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.operators.joins import join_lookup
from yardbook.sources.scratch import materialize


@dataclass(frozen=True)
class _GridHierarchy:
    """Grids at levels 0 to ``top``. At level ``top``, a single cell contains every point."""

    axes: Sequence[str]
    origin: int
    top: int

    @classmethod
    def around(cls, points: DataFrame, axes: Sequence[str]) -> _GridHierarchy:
        coordinates = F.array(*axes)
        low, high = points.agg(
            F.min(F.array_min(coordinates)), F.max(F.array_max(coordinates))
        ).first()
        return cls(axes, low or 0, ((high or 0) - (low or 0)).bit_length())

    @property
    def cell_key(self) -> list[str]:
        return ["level", *(f"cell_{axis}" for axis in self.axes)]

    def cell(self, coordinate: Column) -> Column:
        return F.call_function("shiftright", coordinate - self.origin, F.col("level"))

    def at_every_level(self, points: DataFrame) -> DataFrame:
        """Explode each point into one row per level, with its cell coordinates at that level.

        Spark's size estimate ignores the explode and would trigger a broadcast, so joins with
        the result need a sort-merge hint.
        """
        exploded = points.withColumn(
            "level", F.explode(F.lit(list(range(self.top + 1))))
        )
        return exploded.withColumns(
            {f"cell_{axis}": self.cell(F.col(axis)) for axis in self.axes}
        )


def _squared_norm(offsets: Sequence[Column]) -> Column:
    return sum(offset.cast("double") * offset for offset in offsets)


def _select_candidates(
    df: DataFrame, site_cols: Sequence[str], order_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``2k`` rows per site, with at most ``k`` per owner.

    This guarantees that the top ``k`` remaining rows are present after excluding any one owner.
    """
    for partition_cols, limit in (([*site_cols, "owner"], k), (site_cols, 2 * k)):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        df = (
            df.withColumn("_place", row_number)
            .filter(F.col("_place") <= limit)
            .drop("_place")
        )
    return df


def _search_cells(sites: DataFrame, grids: _GridHierarchy, k: int) -> DataFrame:
    """Return each site's candidate cells and squared search radius (``squared_reach``)."""
    axes = grids.axes
    cell_bounds = (
        grids.at_every_level(sites.select(*axes, F.inline("residents")))
        .groupBy(*grids.cell_key)
        .agg(
            F.count_distinct("owner").alias("owners"),
            *(F.min(axis).alias(f"low_{axis}") for axis in axes),
            *(F.max(axis).alias(f"high_{axis}") for axis in axes),
        )
        .filter((F.col("owners") > k) | (F.col("level") == grids.top))
    )
    max_squared_distance = _squared_norm(
        [
            F.greatest(F.col(a) - F.col(f"low_{a}"), F.col(f"high_{a}") - F.col(a))
            for a in axes
        ]
    )
    searches = (
        join_lookup(
            grids.at_every_level(sites),
            cell_bounds.hint("merge"),
            grids.cell_key,
            "inner",
        )
        .groupBy(*axes)
        .agg(
            F.min("level").alias("level"),
            F.min(max_squared_distance).alias("squared_reach"),
        )
    )
    # Repartition explicitly: each search row is a few bytes but fans out into hundreds of pairs,
    # so adaptive query execution, which sizes partitions by input, would create too few tasks.
    num_partitions = int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    searches = searches.repartition(num_partitions, *axes)
    radius = F.ceil(F.sqrt("squared_reach"))
    for axis in axes:
        cell_range = F.sequence(
            grids.cell(F.col(axis) - radius), grids.cell(F.col(axis) + radius)
        )
        searches = searches.withColumn(f"cell_{axis}", F.explode(cell_range))
    return searches


def nearest_neighbours(points: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Return each point's ``k`` nearest neighbours from other owners, or all if there are fewer.

    ``points`` must have ``owner``, ``item`` (unique within an owner) and the ``axes`` columns.
    The result has ``owner``, ``item``, ``place``, ``match_owner``, ``match_item`` and the
    Euclidean ``distance``. Points with identical coordinates form a site and share one search.
    """
    points = materialize(points.select("owner", "item", *axes))
    grids = _GridHierarchy.around(points, axes)
    sites = materialize(
        _select_candidates(points, axes, ["owner", "item"], k)
        .groupBy(*axes)
        .agg(F.collect_list(F.struct("owner", "item")).alias("residents"))
    )
    other_sites = grids.at_every_level(sites).withColumnsRenamed(
        {a: f"other_{a}" for a in axes}
    )
    pairs = (
        _search_cells(sites, grids, k)
        .join(other_sites.hint("merge"), grids.cell_key)
        .withColumn(
            "squared", _squared_norm([F.col(a) - F.col(f"other_{a}") for a in axes])
        )
        .filter(F.col("squared") <= F.col("squared_reach"))
        .select(*axes, "squared", F.inline("residents"))
    )
    order_cols = ["squared", "owner", "item"]
    candidates = (
        _select_candidates(pairs, axes, order_cols, k)
        .groupBy(*axes)
        .agg(F.sort_array(F.collect_list(F.struct(*order_cols))).alias("shortlist"))
    )
    matches = F.slice(
        F.filter("shortlist", lambda match: match["owner"] != F.col("owner")), 1, k
    )
    return (
        join_lookup(points, candidates.hint("merge"), axes)
        .select("owner", "item", F.posexplode(matches).alias("index", "match"))
        .select(
            "owner",
            "item",
            (F.col("index") + 1).alias("place"),
            F.col("match.owner").alias("match_owner"),
            F.col("match.item").alias("match_item"),
            F.sqrt("match.squared").alias("distance"),
        )
    )
