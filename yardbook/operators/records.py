"""Record deduplication and lookup enrichment with at most one shuffle of the wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.operators.joins import join_lookup

# Duplicate and existing ids are collected per block of 2**10 consecutive ids to bound list size.
_BLOCK_BITS = 10


def deduplicate_records(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    existing_ids: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate records, adding a ``copies`` count and the matching ``lookup`` columns.

    Rows with the same ``record_id`` must be identical. Records in ``existing_ids`` are excluded.

    Duplicate and existing ids are detected on a two-column projection, aggregated into one row
    per join key and id block, and joined with the lookup. The wide rows join that table once:
    Spark broadcasts it when it is small, and the id block salts any skewed ``join_key`` value.
    Only the few duplicated records then need a full-row comparison.
    """
    block_id = F.shiftright("record_id", _BLOCK_BITS).alias("_block")
    id_counts = df.groupBy("record_id", join_key).agg(F.count("*").alias("copies"))
    if existing_ids is not None:
        id_counts = id_counts.join(
            existing_ids.select("record_id", F.lit(0).alias("_none")),
            "record_id",
            "left",
        )
        id_counts = id_counts.withColumn("copies", F.coalesce("_none", "copies"))
    count_overrides = F.collect_list(
        F.when(F.col("copies") != 1, F.struct("record_id", "copies"))
    )
    blocks = id_counts.groupBy(join_key, block_id).agg(
        F.map_from_entries(count_overrides).alias("_exceptions")
    )
    enriched = (
        join_lookup(
            df.select("*", block_id),
            join_lookup(blocks, lookup, [join_key]),
            [join_key, "_block"],
        )
        .withColumn(
            "copies", F.coalesce(F.try_element_at("_exceptions", "record_id"), F.lit(1))
        )
        .drop("_block", "_exceptions")
    )
    return enriched.filter("copies = 1").union(enriched.filter("copies > 1").distinct())
