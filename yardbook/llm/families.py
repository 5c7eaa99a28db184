"""Select one text per near-duplicate family, so heavily duplicated pages do not skew a corpus.

Each text is hashed into a few MinHash bands, and near-duplicates very likely share at least one.
A text represents its family if it has the minimum hash in all of its band buckets. This takes two
aggregations over narrow rows, both with map-side combine, and generates no candidate pairs.
Matches are not verified, which is acceptable for weighting training data; to deduplicate
documents, use :mod:`jaccard_join`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.llm.batches import make_batched_udf, list_array
from yardbook.llm.lsh_forest import Forest
from yardbook.llm.words import shingle_sets

_SHINGLE_WORDS = 5
# Two texts share a band with probability 0.9998 at similarity 0.8, and 0.03 at similarity 0.2.
_LSH_FOREST = Forest(trees=16, depth=4)


def _bands(texts: pa.Array) -> pa.Array:
    bands = (
        _LSH_FOREST.signatures(shingle_sets(texts, _SHINGLE_WORDS))
        .view(np.int64)
        .ravel()
    )
    return list_array(bands, np.arange(len(texts) + 1) * _LSH_FOREST.trees)


def select_family_representatives(
    texts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``text_hash`` and ``group_cols`` of one non-null ``text`` per family.

    Families are formed separately within each group. Texts with no words form a single family.
    """
    band_hashes = texts.select(
        F.xxhash64("text").alias("text_hash"),
        make_batched_udf(_bands, "array<bigint>")("text").alias("bands"),
        *group_cols,
    )
    return (
        band_hashes.select(
            "text_hash", F.posexplode("bands").alias("tree", "band"), *group_cols
        )
        .groupBy("tree", "band", *group_cols)
        .agg(F.min("text_hash").alias("text_hash"))
        .groupBy("text_hash", *group_cols)
        .agg(F.count("*").alias("bands_led"))
        .filter(F.col("bands_led") == _LSH_FOREST.trees)
        .drop("bands_led")
    )
