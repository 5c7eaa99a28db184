"""Linear-time Jaccard bounds that find cliques and independent sets in a candidate cluster.

Two sets that share ``a`` and ``b`` elements with a third set, the centre, share at least
``a + b - len(centre)`` with each other. A set is ``CLOSE`` if that lower bound meets the threshold
against a set with the same size and the same ``a``. Any two ``CLOSE`` sets then also meet it,
because their pairwise bound lies between their individual bounds. The ``CLOSE`` sets of a centre
therefore form a clique, whose edges can be counted with a sum.

This holds for any centre, so the choice affects only performance, never the result. A majority vote
over the n-grams of a few sampled nodes works well: it approximates the near-duplicates' source.

Pages generated from one template also cluster together, but each has exclusive n-grams. Two sets
with ``u`` and ``v`` exclusive elements differ in at least ``u + v``. A set is ``APART`` if that
rules out a match with a set of the same size and the same ``u``. No two ``APART`` sets can match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.llm.batches import make_batched_udf, list_array, lengths_to_offsets
from yardbook.llm.corpus import materialize
from yardbook.llm.words import shingle_sets
from yardbook.operators.joins import join_lookup
from yardbook.sources.scratch import IterationCheckpointer

# Node classifications within a cluster. An ALONE node cannot match any other clustered node.
CLOSE = "close"
LOOSE = "loose"
APART = "apart"
ALONE = "alone"

_CENTRE_SAMPLE_SIZE = 15


def majority_members(sets: list[np.ndarray]) -> np.ndarray:
    """Return the elements that appear in more than half of ``sets``."""
    elements, counts = np.unique(np.concatenate(sets), return_counts=True)
    return elements[2 * counts > len(sets)]


def is_close(shingles: np.ndarray, centre: np.ndarray, threshold: float) -> bool:
    """Return whether a non-empty set is guaranteed to match every set close to ``centre``."""
    min_overlap = 2 * len(np.intersect1d(shingles, centre, assume_unique=True)) - len(
        centre
    )
    return min_overlap / (2 * len(shingles) - min_overlap) >= threshold


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return list_array(
        np.concatenate(sets).view(np.int64), lengths_to_offsets(list(map(len, sets)))
    )


def _count_exclusive_ngrams(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Count, as ``private``, each ``member``'s n-grams that no centre or other member contains."""
    member_ngrams = members.select("member", F.explode("beyond").alias("ngram"))
    return (
        member_ngrams.unionByName(
            centres.select(F.explode("centre").alias("ngram")), True
        )
        .groupBy("ngram")
        .agg(F.count("*").alias("holders"), F.max("member").alias("member"))
        .filter("holders = 1")
        .groupBy("member")
        .agg(F.count("*").alias("private"))
    )


def classify_cluster_nodes(clusters: DataFrame, n: int, threshold: float) -> DataFrame:
    """Classify each ``node`` within its cluster (``crowd``), returning the class as ``standing``.

    Each node's ``text`` must contain at least one word.
    """

    def compute_centres(samples: pa.Array) -> pa.Array:
        return _to_list_array(
            [majority_members(shingle_sets(texts.values, n)) for texts in samples]
        )

    def compare_to_centres(texts: pa.Array, centres: pa.Array) -> pa.Array:
        centres = (centre.values.to_numpy().view(np.uint64) for centre in centres)
        pairs = list(zip(shingle_sets(texts, n), centres))
        close_flags = pa.array(
            [is_close(*pair, threshold) for pair in pairs], pa.bool_()
        )
        extra_ngrams = _to_list_array(
            [np.setdiff1d(*pair, assume_unique=True) for pair in pairs]
        )
        return pa.StructArray.from_arrays(
            [close_flags, extra_ngrams], ["close", "beyond"]
        )

    centres = materialize(
        clusters.groupBy("crowd", F.pmod(F.hash("node"), _CENTRE_SAMPLE_SIZE))
        .agg(F.min_by("text", "node").alias("text"))
        .groupBy("crowd")
        .agg(F.collect_list("text").alias("voters"))
        .select(
            "crowd",
            make_batched_udf(compute_centres, "array<long>")("voters").alias("centre"),
        )
    )
    comparison = make_batched_udf(
        compare_to_centres, "close boolean, beyond array<long>"
    )("text", "centre")
    node_columns = ["node", "crowd", "copies"]
    checkpointer = IterationCheckpointer(clusters.sparkSession)
    members = materialize(
        join_lookup(clusters, centres, ["crowd"])
        .withColumn("compared", comparison)
        .select(
            *node_columns,
            "size",
            "compared.*",
            F.monotonically_increasing_id().alias("member"),
        ),
        replacing=checkpointer,
    )
    size = F.col("size")
    num_exclusive = F.zeroifnull("private")
    node_class = (
        F.when(F.col("close"), CLOSE)
        .when((size - num_exclusive) / size < threshold, ALONE)
        .when((size - num_exclusive) / (size + num_exclusive) < threshold, APART)
        .otherwise(LOOSE)
    )
    member_stats = members.join(
        _count_exclusive_ngrams(members, centres), "member", "left"
    )
    return materialize(
        member_stats.select(*node_columns, node_class.alias("standing")),
        replacing=checkpointer,
    )


def clique_links(classified_nodes: DataFrame) -> DataFrame:
    """Return the clique ``root`` and edge count (``links``) for each ``CLOSE`` node.

    The edge count is the sum of ``copies`` over the other nodes in the clique.
    """
    cliques = classified_nodes.filter(F.col("standing") == CLOSE)
    totals = cliques.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all")
    )
    edge_count = (F.col("all") - F.col("copies")).alias("links")
    return join_lookup(cliques, totals, ["crowd"]).select("node", "root", edge_count)
