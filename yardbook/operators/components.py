"""Connected components by randomized graph contraction.

Each iteration relabels every node with the lowest-ranked node known to be connected to it, then
drops the resulting self-loops. Ranks are rehashed per iteration, so a constant fraction of nodes
is eliminated each time and even a long chain needs only O(log n) iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.operators.joins import join_lookup
from yardbook.sources.scratch import IterationCheckpointer, materialize


def min_reachable_nodes(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest zero-based index reachable from each node over edges ``(a[i], b[i])``."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _merge_within_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node reachable within its batch of edges."""
    for edges in batches:
        endpoint_indices, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
        ranks = np.empty(len(nodes), np.int64)
        ranks[endpoint_indices] = np.concatenate([edges["a_rank"], edges["b_rank"]])
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[endpoint_indices], 2)
        root = min_reachable_nodes(a, b, len(nodes))
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        yield pd.DataFrame({"node": nodes, "root": nodes[root], "rank": ranks[root]})


def _compute_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    ranks = {f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    return (
        edges.withColumns(ranks)
        .mapInPandas(_merge_within_batches, "node string, root string, rank bigint")
        .groupBy("node")
        .agg(F.min_by("root", "rank").alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace nodes in ``column`` with their component labels; unlabeled nodes are unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    labeled = join_lookup(df, lookup, [column])
    return labeled.withColumn(column, F.coalesce("_name", column)).drop("_name")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` for undirected string edges ``(a, b)``.

    Each component is labeled with one of its node IDs. Nodes with only self-loops are excluded.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    edges = checkpointer.save(_deduplicate_edges(edges))
    label_history: list[DataFrame] = []
    while not label_history or not edges.isEmpty():
        labels = materialize(_compute_component_labels(edges, seed=len(label_history)))
        label_history.append(labels)
        edges = checkpointer.save(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)
            )
        )
    components = label_history.pop()
    for labels in reversed(label_history):
        components = _relabel_nodes(labels, "component", components)
    return components


def link_shared_keys(memberships: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``key``, given pairs of a string ``member`` and a ``key``.

    Members that share a key are connected. Each is linked only to the key's smallest member, so
    the edge count stays linear rather than quadratic, even for keys with millions of members.
    """
    representatives = memberships.groupBy("key").agg(
        F.min("member").alias("component"),
        (F.min("member") != F.max("member")).alias("shared"),
    )
    representatives = materialize(representatives)
    edges = memberships.join(representatives.where("shared"), "key").select(
        "member", "component"
    )
    components = connected_components(edges.toDF("a", "b"))
    return _relabel_nodes(representatives.drop("shared"), "component", components)
