"""Self-join of documents on the Jaccard similarity of their word n-grams.

Documents with identical n-gram sets are aggregated into one node. Nodes that share a subtree of the
LSH forest go to the bucket of that subtree's leader (its lowest-hash node), so a group of
near-duplicates is shuffled a few times rather than once per tree or per pair. Nodes with the same
largest bucket form a cluster (the ``crowd`` column). Those close to its centre are verified in bulk
as a clique, and those with too much unique text are pruned in bulk (:mod:`cliques`).

For the remaining pairs, each bucket is split into blocks, and each pair of blocks is a tile of
bounded size; two nodes of the same cluster are compared only in that cluster's bucket. Within a
tile, pairs that provably fall below the threshold are pruned (:mod:`bitmap_filter`), the forest
selects candidates from the rest, and those are verified on the exact sets. Pairs never leave the
task: it emits each node's link count and one edge to the root of its local component. The
near-duplicate classes are the connected components of those edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement, pairwise, product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.batches import (
    binary_array,
    flatten_bytes,
    split_batches,
    rebatch_by_key,
)
from yardbook.llm.bitmap_filter import Bitmaps
from yardbook.llm.cliques import (
    ALONE,
    APART,
    CLOSE,
    clique_links,
    classify_cluster_nodes,
)
from yardbook.llm.corpus import (
    row_key,
    materialize,
    text_or_empty,
    unique_column_name,
    exclude_rows,
)
from yardbook.llm.lsh_forest import Forest
from yardbook.llm.words import shingle_sets
from yardbook.operators.components import connected_components, min_reachable_nodes
from yardbook.operators.joins import join_lookup
from yardbook.sources.scratch import IterationCheckpointer
from yardbook.sources.tables import read_table

# A larger shingle set counts as several nodes when sizing blocks.
_SHINGLES_PER_NODE = 512
# A node is replicated once per block of its bucket. To limit the shuffle, a bucket with this many
# blocks grows them, by up to this factor, before adding more.
_BLOCK_GROWTH = 8
_SHINGLES_PER_PRODUCT = 2048
_SIGNATURE_SCHEMA = "row struct<doc_id: long, text_hash: long>, node binary, size long, signature binary"

Batches = Iterator[pa.RecordBatch]


class _NodeMetadata(NamedTuple):
    """Node metadata for each row of a tile. ``crowds`` holds cluster codes, with -1 for none."""

    signatures: np.ndarray
    trees: np.ndarray  # bitmask of the trees that assigned the node to this bucket
    crowds: np.ndarray
    at_home: np.ndarray  # whether this is the bucket of the node's cluster


class _CandidateBlock(NamedTuple):
    """A subset of a tile's rows, its left and right slices, and a mask of eligible pairs."""

    rows: np.ndarray
    left: slice
    right: slice
    allowed: np.ndarray


def _compute_signatures(batches: Batches, n: int, forest: Forest) -> Batches:
    for batch in split_batches(batches, "text", 1 << 20):
        sets = shingle_sets(batch["text"], n)
        signatures = forest.signatures(sets)
        nodes = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        columns = {
            "row": batch["row"],
            "node": pa.array(nodes, pa.binary()),
            "size": np.array([len(shingles) for shingles in sets]),
            "signature": binary_array(
                signatures, np.arange(len(sets) + 1) * signatures[0].nbytes
            ),
        }
        yield pa.record_batch(columns)


def _intersection_sizes(
    sets: list[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Compute exact intersection sizes between the left and right sets using matrix products."""
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    shingle_ids = pd.factorize(np.concatenate(sets))[0]
    is_shared = np.bincount(shingle_ids) > 1
    set_indices = set_indices[is_shared[shingle_ids]]
    columns = shingle_ids[is_shared[shingle_ids]]
    columns = np.cumsum(is_shared)[columns] - 1
    width = int(is_shared.sum())
    overlaps = np.zeros((len(sets[left]), len(sets[right])))
    for start in range(0, width, _SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (len(sets), min(width - start, _SHINGLES_PER_PRODUCT)), np.float32
        )
        in_chunk = (start <= columns) & (columns < start + _SHINGLES_PER_PRODUCT)
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def _verify_candidate_pairs(
    sets: list[np.ndarray],
    metadata: _NodeMetadata,
    block: _CandidateBlock,
    forest: Forest,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's verified links owned by this bucket, as indices into ``block.rows``."""
    rows, left, right, allowed = block
    signatures, trees, clusters, in_cluster_bucket = (
        column[rows] for column in metadata
    )
    a, b, first_tree = forest.candidates(signatures, left, right, allowed)
    # A pair can occur in several buckets. Count it only in its cluster's bucket or, if it has no
    # common cluster, in the bucket of its first shared tree.
    same_cluster = (clusters[a] == clusters[b]) & (clusters[a] >= 0)
    is_owned = np.where(
        same_cluster, in_cluster_bucket[a], trees[a] >> first_tree & 1
    ).astype(bool)
    a, b = a[is_owned], b[is_owned]
    if not len(a):
        return a, b
    sets = [sets[row] for row in rows]
    sizes = np.array([len(shingles) for shingles in sets])
    overlaps = _intersection_sizes(sets, left, right)[a, b - right.start]
    is_similar = overlaps / (sizes[a] + sizes[b] - overlaps) >= forest.threshold
    return a[is_similar], b[is_similar]


def _split_tile(
    sides: np.ndarray, max_side: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a tile into pairs of row ranges: side 0 with itself, or side 1 with side 2."""

    def split_range(start: int, end: int) -> list[np.ndarray]:
        return [
            np.arange(low, min(low + max_side, end))
            for low in range(start, end, max_side)
        ]

    if sides[0] == 0:
        return combinations_with_replacement(split_range(0, len(sides)), 2)
    right_start = np.searchsorted(sides, 2)
    return product(split_range(0, right_start), split_range(right_start, len(sides)))


def _encode_groups(groups: pa.Array) -> np.ndarray:
    return groups.dictionary_encode().indices.fill_null(-1).to_numpy()


def _iter_candidate_blocks(
    tiles: pa.RecordBatch, sets: list[np.ndarray], threshold: float, max_side: int
) -> Iterator[_CandidateBlock]:
    """Yield blocks of unresolved pairs that pass the bitmap filter. Tiles must be complete."""
    tile_ids = _encode_groups(tiles["tile"])
    resolved_groups = _encode_groups(tiles["settled"])
    sides = tiles["side"].to_numpy()
    for start, end in pairwise(
        np.flatnonzero(np.diff(tile_ids, prepend=-1, append=-1))
    ):
        bitmaps = Bitmaps.of(sets[start:end])
        groups = resolved_groups[start:end]
        for left, right in _split_tile(sides[start:end], max_side):
            allowed = bitmaps.may_link(left, right, threshold) & np.less.outer(
                left, right
            )
            allowed &= np.not_equal.outer(groups[left], groups[right]) | (
                groups[right] < 0
            )
            has_right = allowed.any(axis=1)
            has_left = allowed.any(axis=0)
            if left is right:
                has_right = has_left = has_right | has_left
                rows = left[has_right]
            else:
                rows = np.concatenate([left[has_right], right[has_left]])
            if len(rows):
                allowed = allowed[has_right][:, has_left]
                n_left, n_right = allowed.shape
                side_slices = slice(0, n_left), slice(len(rows) - n_right, len(rows))
                yield _CandidateBlock(start + rows, *side_slices, allowed)


def _join_tiles(batches: Batches, n: int, forest: Forest, max_side: int) -> Batches:
    for tiles in rebatch_by_key(split_batches(batches, "text", 1 << 21), "tile"):
        sets = shingle_sets(tiles["text"], n)
        signatures = flatten_bytes(tiles["signature"])[0].view(np.uint16)
        signatures = signatures.reshape(-1, forest.trees, forest.depth)
        trees = tiles["trees"].to_numpy()
        copies = tiles["copies"].to_numpy()
        clusters = _encode_groups(tiles["crowd"])
        metadata = _NodeMetadata(
            signatures, trees, clusters, np.asarray(tiles["at_home"])
        )
        link_counts = np.zeros(len(sets), np.int64)
        edges = [np.zeros((2, 0), np.int64)]
        for block in _iter_candidate_blocks(tiles, sets, forest.threshold, max_side):
            rows, (a, b) = block.rows, _verify_candidate_pairs(
                sets, metadata, block, forest
            )
            np.add.at(link_counts, rows[a], copies[rows[b]])
            np.add.at(link_counts, rows[b], copies[rows[a]])
            edges.append(np.stack([rows, rows[min_reachable_nodes(a, b, len(rows))]]))
        roots = min_reachable_nodes(*np.hstack(edges), len(sets))
        columns = {
            "node": tiles["node"],
            "root": tiles["node"].take(roots),
            "links": link_counts,
        }
        yield pa.record_batch(columns).filter(pa.array(link_counts > 0))


def _assign_buckets(nodes: DataFrame, forest: Forest) -> DataFrame:
    """Bucket each ``node`` by subtree ``leader``, with a bitmask of the ``trees`` that put it there."""
    subtrees = nodes.select(
        "node",
        "size",
        F.posexplode(forest.subtrees("signature")).alias("tree", "subtree"),
    )
    node_hash = F.xxhash64("node")
    leaders = subtrees.groupBy("subtree").agg(
        F.min(node_hash).alias("leader"), F.count("*").alias("nodes")
    )
    return (
        join_lookup(
            subtrees, leaders.where("nodes > 1").drop("nodes"), ["subtree"], "inner"
        )
        .groupBy("leader", "node", "size")
        .agg(F.bit_or(F.expr("shiftleft(1L, tree)")).alias("trees"))
    )


def _get_candidate_nodes(
    buckets: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the bucketed nodes with their text. A node's ``crowd`` is its largest bucket."""
    cluster = F.max(
        F.when(F.col("crowding").isNotNull(), F.struct("crowding", "leader"))
    )["leader"]
    node_clusters = buckets.groupBy("node").agg(cluster.alias("crowd"))
    return (
        texts.join(materialize(nodes.join(node_clusters, "node")), "row")
        .dropDuplicates(["node"])
        .select("node", "copies", "size", "signature", "crowd", "text")
    )


def _assign_blocks(
    buckets: DataFrame, node_statuses: DataFrame, block_nodes: int
) -> DataFrame:
    """Split each bucket into blocks and assign its nodes to them.

    Per node and bucket, ``own`` is its block and ``meets`` the number of blocks to compare it with.

    ``settled`` identifies a group whose internal pairs need no comparison: a clique, the ``APART``
    nodes, or a cluster in any bucket but its own. A bucket's largest such group, its core, fills
    the last blocks. Those are compared only with the open (non-core) blocks before them, so a
    bucket consisting of a single group needs no tile.
    """

    def count_blocks(weight: Column) -> Column:
        base_count = weight / block_nodes
        return F.ceil(
            F.greatest(
                F.least(base_count, F.lit(_BLOCK_GROWTH)), base_count / _BLOCK_GROWTH
            )
        )

    status = F.col("standing")
    in_cluster_bucket = F.col("leader").eqNullSafe(F.col("crowd"))
    cluster_group = F.when(
        (status == CLOSE) | ~in_cluster_bucket, F.col("crowd").cast("string")
    )
    members = (
        buckets.join(node_statuses.drop("copies"), "node", "left")
        .where(F.col("crowding").isNull() | (status != ALONE))
        .withColumn("settled", F.when(status == APART, APART).otherwise(cluster_group))
    )
    assignment = F.struct(
        "leader", "trees", "own", "meets", "settled", in_cluster_bucket.alias("at_home")
    )
    weight = F.least(
        F.ceil(F.col("size") / _SHINGLES_PER_NODE), F.lit(max(1, block_nodes // 4))
    )
    core = F.max(F.when(F.col("settled").isNotNull(), F.struct("weight", "settled")))
    layouts = (
        members.groupBy("leader", "settled")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("leader")
        .agg(
            core["settled"].alias("core"),
            count_blocks(F.zeroifnull(core["weight"])).alias("core_blocks"),
            count_blocks(F.sum("weight") - F.zeroifnull(core["weight"])).alias(
                "open_blocks"
            ),
        )
    )
    in_core = F.col("settled") == F.col("core")
    core_blocks = F.col("core_blocks")
    open_blocks = F.col("open_blocks")
    core_block = open_blocks + F.pmod(F.hash("node"), core_blocks)
    own_block = F.when(in_core, core_block).otherwise(
        F.pmod(F.hash("node"), open_blocks)
    )
    n_paired_blocks = F.when(in_core, open_blocks).otherwise(open_blocks + core_blocks)
    return (
        join_lookup(members, layouts.where(open_blocks > 0), ["leader"], "inner")
        .withColumns({"own": own_block, "meets": n_paired_blocks})
        .groupBy("node", "crowd")
        .agg(F.collect_list(assignment).alias("cells"))
    )


def _tiles(candidates: DataFrame, seats: DataFrame) -> DataFrame:
    """Replicate each node and its text to the tiles of its block assignments (``seats``)."""
    own_block = F.col("own")
    other_block = F.col("other")
    tile = F.concat_ws(
        "/",
        "leader",
        F.least(own_block, other_block),
        F.greatest(own_block, other_block),
    )
    side = (
        F.when(own_block == other_block, 0)
        .when(own_block < other_block, 1)
        .otherwise(2)
    )
    return (
        candidates.drop("crowd")
        .join(seats, "node")
        .select("node", "crowd", "copies", "signature", "text", F.inline("cells"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
        .withColumns({"tile": tile, "side": side})
        .drop("leader", "own", "meets", "other")
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
    )


def _find_links(
    nodes: DataFrame, texts: DataFrame, n: int, forest: Forest, block_nodes: int
) -> DataFrame:
    """Return rows of a ``node``, a ``root`` it is connected to, and a partial count of ``links``."""
    buckets = materialize(_assign_buckets(nodes, forest))
    checkpointer = IterationCheckpointer(nodes.sparkSession)
    sizes = buckets.groupBy("leader").agg(F.count("*").alias("crowding"))
    buckets = buckets.join(
        materialize(sizes.where(F.col("crowding") > block_nodes // 8)), "leader", "left"
    )
    candidates = materialize(
        _get_candidate_nodes(buckets, nodes, texts), replacing=checkpointer
    )
    clustered_nodes = candidates.dropna(subset="crowd").drop("signature")
    node_statuses = classify_cluster_nodes(clustered_nodes, n, forest.threshold)
    tiles = _tiles(
        candidates, materialize(_assign_blocks(buckets, node_statuses, block_nodes))
    )
    join_tiles = partial(_join_tiles, n=n, forest=forest, max_side=block_nodes)
    tile_links = tiles.mapInArrow(join_tiles, "node binary, root binary, links bigint")
    return materialize(
        tile_links.unionByName(clique_links(node_statuses)), replacing=checkpointer
    )


def _classify(
    documents: DataFrame, n: int, forest: Forest, block_nodes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``node``, and each linked or duplicated node's ``keeper`` and ``n_links``."""
    texts = documents.select(row_key().alias("row"), text_or_empty().alias("text"))
    members = materialize(
        texts.mapInArrow(
            partial(_compute_signatures, n=n, forest=forest), _SIGNATURE_SCHEMA
        )
    )
    # Sort null ids last; plain struct ordering would put them first.
    sort_key = F.struct(F.col("row.doc_id").isNull(), "row")
    nodes = materialize(
        members.dropna(subset="node")
        .groupBy("node", "size", "signature")
        .agg(F.count("*").alias("copies"), F.min(sort_key)["row"].alias("row"))
    )
    links = _find_links(nodes, texts, n, forest, block_nodes)
    components = connected_components(
        links.select(F.hex("node"), F.hex("root")).toDF("a", "b")
    )
    components = components.select(F.unhex("node").alias("node"), "component")
    linked_nodes = materialize(
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)
        .where("n_links > 0")
        .join(components, "node", "left")
        .select(
            "node",
            "row",
            "n_links",
            F.coalesce("component", F.hex("node")).alias("component"),
        )
    )
    canonical_rows = linked_nodes.groupBy("component").agg(
        F.min(sort_key)["row"].alias("keeper")
    )
    classes = join_lookup(linked_nodes, canonical_rows, ["component"]).select(
        "node", "keeper", "n_links"
    )
    return members.select("row", "node"), classes


def jaccard_classes(
    documents: DataFrame, n: int = 5, forest: Forest = Forest(), block_nodes: int = 512
) -> DataFrame:
    """Return ``doc_id``, near-duplicate ``class_id`` and ``n_links`` for each input row.

    Two rows are linked if their sets of ``n`` consecutive lower-cased, space-separated words have
    a Jaccard similarity of at least ``forest.threshold``, which includes duplicate rows. Every link
    is verified exactly. A class is a connected component, identified by its lowest non-null id.
    Texts are compared in full. A null or blank text has no links and forms a singleton class. Other
    columns are ignored, whatever their names.

    ``block_nodes`` bounds what a task holds in memory. It does not limit a document's matches.
    """
    members, classes = _classify(documents, n, forest, block_nodes)
    return members.join(classes, "node", "left").select(
        "row.doc_id",
        F.coalesce("keeper", "row")["doc_id"].alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, n: int = 5, forest: Forest = Forest(), block_nodes: int = 512
) -> DataFrame:
    """Deduplicate by keeping the row with the lowest id in each of the :func:`jaccard_classes`.

    Ties between rows with the same id and text are broken arbitrarily. All columns are preserved.
    """
    members, classes = _classify(documents, n, forest, block_nodes)
    duplicates = materialize(
        members.join(classes, "node")
        .groupBy("row", (F.col("row") == F.col("keeper")).alias("is_keeper"))
        .count()
        .where(~F.col("is_keeper") | (F.col("count") > 1))
    )
    unique_rows = exclude_rows(documents, duplicates)
    key_col = unique_column_name(documents, "row")
    tied_keys = duplicates.where("is_keeper").select(F.col("row").alias(key_col))
    if tied_keys.isEmpty():
        return unique_rows
    deduplicated = (
        documents.join(tied_keys, row_key() == F.col(key_col))
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return unique_rows.union(deduplicated)


def query_near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count, using five-word shingles and threshold 0.8."""
    return jaccard_classes(read_table(spark, data_dir, "documents"))
