"""A prefix trie over conversations, for finding shared turns that training can compute once.

It is built as a burst trie (Heinz, Zobel and Williams, ACM TOIS 2002). The upper levels consist of
head nodes, one row each. Below a head, the remaining turns of its conversations are stored in
containers, one per next turn. A container that exceeds its capacity bursts: it becomes a head, and
its suffixes are partitioned into new containers by next turn id. Each remaining container fits in
one task, which sorts its suffixes and builds their nodes in a single pass.

A container's size depends only on its prefix, so one aggregation finds the bursts at all levels,
and the number of Spark jobs does not grow with depth. Common prefixes, large groups of duplicates
and very long conversations all become chains of heads, which are aggregated in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yardbook.llm.batches import split_batches
from yardbook.llm.corpus import materialize, text_or_empty
from yardbook.llm.ordering import with_row_number, with_running_sums

CONTAINER_CAPACITY = 256
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "tokens",
)

_NODE_KEY = ["conv_id", "depth"]
_CONTAINER_NODE_SCHEMA = pa.schema(
    dict.fromkeys(NODE_COLUMNS, pa.int64())
    | {"is_top": pa.bool_(), "ends": pa.list_(pa.int64())}
)
_DIGEST_SCHEMA = pa.schema(
    dict.fromkeys(_NODE_KEY, pa.int64()) | {"ends_sha256": pa.string()}
)
_SUBTREE_SUMS = ("n_leaves", "saved_tokens")
# A prefix is keyed by four sums of 32-bit hashes, so its slices can be hashed independently.
_HASH_LANES = ("lane_0", "lane_1", "lane_2", "lane_3")
_IDS_PER_TEXT = 4096
_ROWS_PER_BATCH = 10_000


class Trie(NamedTuple):
    """The nodes of a prefix trie and the terminal node of each conversation.

    A node's members are the conversations that start with its turns. Its key is the minimum member
    id, ``conv_id``, and its number of turns, ``depth``.

    Attributes:
        nodes: The node key, ``parent_conv_id`` (null for the root), ``n_convs`` (member count),
            ``n_children`` and the ``tokens`` of its last turn. ``n_leaves`` and ``saved_tokens``
            (the sum of ``(n_convs - 1) * tokens``) cover its subtree, including the node itself.
        ends: Each conversation (``member``) with the ``conv_id`` and ``depth`` of its last node.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(conversations: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Return ``conv_id``, a 1-based ``depth``, a 128-bit ``turn_id`` and ``tokens`` for each turn.

    ``tokens`` is a column of the input and defaults to the text length in code points. Texts are
    hashed before the shuffle, and are only sorted when needed as a tie-breaker.
    """
    role = text_or_empty("role")
    text = text_or_empty("text")
    hash_input = F.concat_ws(":", F.length(role), role, text)
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        "turn",
        F.struct(role.alias("role"), text.alias("text")).alias("tie_break"),
        F.unhex(F.left(F.sha2(hash_input, 256), F.lit(32))).alias("turn_id"),
        F.coalesce(F.length(text) if tokens is None else tokens, F.lit(0)).alias(
            "tokens"
        ),
    )
    turn_key = F.struct("conv_id", "turn")
    duplicate_keys = materialize(
        turns.groupBy(turn_key.alias("tied")).count().where("count > 1").select("tied")
    )
    turns = turns.join(duplicate_keys, turn_key == F.col("tied"), "left")
    turns = turns.withColumn(
        "tie_break", F.when(F.col("tied").isNotNull(), F.col("tie_break"))
    )
    return with_row_number(
        turns.drop("tied"), "conv_id", ["turn", "tie_break"], "earlier"
    ).select(
        "conv_id",
        (F.col("earlier") + 1).alias("depth"),
        "turn_id",
        F.col("tokens").cast("long"),
    )


def _build_prefixes(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return the ``prefix`` hash and ``remaining`` row count per conversation and depth from 0."""

    def hash_prefix(sums: Iterable[Column]) -> Column:
        return F.unhex(F.md5(F.concat_ws(",", *sums)))

    roots = conv_ids.withColumns({"depth": F.lit(0), "tokens": F.lit(0)})
    terms = {
        lane: F.shiftright(F.xxhash64(F.lit(lane), "depth", "turn_id"), 32)
        for lane in _HASH_LANES
    }
    df = turns.unionByName(roots, allowMissingColumns=True)
    return with_running_sums(
        df, "conv_id", "depth", terms, {"remaining": F.lit(1)}
    ).select(
        *df.columns,
        "remaining",
        hash_prefix(map(F.col, _HASH_LANES)).alias("prefix"),
        hash_prefix(F.col(lane) - term for lane, term in terms.items()).alias("parent"),
    )


def _find_burst_heads(prefixes: DataFrame, capacity: int) -> DataFrame:
    """Return the heads: the root and every prefix whose container exceeds ``capacity`` turns."""
    containers = prefixes.groupBy("prefix", "parent", "depth").agg(
        F.sum("remaining").alias("held"),
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.min("tokens").alias("tokens"),
    )
    return containers.where((F.col("held") > capacity) | (F.col("depth") == 0)).drop(
        "held"
    )


def _build_suffixes(prefixes: DataFrame) -> DataFrame:
    """Return each conversation's deepest head and the ``suffix`` of turns stored in a container."""
    is_head = F.col("head").isNotNull()
    turn = F.struct("depth", "turn_id", "tokens")
    return prefixes.groupBy("conv_id").agg(
        # The minimum member id never decreases with depth, so max() selects the deepest head.
        F.max("head").alias("head"),
        F.max(F.when(is_head, F.col("depth"))).alias("head_depth"),
        F.sort_array(F.collect_list(F.when(~is_head, turn))).alias("suffix"),
    )


def _iter_container_nodes(suffixes: Iterable[dict]) -> Iterator[dict]:
    """Yield the nodes of one container from its sorted suffixes.

    ``path`` holds the nodes of the previous suffix. Any not shared by the next suffix are complete.
    """
    path: list[dict] = []

    def pop_completed_nodes(common_length: int) -> Iterator[dict]:
        while len(path) > common_length:
            node = path.pop()
            children = node.pop("children")
            node["conv_id"] = min(
                node["ends"] + [child["conv_id"] for child in children]
            )
            node["n_convs"] = len(node["ends"]) + sum(
                child["n_convs"] for child in children
            )
            node["n_children"] = len(children)
            node["n_leaves"] = sum(child["n_leaves"] for child in children) or 1
            child_savings = sum(child["saved_tokens"] for child in children)
            node["saved_tokens"] = (node["n_convs"] - 1) * node[
                "tokens"
            ] + child_savings
            yield from (
                child | {"parent_conv_id": node["conv_id"]} for child in children
            )
            if path:
                path[-1]["children"].append(node)
            else:
                yield node | {"parent_conv_id": node["head"], "is_top": True}

    for row in suffixes:
        pairs = enumerate(zip(path, row["suffix"]))
        mismatches = (
            index for index, (node, turn) in pairs if node["turn_id"] != turn["turn_id"]
        )
        common_length = next(mismatches, len(path))
        yield from pop_completed_nodes(common_length)
        new_turns = row["suffix"][common_length:]
        path += [
            turn | {"head": row["head"], "children": [], "ends": []}
            for turn in new_turns
        ]
        path[-1]["ends"].append(row["conv_id"])
    yield from pop_completed_nodes(0)


def _iter_partition_nodes(suffixes: Iterable[dict]) -> Iterator[dict]:
    for _, container in groupby(
        suffixes, itemgetter("head", "head_depth", "next_turn")
    ):
        yield from _iter_container_nodes(container)


def _transform_batches(
    batches: Iterator[pa.RecordBatch], transform, sized_by: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in split_batches(batches, sized_by, 1 << 16)
        for row in batch.to_pylist()
    )
    results = transform(rows)
    while output_rows := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(output_rows, schema)


def _build_container_nodes(suffixes: DataFrame) -> DataFrame:
    container_key = ["head", "head_depth", "next_turn"]
    build_nodes = partial(
        _transform_batches,
        transform=_iter_partition_nodes,
        sized_by="suffix",
        schema=_CONTAINER_NODE_SCHEMA,
    )
    return (
        suffixes.withColumn("next_turn", F.get("suffix", 0).turn_id)
        .where(F.col("next_turn").isNotNull())
        .repartition(*container_key)
        .sortWithinPartitions(*container_key, "suffix.turn_id")
        .mapInArrow(build_nodes, from_arrow_schema(_CONTAINER_NODE_SCHEMA))
    )


def _build_head_nodes(
    heads: DataFrame, prefixes: DataFrame, container_roots: DataFrame
) -> DataFrame:
    """Build the head nodes from their ``prefixes`` rows and the root node of every container.

    Each head's or container's contribution to the subtree sums is assigned to its minimum member.
    A reverse running sum per conversation, summed over a head's members, counts it once per ancestor.
    """
    parents = heads.selectExpr("prefix AS parent", "conv_id AS parent_conv_id")
    heads = heads.join(parents, "parent", "left")
    parent_key = F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias(
        "depth"
    )
    child_counts = (
        heads.select(*parent_key)
        .union(container_roots.select(*parent_key))
        .groupBy(*_NODE_KEY)
        .count()
    )
    node_metrics = {
        "n_children": F.coalesce("count", F.lit(0)),
        "n_leaves": F.col("count").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("tokens"),
    }
    heads = materialize(
        heads.join(child_counts, _NODE_KEY, "left")
        .withColumns(node_metrics)
        .select(*NODE_COLUMNS)
    )

    contributions = heads.unionByName(container_roots).select(
        *_NODE_KEY, *_SUBTREE_SUMS
    )
    df = prefixes.select(*_NODE_KEY, "head").unionByName(
        contributions, allowMissingColumns=True
    )
    reverse_terms = {name: F.coalesce(name, F.lit(0)) for name in _SUBTREE_SUMS}
    subtree_sums = (
        with_running_sums(df, "conv_id", "depth", {}, reverse_terms)
        .groupBy(F.col("head").alias("conv_id"), "depth")
        .agg(*(F.sum(name).alias(name) for name in _SUBTREE_SUMS))
    )
    return (
        heads.drop(*_SUBTREE_SUMS).join(subtree_sums, _NODE_KEY).select(*NODE_COLUMNS)
    )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    capacity: int = CONTAINER_CAPACITY,
) -> Trie:
    """Build a trie from the output of :func:`number_turns`. ``capacity`` does not affect the result.

    ``conv_ids`` can list additional conversations, which have no turns and end at the root.
    """
    turns = turns.select("conv_id", "depth", "turn_id", "tokens")
    members = turns.where(F.col("depth") == 1).select("conv_id")
    if conv_ids is not None:
        members = members.union(
            conv_ids.select(F.col("conv_id").cast("long")).dropna()
        ).distinct()
    prefixes = materialize(_build_prefixes(turns, members))
    heads = materialize(_find_burst_heads(prefixes, capacity))
    prefixes = prefixes.join(
        heads.select("prefix", F.col("conv_id").alias("head")), "prefix", "left"
    )
    suffixes = materialize(_build_suffixes(prefixes))
    container_nodes = materialize(_build_container_nodes(suffixes))

    container_roots = container_nodes.where("is_top").select(*NODE_COLUMNS)
    head_nodes = _build_head_nodes(
        heads, prefixes.where(F.col("head").isNotNull()), container_roots
    )
    ends_at_heads = suffixes.where(F.size("suffix") == 0).select(
        "head", "head_depth", "conv_id"
    )
    return Trie(
        nodes=head_nodes.union(container_nodes.select(*NODE_COLUMNS)),
        ends=container_nodes.select(
            *_NODE_KEY, F.explode("ends").alias("member")
        ).union(ends_at_heads),
    )


def build_conversation_trie(
    conversations: DataFrame,
    tokens: Column | None = None,
    capacity: int = CONTAINER_CAPACITY,
) -> Trie:
    """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Two turns are equal if their roles and full texts match, treating null as empty. Turns are
    ordered by ``turn`` (nulls first), then role and text. Duplicate rows are kept, and rows with a
    null ``conv_id`` are dropped. Empty input produces no nodes, not even a root.
    """
    return build_trie(
        materialize(number_turns(conversations, tokens)), capacity=capacity
    )


def _hash_id_lists(texts: Iterable[dict]) -> Iterator[dict]:
    for (conv_id, depth), chunks in groupby(texts, itemgetter(*_NODE_KEY)):
        digest = hashlib.sha256(next(chunks)["ids"].encode())
        for chunk in chunks:
            digest.update(f",{chunk['ids']}".encode())
        yield {"conv_id": conv_id, "depth": depth, "ends_sha256": digest.hexdigest()}


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids ending there.

    SHA-256 must be computed sequentially. The ids are therefore sorted and concatenated in chunks,
    and a node's chunks are streamed through one task, which holds one in memory at a time.
    """
    chunk_id = F.floor(F.col("member") / _IDS_PER_TEXT).alias("stretch")
    ids = F.array_join(
        F.sort_array(F.collect_list("member")).cast("array<string>"), ","
    )
    compute_digests = partial(
        _transform_batches,
        transform=_hash_id_lists,
        sized_by="ids",
        schema=_DIGEST_SCHEMA,
    )
    digests = (
        trie.ends.groupBy(*_NODE_KEY, chunk_id)
        .agg(ids.alias("ids"))
        .repartition(*_NODE_KEY)
        .sortWithinPartitions(*_NODE_KEY, "stretch")
        .mapInArrow(compute_digests, from_arrow_schema(_DIGEST_SCHEMA))
    )
    empty_digest = {"ends_sha256": hashlib.sha256().hexdigest()}
    nodes_with_digests = trie.nodes.join(digests, _NODE_KEY, "left").fillna(
        empty_digest
    )
    return nodes_with_digests.select(*NODE_COLUMNS[:-1], "ends_sha256", "tokens")
