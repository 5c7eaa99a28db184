# All conversations in this file are synthetic test data.
import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.event_log import find_unscalable_operators
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import collect_sorted_tuples
from yardbook.llm import ordering
from yardbook.llm import prefix_trie as tries
from yardbook.llm.prefix_trie import (
    build_trie,
    number_turns,
    build_conversation_trie,
    with_end_digests,
)
from yardbook.sources.frames import create_local_dataframe


def table(spark, rows):
    rows = create_local_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return rows.withColumns(
        dict.fromkeys(("depth", "tokens", "row", "tied"), F.lit("extra"))
    )


def as_rows(conversations):
    return [
        (c, n**3, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def brute_force_nodes(conversations):
    """Yield the expected trie nodes by enumerating every conversation prefix."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts, leaf_counts, saved_chars = (defaultdict(int) for _ in range(3))
    for node in filter(None, ids_by_prefix):
        child_counts[node[:-1]] += 1
    for node, conv_ids in ids_by_prefix.items():
        for ancestor in (node[:depth] for depth in range(len(node) + 1)):
            leaf_counts[ancestor] += not child_counts[node]
            saved_chars[ancestor] += (len(conv_ids) - 1) * len(
                node[-1][1] if node else ""
            )
    for node, conv_ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(c) for c in conv_ids if len(conversations[c]) == len(node)
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        stats = len(conv_ids), child_counts[node], leaf_counts[node], saved_chars[node]
        yield conv_ids[0], len(node), parent, *stats, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()


def nodes(trie_df):
    return collect_sorted_tuples(with_end_digests(trie_df).drop("tokens"))


@pytest.fixture(scope="module")
def branching():
    """Build conversations with few distinct turns, 1/3 exact duplicates and some long shared prefixes."""
    rng = random.Random(4)
    turns = [("user", "hi"), ("user", "hi there"), ("assistant", "hi"), ("user", "é🙂")]
    conversations = [
        rng.choices(turns, [9, 2, 2, 1], k=rng.randint(1, 7)) for _ in range(300)
    ]
    long_conv = rng.choices(turns, k=120)
    conversations += [turns[1:]] * 150 + [
        long_conv,
        long_conv,
        long_conv[:70],
        long_conv[:95] + turns,
    ]
    return dict(
        zip(rng.sample(range(-9000, 30_000), len(conversations)), conversations)
    )


@pytest.mark.parametrize("capacity", [0, 40, 10**6])
def test_nodes_match_brute_force(spark, event_log, monkeypatch, branching, capacity):
    monkeypatch.setattr(ordering, "PLACES_PER_SLICE", 16)
    with event_log.recording() as tag:
        actual = nodes(
            build_conversation_trie(table(spark, as_rows(branching)), capacity=capacity)
        )
    assert actual == sorted(brute_force_nodes(branching))
    assert find_unscalable_operators(event_log.plans(tag)) == []


def test_burst_heads_match_sequential_burst_trie(spark, branching):
    def burst(conv_ids, depth):
        yield min(conv_ids), depth
        containers = defaultdict(list)
        for conv_id in (
            conv_id for conv_id in conv_ids if len(branching[conv_id]) > depth
        ):
            containers[branching[conv_id][depth]].append(conv_id)
        for container in containers.values():
            if sum(len(branching[conv_id]) - depth for conv_id in container) > 40:
                yield from burst(container, depth + 1)

    turns_df = number_turns(table(spark, as_rows(branching)))
    heads_df = tries._find_burst_heads(
        tries._build_prefixes(turns_df, turns_df.select("conv_id").distinct()), 40
    )
    assert collect_sorted_tuples(heads_df, "conv_id", "depth") == sorted(
        burst(list(branching), 0)
    )


def test_handles_edge_case_turns_ties_and_duplicate_rows(spark):
    edge_cases = [("user", text) for text in (*EDGE_CASE_TEXTS, "x" * 2_000_000)]
    rows = as_rows(
        {
            1: edge_cases,
            2: [*edge_cases[:-1], ("user", "x" * 1_999_999 + "y")],
            None: edge_cases[:2],
        }
    )
    rows += as_rows(
        {3: [("ab", "c")], 4: [("a", "bc")], 5: [(None, None)], 6: [("", "")]}
    )
    rows += [
        (7, 0, "user", "b"),
        (7, 0, "user", "a"),
        (7, 0, "user", "a"),
        (7, 0, "tool", "z"),
    ]
    rows += [(7, None, "user", "z"), (7, None, "user", "y"), (7, -5, "user", "early")]

    expected = defaultdict(list)
    normalized_rows = [
        (c, n is not None, n, role or "", text or "") for c, n, role, text in rows if c
    ]
    for conv_id, *_, role, text in sorted(normalized_rows):
        expected[conv_id].append((role, text))
    ids_df = create_local_dataframe(spark, [(0,), (0,), (3,), (None,)], "conv_id int")
    actual = nodes(build_trie(number_turns(table(spark, rows)), ids_df, capacity=5))
    assert actual == sorted(brute_force_nodes(expected | {0: []}))


def test_empty_input_returns_no_nodes(spark):
    assert nodes(build_conversation_trie(table(spark, []))) == []


def test_row_numbering_distributes_tied_rows_of_skewed_key_across_tasks(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr("if(id < 2900, NULL, id % 2) AS key", "0 AS turn")
    numbered_df = ordering.with_row_number(df, "key", ["turn"], "place")
    sizes = {0: 50, 1: 50, None: 2900}
    assert collect_sorted_tuples(numbered_df, "key", "place") == [
        (k, n) for k in sizes for n in range(sizes[k])
    ]
    assert len(numbered_df.inputFiles()) == 8
