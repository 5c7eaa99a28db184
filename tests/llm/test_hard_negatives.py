import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.event_log import find_unscalable_operators
from tests.support import collect_sorted_tuples
from yardbook.llm.hard_negatives import mine_hard_negatives
from yardbook.llm.residues import NO_SCORE, choose_primes, inner_products, to_residues
from yardbook.sources.frames import create_local_dataframe


def multiply(left, right):
    primes = choose_primes(left, right)
    return inner_products(
        to_residues(left, primes), to_residues(right, primes), primes
    ).tolist()


def dot(left, right):
    return sum(int(a) * int(b) for a, b in zip(left, right))


def embeddings(spark, rows):
    df = create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>, label string"
    )
    return df.withColumns(
        dict.fromkeys(("tile", "score", "rank", "is_anchor"), F.lit("extra"))
    )


def brute_force_triples(rows, anchor_stride):
    rows = [
        (i, [math.floor(256 * x) for x in vector], label) for i, vector, label in rows
    ]
    for anchor_id, anchor_vector, anchor_label in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (dot(anchor_vector, vector), i, label)
            for i, vector, label in rows
            if i != anchor_id
        ]
        scored = sorted(
            (s for s in scored if abs(s[0]) < 2**63), key=lambda s: (-s[0], s[1])
        )
        negatives = [(score, i) for score, i, label in scored if label != anchor_label]
        for positive_score, positive_id, _ in [
            s for s in scored if s[2] == anchor_label
        ][:5]:
            hard_negatives = [
                (score, i)
                for score, i in negatives
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            for rank, (score, negative_id) in enumerate(hard_negatives[:3], start=1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


@settings(deadline=None, max_examples=80, database=None)
@given(st.integers(0, 45), st.integers(0, 45), st.sampled_from([0, 1, 64, 1024, 2500]))
def test_inner_products_are_exact_or_flagged_as_overflow(left_bits, right_bits, dim):
    rng = np.random.default_rng(left_bits)
    left, right = (
        rng.integers(-(2**b), 2**b, (3, dim)) * 1.0 for b in (left_bits, right_bits)
    )
    exact = [[dot(a, b) for b in right] for a in left]
    assert multiply(left, right) == [
        [s if abs(s) < 2**63 else NO_SCORE for s in r] for r in exact
    ]


def test_extreme_residues_and_components_keep_full_precision():
    max_residues = np.array([[125.0] * 5000, [-125.0] * 5000, [126.0] * 5000])
    assert multiply(max_residues, max_residues) == [
        [dot(a, b) for b in max_residues] for a in max_residues
    ]
    max_components = np.array([[2.0**135, 2.0**135, 3], [2.0**135, -(2.0**135), -7]])
    assert multiply(max_components, max_components) == [
        [NO_SCORE, -21],
        [-21, NO_SCORE],
    ]


@pytest.mark.parametrize(
    ("count", "every", "block_values"), [(20_000, 500, 1 << 21), (400, 3, 1600)]
)
def test_mining_matches_brute_force_with_ties_label_skew_and_duplicates(
    spark, event_log, count, every, block_values
):
    rng = random.Random(count)

    def make_vector():
        return [rng.randint(-4, 6) / 8 + rng.choice([0, 0.001]) for _ in range(4)]

    duplicate_vector = make_vector()
    vectors = (
        duplicate_vector if rng.random() < 1 / 3 else make_vector()
        for _ in range(count)
    )
    rows = [
        (i - 9, embedding, rng.choice("aaabcdefg"))
        for i, embedding in enumerate(vectors)
    ]
    with event_log.recording() as tag:
        is_anchor = F.col("vec_id") % every == 0
        triplets_df = mine_hard_negatives(
            embeddings(spark, rows), is_anchor, block_values=block_values
        )
        assert collect_sorted_tuples(triplets_df) == sorted(
            brute_force_triples(rows, every)
        )
    assert find_unscalable_operators(event_log.plans(tag)) == []


def test_drops_invalid_rows_and_scores_valid_edge_cases(spark):
    valid_rows = [
        (0, [1.0, 0.0], "a"),
        (1, [1.0], "a"),
        (2, [], "a"),
        (3, [0.5, 9.0, 9.0], "b"),
        (4, [0.949, 1.0], "b"),
        (5, [0.49, 0.0] + [1.0] * 3000, "b"),
        (6, [1e12, 0.0], "a"),
        (7, [6e11, 1e30], "c"),
        (8, [-1.0, 0.0], "alone"),
        (9, [0.0, 0.0], "c"),
    ]
    invalid_vectors = (
        [0.7, None],
        [0.7, math.nan],
        [0.7, -math.inf],
        [0.7, 1e300],
        None,
    )
    invalid_rows = [(10 + n, vector, "b") for n, vector in enumerate(invalid_vectors)]
    invalid_rows += [
        (None, [0.7], "b"),
        (20, [0.7], None),
        valid_rows[3],
        (4, [0.8], "z"),
    ]
    triplets_df = mine_hard_negatives(
        embeddings(spark, invalid_rows + valid_rows), F.lit(True)
    )
    assert (
        collect_sorted_tuples(triplets_df)
        == sorted(brute_force_triples(valid_rows, 1))
        != []
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0], "a")], [(0, [1.0], "a")]])
def test_input_without_triplets_returns_no_rows(spark, rows):
    assert (
        mine_hard_negatives(embeddings(spark, rows), F.col("vec_id") == 0).collect()
        == []
    )
