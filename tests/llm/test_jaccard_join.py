import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text, words
from tests.support import (
    find_connected_components,
    data_dir,
    load,
    collect_sorted_tuples,
)
from yardbook.llm import jaccard_join
from yardbook.llm.bitmap_filter import Bitmaps
from yardbook.llm.cliques import is_close
from yardbook.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_classes,
    query_near_duplicate_classes,
)
from yardbook.llm.lsh_forest import Forest
from yardbook.llm.words import shingle_sets


def shingles(text):
    tokens = (text or "").lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_classes(rows):
    sets = [shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b)) and 5 * overlap >= 4 * (len(a) + len(b) - overlap)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    for component in find_connected_components(
        [*edges, *([i] for i in range(len(rows)))]
    ):
        min_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        yield from ((rows[i][0], min_id, degrees[i]) for i in component)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "A",
        "four words only here",
        "Four  words only\nhere",
    ]
    base_words = words(rng, 120)
    for _ in range(90):
        texts.append(
            " ".join(
                w if rng.random() > 0.015 else random_text(rng, 1) for w in base_words
            )
        )
    chain_words = words(rng, 200)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 10)]
    # Pairs with Jaccard similarity exactly at and just below the 0.8 threshold.
    for prefix_length in (84, 83):
        tokens = words(rng, 104)
        texts += [" ".join(tokens), " ".join(tokens[:prefix_length])]
    long_text = random_text(rng, 60_000)
    texts += [
        long_text,
        f"{long_text} {random_text(rng, 500)}",
        f"{long_text[:100_000]} {random_text(rng, 45_000)}",
    ]
    duplicate_row = (1000, random_text(rng, 30))
    null_id_text = random_text(rng, 30)
    id_edge_cases = [
        duplicate_row,
        duplicate_row,
        (None, null_id_text),
        (1001, null_id_text),
        (1001, random_text(rng, 30)),
    ]
    return [*enumerate(texts), *id_edge_cases, (None, random_text(rng, 30))]


@pytest.mark.parametrize("block_nodes", [512, 8])
def test_clusters_and_degrees_match_brute_force(spark, rows, block_nodes):
    clusters_df = jaccard_classes(documents(spark, rows), block_nodes=block_nodes)
    assert Counter(collect_sorted_tuples(clusters_df)) == Counter(
        brute_force_classes(rows)
    )


def test_deduplication_keeps_one_row_per_cluster(spark, rows):
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = Counter(
        doc_id for doc_id, min_id, _ in brute_force_classes(rows) if doc_id == min_id
    )
    expected[1000] = 1
    assert deduplicated_df.columns == docs_df.columns
    assert (
        Counter(
            doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
        )
        == expected
    )


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.sets(st.integers(0, 44), max_size=6), max_size=6), st.floats(0.5, 1))
def test_sets_close_to_same_centre_form_a_clique(diffs, threshold):
    centre = np.arange(40)
    sets = [set(centre.tolist()) ^ diff for diff in diffs]
    close_sets = [
        members
        for members in sets
        if is_close(np.array(sorted(members)), centre, threshold)
    ]
    assert all(
        len(a & b) / len(a | b) >= threshold for a, b in combinations(close_sets, 2)
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    rng, size = random.Random(3), 6000
    base_words = words(rng, 150)
    texts = [
        " ".join([*base_words[: n % 150], f"edit{n}", *base_words[n % 150 + 1 :]])
        for n in range(size)
    ]
    # This outlier is too short to guarantee a match; it only matches copies edited near either end.
    texts.append(" ".join(base_words[:125]))
    *near_duplicates, outlier = map(shingles, texts)
    matches_outlier = [
        5 * len(members & outlier) >= 4 * len(members | outlier)
        for members in near_duplicates
    ]
    side_counts = Counter()

    def spy_on_tiles(*args, original=jaccard_join._tiles):
        side_counts.update(
            collect_sorted_tuples(tiles_df := original(*args), "tile", "side")
        )
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    actual = collect_sorted_tuples(jaccard_classes(documents(spark, enumerate(texts))))
    assert actual[:-1] == [
        (n, 0, size - 1 + is_match) for n, is_match in enumerate(matches_outlier)
    ]
    assert (
        actual[-1] == (size, 0, sum(matches_outlier))
        and 0 < sum(matches_outlier) < size
    )
    tiles = {tile for tile, _ in side_counts}
    assert (
        0
        < sum(
            side_counts[t, 0] ** 2 + side_counts[t, 1] * side_counts[t, 2]
            for t in tiles
        )
        < 20 * size
    )


def edited_copies(num_copies, edit_counts):
    """Yield randomly edited copies of a 200-word text, drawing each edit count from ``edit_counts``."""
    rng = random.Random(4)
    base_words = words(rng, 200)
    for doc_id in range(num_copies):
        positions = rng.sample(range(200), rng.choice(edit_counts))
        yield doc_id, " ".join(
            f"{doc_id}.{n}" if n in positions else w for n, w in enumerate(base_words)
        )


# With eight edits, only cells too small to count as oversized still need tiling.
@pytest.mark.parametrize(
    ("edits", "tiled_share"), [([4], 1.1), ([8], 0.05), (range(14), 4)]
)
def test_sparse_clusters_are_exact_and_pairs_are_tiled_at_most_once(
    spark, monkeypatch, edits, tiled_share
):
    rows = list(edited_copies(700, edits))
    side_counts = Counter()

    def spy_on_tiles(*args, original=jaccard_join._tiles):
        side_counts.update(
            collect_sorted_tuples(tiles_df := original(*args), "tile", "side")
        )
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    assert collect_sorted_tuples(jaccard_classes(documents(spark, rows))) == sorted(
        brute_force_classes(rows)
    )
    num_tiled_pairs = sum(
        side_counts[t, 0] ** 2 / 2 + side_counts[t, 1] * side_counts[t, 2]
        for t in {t for t, _ in side_counts}
    )
    assert num_tiled_pairs <= tiled_share * len(rows) ** 2 / 2


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sets(st.integers(1, 60), max_size=14), min_size=1, max_size=8),
    st.sampled_from([0.5, 2 / 3, 0.8, 0.9, 1]),
    # The second multiplier makes all members collide in the same bitmap slot.
    st.sampled_from([0x9E3779B97F4A7C15, 1 << 32]),
)
def test_bitmap_filter_has_no_false_negatives(diffs, threshold, multiplier):
    sets = [set(range(40)) ^ diff for diff in diffs]
    hashed_sets = [np.array(list(members), np.uint64) * multiplier for members in sets]
    indices = range(len(sets))
    candidate_mask = Bitmaps.of(hashed_sets).may_link(
        np.array(indices), np.array(indices), threshold
    )
    for i, j in combinations(indices, 2):
        assert (
            candidate_mask[i, j]
            or len(sets[i] & sets[j]) / len(sets[i] | sets[j]) < threshold
        )


def test_sparse_cluster_passes_few_false_positives_to_lsh_forest():
    rows = list(edited_copies(1000, [4]))
    num_edges = sum(degree for *_, degree in brute_force_classes(rows)) // 2
    sets = shingle_sets(pa.array([text for _, text in rows]), 5)
    zeros = np.zeros(len(rows), np.int32)
    tile = pa.record_batch(
        {"tile": zeros, "side": zeros, "settled": pa.nulls(len(rows), "int32")}
    )
    num_candidates = sum(
        block.allowed.sum()
        for block in jaccard_join._iter_candidate_blocks(tile, sets, 0.8, 512)
    )
    assert 0 < num_edges <= num_candidates <= 2 * num_edges


def test_empty_input_returns_no_rows(spark):
    assert jaccard_classes(documents(spark, [])).count() == 0


@pytest.mark.parametrize("target", [0.7, 0.99])
def test_lsh_forest_shortens_prefixes_to_meet_target_recall(target):
    forest = Forest(target_recall=target, trees=8, depth=12)
    rng = np.random.default_rng(1)
    pair_slice = slice(0, 2)
    pair_mask = np.eye(2, k=1, dtype=bool)
    num_candidates = 0
    for members in rng.integers(1 << 63, size=(400, 100), dtype=np.uint64):
        signatures = forest.signatures([members[:90], members[10:]])
        num_candidates += len(
            forest.candidates(signatures, pair_slice, pair_slice, pair_mask)[0]
        )
    assert target - 0.01 <= num_candidates / 400 <= target + 0.2


def test_query_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in load(data_dir("sf0.001"), "documents")
    ]
    clusters_df = query_near_duplicate_classes(spark, data_dir("sf0.001"))
    assert collect_sorted_tuples(clusters_df) == sorted(brute_force_classes(rows))
