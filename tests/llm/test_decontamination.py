import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.event_log import steps
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text, words
from tests.support import data_dir, collect_dicts, make_df, load, collect_sorted_tuples
from yardbook.llm.batches import mix64
from yardbook.llm.cgk import calibrate_hashes
from yardbook.llm.decontamination import (
    _assign_blocks,
    drop_contaminated,
    find_contamination,
    query_benchmark_contamination,
)
from yardbook.llm.shared_triples import TripleIndex
from yardbook.sources.tables import read_tables


def benchmark(spark, items):
    rows = [{"item_id": item_id, "text": text, "doc_id": 0} for item_id, text in items]
    return make_df(spark, rows, "item_id bigint, text string, doc_id bigint")


def min_edit_distance(item, text):
    """Return the minimum word-level edit distance between the item and any span of the text."""
    item, text = (re.findall(r"\w+", s.lower()) for s in (item, text))
    row = [0] * (len(text) + 1)
    for prefix_length, item_word in enumerate(item, start=1):
        prev_row, row = row, [prefix_length]
        for i, word in enumerate(text):
            row.append(
                min(row[i] + 1, prev_row[i + 1] + 1, prev_row[i] + (word != item_word))
            )
    return min(row)


def apply_random_edits(rng, item, num_edits):
    tokens = item.split()
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(tokens)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        tokens[pos : pos + num_removed] = words(rng, num_added)
    return " ".join(tokens)


@pytest.mark.parametrize("block_characters", [10**6, 1000])
def test_finds_edited_items_with_exact_edit_distance(spark, block_characters):
    rng = random.Random(1)
    items = [
        random_text(rng, length) for length in (5, 10, 11, 12, 20, 24, 35, 40, 60, 90)
    ]
    texts, expected = [], set()
    for doc_id in range(400):
        item_id = doc_id % len(items)
        max_edits = len(items[item_id].split()) // 5
        edited_item = apply_random_edits(
            rng, items[item_id], rng.choice([0, 1, max_edits, max_edits, max_edits + 2])
        )
        texts.append(
            f"{random_text(rng, doc_id % 3 * 9)} {edited_item} {random_text(rng, doc_id % 4 * 5)}"
        )
        if (distance := min_edit_distance(items[item_id], texts[-1])) <= max_edits:
            expected.add((doc_id, item_id, distance))

    input_dfs = documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    rows = collect_dicts(
        find_contamination(*input_dfs, block_characters=block_characters)
    )
    actual = {
        (r["doc_id"], m["item_id"], m["distance"]) for r in rows for m in r["matches"]
    }
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected) > 250
    assert all(distance for _, _, distance in expected - actual)


def test_benchmark_is_read_and_indexed_only_on_executors(spark, monkeypatch):
    rng = random.Random(4)
    items = list(enumerate(random_text(rng, 12) for _ in range(30)))
    input_dfs = documents(spark, items), benchmark(spark, items)
    # Disable indexing and row streaming on the driver. Tasks run in separate, unpatched processes.
    monkeypatch.setattr("pandas.factorize", None)
    monkeypatch.setattr(type(input_dfs[1]), "toLocalIterator", None)
    matches_df = find_contamination(*input_dfs, block_characters=1000)
    matches_df = matches_df.selectExpr("doc_id", "inline(matches)")
    assert collect_sorted_tuples(matches_df, "doc_id", "item_id", "distance") == [
        (i, i, 0) for i, _ in items
    ]


def test_corpus_is_scanned_once_regardless_of_block_count(spark, event_log):
    with event_log.recording() as tag:
        input_dfs = read_tables(spark, data_dir("sf0.001"), "documents", "benchmark")
        actual = find_contamination(*input_dfs, block_characters=2000).toArrow()
    operators = [
        node["nodeName"] for plan in event_log.plans(tag) for node in steps(plan)
    ]
    assert operators.count("MapInArrow") == 1
    assert _assign_blocks(input_dfs[1], 2000).select("block").distinct().count() > 1
    assert actual.sort_by("doc_id") == find_contamination(*input_dfs).toArrow().sort_by(
        "doc_id"
    )


def test_equal_length_items_are_balanced_across_blocks(spark):
    benchmark_df = benchmark(spark, [(i, f"item {i:04}") for i in range(2000)])
    sizes = [
        size
        for _, size in collect_sorted_tuples(
            _assign_blocks(benchmark_df, 5000).groupBy("block").count()
        )
    ]
    assert sum(sizes) == 2000 and sizes == pytest.approx([500] * 4, rel=0.15)


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    item = random_text(rng, 20)
    long_text = random_text(rng, 200_000)
    uppercase_item = item.upper().replace(" ", ",\n")
    halves = " ".join(item.split()[:10]), " ".join(item.split()[10:])
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *halves]),
        (50, f"{long_text} {item}"),
        (50, "a clean namesake"),
    ]
    rows += [(None, f"🙂 {uppercase_item}!")] * 2
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(
        spark, [(1, item), (1, item), (2, None), (3, ""), (None, "...")]
    )

    actual = collect_dicts(find_contamination(docs_df, benchmark_df))
    spans = [tuple(match.values()) for row in actual for match in row["matches"]]
    suffix_span = (1, len(long_text) + 1, len(long_text) + 1 + len(item), 0)
    assert len(actual) == len(rows)
    assert sorted(spans) == [(1, 2, 2 + len(uppercase_item), 0)] * 2 + [suffix_span]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, clean_df.count()) == (docs_df.columns, len(rows) - 3)


def test_long_item_is_matched_without_truncation(spark):
    rng = random.Random(3)
    item = words(rng, 5000)
    texts = [
        " ".join(words(rng, 50 + num_edits, "xyz") + item[num_edits:])
        for num_edits in (1000, 1001)
    ]
    input_dfs = documents(spark, enumerate(texts)), benchmark(
        spark, [(7, " ".join(item))]
    )
    matches_df = find_contamination(*input_dfs).selectExpr("doc_id", "inline(matches)")
    assert collect_sorted_tuples(matches_df, "doc_id", "item_id", "distance") == [
        (0, 7, 1000)
    ]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "word")])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])).count()
        == 1
    )


def most_shared(items, text, window_size):
    def hash_words(word_ids):
        return mix64(np.array(word_ids, np.uint64) + 1)

    item_indices = np.arange(len(items)).repeat([len(item) for item in items])
    index = TripleIndex(
        hash_words([word for item in items for word in item]), item_indices
    )
    hits = index.hits(hash_words(text), np.arange(len(text) - 2))
    return hits.most_shared(
        np.arange(len(text)), window_size, np.ones(len(items), bool)
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=20), min_size=1, max_size=40),
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 12),
)
def test_trigram_overlap_per_window_never_exceeds_bound(items, text, window_size):
    def get_trigrams(word_ids):
        return list(zip(word_ids, word_ids[1:], word_ids[2:]))

    trigram_sets = [set(get_trigrams(item)) for item in items]
    for start, bound in enumerate(most_shared(items, text, window_size)):
        window = get_trigrams(text)[start : start + window_size]
        assert bound >= max(
            sum(trigram in item_trigrams for trigram in window)
            for item_trigrams in trigram_sets
        )


def test_only_frequent_trigrams_are_summed_across_items():
    text = list(range(30))
    phrases = [text[start : start + 4] for start in range(27)]
    assert most_shared(phrases, text, 18).max() == 2
    assert most_shared([*phrases, *[text[:10]] * 1000], text, 18).max() == 8 + 2


def test_higher_target_recall_requires_more_repetitions():
    assert (
        calibrate_hashes(40, 8, 0.6).repetitions
        < calibrate_hashes(40, 8, 0.99).repetitions
    )


def test_query_finds_all_verbatim_items_and_reports_exact_distances(spark):
    sf_dir = data_dir("sf0.01")
    texts = {row["doc_id"]: row["text"] for row in load(sf_dir, "documents")}
    items = {row["item_id"]: row["text"] for row in load(sf_dir, "benchmark")}
    result_df = query_benchmark_contamination(spark, sf_dir)
    rows = collect_dicts(result_df)
    distances = {
        (r["doc_id"], m["item_id"]): m["distance"] for r in rows for m in r["matches"]
    }

    assert collect_sorted_tuples(result_df, "doc_id") == [
        (doc_id,) for doc_id in sorted(texts)
    ]
    assert (
        distances.keys()
        >= {(d, i) for d in texts for i in items if items[i] in texts[d]}
        != set()
    )
    assert all(
        min_edit_distance(items[i], texts[d]) == n for (d, i), n in distances.items()
    )
