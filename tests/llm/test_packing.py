import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.event_log import find_unscalable_operators
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tests.support import data_dir, collect_dicts, load, collect_sorted_tuples
from yardbook.llm import tokenizing
from yardbook.llm.complements import PieceInventory, plan_sequences
from yardbook.llm.corpus import get_tokenizer_path
from yardbook.llm.packing import (
    TOKENIZER_FILE,
    pack_documents,
    assign_pieces_to_sequences,
    query_packed_pieces,
)

COUNTS = st.dictionaries(st.integers(1, 40), st.integers(1, 3) | st.integers(1, 10**12))


def reference_pieces(rows, capacity):
    """Yield (doc_id, piece index, start offset, token ID bytes) using the tokenizer directly."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, np.array(ids[start:end], "<u4").tobytes()


def best_fit_sequence_count(lengths, capacity=100):
    """Return the number of sequences used by best-fit decreasing bin packing."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        best_index = bisect_left(gaps, length)
        insort(
            gaps,
            (gaps.pop(best_index) if best_index < len(gaps) else capacity) - length,
        )
    return len(gaps)


def sequence_sizes(assignments_df):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        assignments_df, "sequence_id", "offset", "length"
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    assert list(sizes) == list(range(len(sizes)))
    return list(sizes.values())


@settings(deadline=None, max_examples=200, database=None)
@given(COUNTS)
def test_plan_assigns_each_piece_once_and_has_no_mergeable_sequences(counts):
    patterns = plan_sequences(counts, 40)
    planned_counts = Counter()
    for gap, runs, n_sequences in patterns:
        assert (
            0 <= gap == 40 - sum(length * n_pieces for length, n_pieces in runs)
            and n_sequences > 0
        )
        for length, n_pieces in runs:
            planned_counts[length] += n_pieces * n_sequences
    assert planned_counts == counts
    gaps = sorted(
        gap for gap, _, n_sequences in patterns for _ in range(min(n_sequences, 2))
    )
    assert sum(gaps[-2:]) < 40


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.integers(1, 19), max_size=9), st.integers(20, 60))
def test_inventory_finds_exact_fit_iff_one_exists(other_lengths, gap):
    inventory = PieceInventory(Counter([*other_lengths, 20, 7, 21]), 60)
    for length in (7, 21):
        inventory.consume(length, 1)
    for size, sum_counts in enumerate(inventory.ways):
        sums = Counter(map(sum, product({*other_lengths, 20}, repeat=size)))
        assert sum_counts.tolist() == [sums[total] for total in range(61)]

    fit = inventory.exact_filling(gap, 20)
    sums = {
        20 + sum(subset)
        for size in range(4)
        for subset in combinations(other_lengths, size)
    }
    assert (fit is not None) == (gap in sums)
    assert not fit or (
        sum(fit.elements()) == gap and fit <= Counter([*other_lengths, 20])
    )


def test_complement_packing_fills_gaps_left_by_best_fit():
    # Best fit would pair the length-40 pieces and need one sixth more sequences.
    (pattern,) = plan_sequences({40: 3 * 10**9, 30: 6 * 10**9}, 100)
    assert pattern == (0, ((40, 1), (30, 2)), 3 * 10**9)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_byte_level_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 20_000)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = tokenizing.ByteLevelEncoder(tokenizer.to_str())
    parts = [
        *"aZs1'.,!@[`{  \t\n\n\r\x0b\x1c\x7f\x85\xa0\u1680\u2003\u2028\u3000\u0301éà×÷Σ日🙂"
    ]
    parts += ["'ll", "<|endoftext|>", "\n\n", " the"]
    assert encoder.by_word == (name == TOKENIZER_FILE)
    for _ in range(4):
        texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
        expected = [
            e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_packing_preserves_tokens_of_edge_case_long_and_duplicate_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, random_text(random.Random(2), 30_000)),
        (None, "no id"),
    ]
    rows += [(3, "again")] * 40 + [(100 + n, " a" * n) for n in (62, 63, 64, 127, 128)]
    sequences = collect_dicts(
        pack_documents(documents(spark, rows), get_tokenizer_path(TOKENIZER_FILE), 64)
    )

    actual = Counter()
    for sequence in sequences:
        ids, pieces = sequence["ids"], [
            tuple(piece.values()) for piece in sequence["pieces"]
        ]
        assert (
            len(ids) // 4
            == sequence["n_tokens"]
            == sum(piece[1] for piece in pieces)
            <= 64
        )
        actual.update(
            (*source, ids[4 * offset : 4 * (offset + length)])
            for offset, length, *source in pieces
        )
    assert actual == Counter(reference_pieces(rows, 64))


def test_skewed_lengths_pack_as_well_as_best_fit_regardless_of_partitioning(
    spark, configure
):
    length = F.when(F.col("id") % 3 == 0, 17).otherwise(
        F.pmod(F.hash("id"), F.lit(100)) + 1
    )
    columns = {
        "doc_id": F.col("id"),
        "piece": F.lit(0),
        "length": length,
        "rank": F.lit("extra"),
    }
    pieces_df = spark.range(6000).withColumns(columns)
    assignments_df = assign_pieces_to_sequences(pieces_df, 100)
    sizes = sequence_sizes(assignments_df)
    assert max(sizes) == 100 and len(sizes) <= best_fit_sequence_count(
        [n for (n,) in collect_sorted_tuples(pieces_df, "length")]
    )

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert collect_sorted_tuples(
        assign_pieces_to_sequences(pieces_df.repartition(5), 100)
    ) == collect_sorted_tuples(assignments_df)


@pytest.mark.parametrize("rows", [[], [(None, None), (None, "")]])
def test_empty_tables_and_texts(spark, rows):
    packed_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(TOKENIZER_FILE)
    )
    assert collect_sorted_tuples(packed_df, "ids") == ([(bytes(8),)] if rows else [])


def test_query_matches_tokenizer_and_minimizes_sequence_count(spark, event_log):
    rows = [
        (row["doc_id"], row["text"]) for row in load(data_dir("sf0.01"), "documents")
    ]
    with event_log.recording() as tag:
        assignments_df = query_packed_pieces(spark, data_dir("sf0.01"))
        sizes = sequence_sizes(assignments_df)
    expected = [
        (*source, len(ids) // 4, zlib.crc32(ids))
        for *source, ids in reference_pieces(rows, 2048)
    ]
    assert collect_sorted_tuples(
        assignments_df.drop("sequence_id", "offset")
    ) == sorted(expected)
    assert max(sizes) == 2048 and len(sizes) == -(-sum(sizes) // 2048)
    assert find_unscalable_operators(event_log.plans(tag)) == []
