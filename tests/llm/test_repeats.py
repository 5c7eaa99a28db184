import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tests.support import data_dir, collect_dicts, load, collect_sorted_tuples
from yardbook.llm import collection_bwt, repeats
from yardbook.llm.anchors import extract_excerpts
from yardbook.llm.batches import lengths_to_offsets, runs
from yardbook.llm.collection_bwt import BwtChunk, build_bwt
from yardbook.llm.repeats import query_repeated_substrings, remove_repeats


def brute_force_remove_repeats(texts, window):
    """Yield the removed byte ranges and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        hash(e[i : i + window]) for e in encoded for i in range(len(e) - window + 1)
    )
    for data in encoded:
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if hash_counts[hash(data[start : start + window])] > 1:
                removed[start : start + window] = True
        yield tuple(zip(*runs(removed))), np.frombuffer(data, np.uint8)[
            ~removed
        ].tobytes()


def assert_matches_brute_force(spark, rows, window, **options):
    actual = collect_dicts(remove_repeats(documents(spark, rows), window, **options))
    spans = (tuple(tuple(span.values()) for span in row["removed"]) for row in actual)
    expected = brute_force_remove_repeats([text for _, text in rows], window)
    assert Counter(
        (row["doc_id"], row_spans, row["kept"]) for row, row_spans in zip(actual, spans)
    ) == Counter((doc_id, *result) for (doc_id, _), result in zip(rows, expected))


@pytest.mark.parametrize("chunk_rows", [1, 7, 64, 10_000])
@pytest.mark.parametrize("seed", range(5))
def test_bwt_matches_naive_suffix_sort(tmp_path, seed, chunk_rows):
    rng = random.Random(seed)
    symbols = [
        bytes(8),
        *(bytes(rng.choices(b"\x00a\xff", k=8)) for _ in range(seed + 1)),
    ]
    strings = [
        b"".join(rng.choices(symbols, k=rng.randint(1, 12)))
        for _ in range(1 + 10 * seed)
    ]
    offsets = lengths_to_offsets([len(string) // 8 for string in strings])
    data = np.frombuffer(b"".join(strings), np.uint8)
    chunks = list(build_bwt(data, offsets, tmp_path.as_uri(), chunk_rows))
    assert max(len(chunk.position) for chunk in chunks) <= chunk_rows
    bwt = BwtChunk(*map(np.concatenate, zip(*chunks)))

    splits = [(s[:i], s[i:]) for s in strings for i in range(0, len(s), 8)]
    prefixes, suffixes = zip(*(splits[position] for position in bwt.position))
    assert sorted(bwt.position) == list(range(len(splits)))
    assert list(suffixes) == sorted(suffixes)
    assert bwt.preceding.tolist() == [
        int.from_bytes(prefix[-8:]) for prefix in prefixes
    ]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip((b"", *suffixes), suffixes)
    ]
    assert bwt.common_bytes.tolist() == lcp_lengths
    assert not list(tmp_path.iterdir())


def test_closing_bwt_early_removes_only_its_own_spill_files(tmp_path):
    (tmp_path / "other.bwt").touch()
    data = np.arange(64, dtype=np.uint8)
    offsets = np.array([0, 3, 8])
    chunks = build_bwt(data, offsets, tmp_path.as_uri(), chunk_rows=2)
    next(chunks)
    assert len(list(tmp_path.iterdir())) == 2
    chunks.close()
    assert [path.name for path in tmp_path.iterdir()] == ["other.bwt"]


@pytest.mark.parametrize(("block_bytes", "blocks"), [(repeats.BLOCK_BYTES, 1), (1, 21)])
def test_batches_in_a_block_share_one_spill_file_per_column(
    tmp_path, monkeypatch, block_bytes, blocks
):
    rng = random.Random(5)
    count = 100_000
    write_calls = []
    # Each key has ten single-window excerpts, sampled from six possible values.
    contents = [
        rng.choice(b"abcdef").to_bytes(8) + (n // 10).to_bytes(16) for n in range(count)
    ]
    ids = np.arange(count)
    zeros = np.zeros(count, np.int64)
    columns = {"doc_id": ids, "key": ids // 10, "content": contents}
    columns |= dict.fromkeys(["text_hash", "first", "lead"], zeros)
    batches = pa.table(
        columns | dict.fromkeys(["windows", "copies"], zeros + 1)
    ).to_batches(5000)

    def spy_write_next(files, write_next=collection_bwt._SpillFiles.write_next):
        write_calls.append(files)
        return write_next(files)

    monkeypatch.setattr(collection_bwt._SpillFiles, "write_next", spy_write_next)
    result_batches = repeats._find_unique_runs(
        iter(batches), 24, tmp_path.as_uri(), block_bytes
    )
    content_counts = Counter(contents)
    expected_ids = [
        n for n, content in enumerate(contents) if content_counts[content] == 1
    ]
    assert pa.Table.from_batches(result_batches)["doc_id"].to_pylist() == expected_ids
    assert len(write_calls) == 3 * blocks


def test_handles_edge_case_rows_and_matches_near_minimum_length(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * 200,
        "y" * 201,
        "ab" * 3000,
        random_text(rng, 12) * 9,
        random_text(rng, 60_000),
    ]
    for length in (199, 200, 201, 207, 208, 450):
        shared = "".join(rng.choices("abcdefgh", k=length))
        texts += [
            f"{random_text(rng, 30)}<{shared}>",
            f"{shared}]{random_text(rng, 7)}",
        ]
    # A passage split across two consecutive documents must not count as a match.
    passage = random_text(rng, 100)[:260]
    texts += [
        passage,
        passage[:130],
        passage[130:],
        texts[len(EDGE_CASE_TEXTS) + 4][-700:],
    ]
    texts += [
        f"{random_text(rng, 50)}{unit * 3000}{random_text(rng, 50)}"
        for unit in ("=", "=", "é-", "abc")
    ]
    duplicate_row = (7, random_text(rng, 50))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (None, random_text(rng, 60)),
        (None, random_text(rng, 60)),
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_splitting_skewed_anchor_groups_preserves_results(spark):
    rng = random.Random(2)
    template = random_text(rng, 30)
    texts = [
        "".join(c if rng.random() > 0.02 else "#" for c in template) for _ in range(150)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 40, max_group=3)


def test_long_single_character_run_yields_few_excerpts():
    assert (
        len(
            extract_excerpts(
                np.zeros(1_000_000, np.uint8), np.array([0, 1_000_000]), 200
            ).key
        )
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark):
    rows = load(data_dir("sf0.001"), "documents")
    expected = []
    for row, (spans, remaining) in zip(
        rows, brute_force_remove_repeats([row["text"] for row in rows], 200)
    ):
        size = len(row["text"].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (row["doc_id"], size, size - len(remaining), len(spans), digest)
        )
    assert collect_sorted_tuples(
        query_repeated_substrings(spark, data_dir("sf0.001"))
    ) == sorted(expected)
