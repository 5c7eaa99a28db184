import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tests.support import data_dir, load, collect_sorted_tuples
from yardbook.llm import simple8b, token_files, tokenizing
from yardbook.llm.corpus import get_tokenizer_path
from yardbook.llm.token_files import (
    TOKENIZER_FILE,
    query_token_files,
    read_frames,
    read_token_files,
    write_token_files,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))

    def encode_to_bytes(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 2], "<u4").tobytes()

    return encode_to_bytes


def reference_unpack(packed):
    escaped = iter(packed.escaped.tolist())
    for word in packed.words.tolist():
        count = simple8b.COUNTS[word >> 60]
        bits = simple8b.BITS[word >> 60]
        for slot in range(count):
            value = word >> (slot * bits) & (2**bits - 1)
            yield value - 1 if value else next(escaped)


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.tuples(st.integers(0, 32), st.integers(1, 400)), max_size=6))
def test_packing_round_trips_in_full_and_by_block(segments):
    rng = np.random.default_rng(0)
    ids = np.array(
        [i for bits, n in segments for i in rng.integers(2**bits, size=n)], np.uint32
    )
    packed = simple8b.pack(ids)
    assert (
        simple8b.unpack(packed).tolist()
        == list(reference_unpack(packed))
        == ids.tolist()
    )
    for block, start in enumerate(range(0, len(ids), simple8b.BLOCK_IDS)):
        block_ids = ids[start : start + simple8b.BLOCK_IDS]
        assert simple8b.unpack(packed, block, block + 1).tolist() == block_ids.tolist()


def test_rare_large_ids_are_escaped_without_adding_packed_words():
    ids = np.full(2560, 5, np.uint32)
    baseline = simple8b.pack(ids)
    ids[::200] = 2**32 - 1
    packed = simple8b.pack(ids)
    assert (len(packed.escaped), len(packed.words)) == (13, len(baseline.words))
    assert simple8b.unpack(packed).tolist() == ids.tolist()


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 20_000)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = tokenizing.TextEncoder(tokenizer.to_str())
    parts = [*"aAsΣİ1'.! \t\n\r\x0b\x0c\x1c\x85\xa0́ ", "'ll", "<|endoftext|>"]
    parts += ["<|ENDOFTEXT|>", " É", "ß?", ", "]
    assert encoder.by_word == (name == TOKENIZER_FILE)
    for _ in range(4):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(200)]
        expected = [
            e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_token_files_store_edge_case_rows_in_doc_id_order(spark, tmp_path, encode):
    rng = random.Random(2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, random_text(rng, 90_000)),
        (2**62, "x" * 20_000),
        (None, "no id"),
    ]
    rows += [(3, "again"), (3, "again")]
    rng.shuffle(rows)
    output_dir = tmp_path / "tokens é"
    write_token_files(
        documents(spark, rows), str(output_dir), get_tokenizer_path(TOKENIZER_FILE)
    )
    actual = collect_sorted_tuples(
        read_token_files(spark, str(output_dir)), "start", "n_tokens", "doc_id", "ids"
    )

    assert Counter(row[2:] for row in actual) == Counter(
        (i, encode(text)) for i, text in rows
    )
    assert [row[2] for row in actual] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row[0] for row in actual] == [
        0,
        *np.cumsum([row[1] for row in actual])[:-1],
    ]
    stored_bytes = b""
    for shard in sorted(output_dir.glob("*.s8b")):
        with shard.open("rb") as stream:
            stored_bytes += b"".join(
                simple8b.unpack(frame[2]).tobytes() for frame in read_frames(stream)
            )
    assert stored_bytes == b"".join(row[3] for row in actual)
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows), str(output_dir), get_tokenizer_path(TOKENIZER_FILE)
        )


def test_failed_task_attempt_output_is_excluded_from_corpus(
    spark, tmp_path, monkeypatch
):
    def fail_on_first_attempt(*frame, write=token_files._write_frame):
        write(*frame)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    monkeypatch.setattr(token_files, "_write_frame", fail_on_first_attempt)
    docs_df = documents(spark, enumerate("abc"))
    write_token_files(docs_df, str(tmp_path), get_tokenizer_path(TOKENIZER_FILE))
    assert any(tmp_path.glob(".shard-*"))
    doc_offsets = collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "doc_id", "start"
    )
    assert doc_offsets == [(0, 0), (1, 2), (2, 4)]


def test_start_offsets_accumulate_across_many_shards(spark):
    shard_numbers = range(0, 30_000, 3)
    shards_df = spark.range(0, 30_000, 3).selectExpr(
        "id AS number",
        "format_string('%08d', id) AS file",
        "1L AS n_documents",
        "id + 1 AS n_ids",
    )
    offsets = [
        start
        for _, start in collect_sorted_tuples(
            token_files._build_manifest(shards_df), "file", "start"
        )
    ]
    assert offsets == [0, *np.cumsum([number + 1 for number in shard_numbers])[:-1]]


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(TOKENIZER_FILE)
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_query_matches_the_tokenizer(spark, encode):
    expected, start = [], 0
    for row in sorted(
        load(data_dir("sf0.001"), "documents"), key=lambda row: row["doc_id"]
    ):
        ids = encode(row["text"])
        expected.append((row["doc_id"], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert (
        collect_sorted_tuples(query_token_files(spark, data_dir("sf0.001"))) == expected
    )
