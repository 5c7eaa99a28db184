import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tests.support import make_df, get_executed_plan, collect_sorted_tuples
from yardbook.llm.fingerprints import (
    LANES,
    combine_fingerprints,
    delete,
    fingerprint,
    from_hex,
    insert,
    estimate_similarity,
    to_hex,
)


def paragraph_multiset(text):
    lines = (line.strip(" \t\r") for line in (text or "").split("\n"))
    return tuple(sorted(line for line in lines if line))


def reference_lane_sums(text):
    """For each lane, sum the top 12 bits of every paragraph hash as a signed value forced odd."""
    sums = np.zeros(LANES, np.int64)
    for paragraph in paragraph_multiset(text):
        digest = hashlib.sha256(paragraph.encode()).hexdigest().encode()
        seeds = (
            xxh64_intdigest(lane.to_bytes(4, "little"), 42) for lane in range(LANES)
        )
        hashes = np.array([xxh64_intdigest(digest, seed) for seed in seeds], np.uint64)
        sums += hashes.view(np.int64) >> 52 | 1
    return sums


def test_lanes_and_similarity_match_reference_implementation(spark):
    other_text = "a\nb\nc\nb"
    texts = ["a", "b\n c \nd", "é\n\na\na", "x\ny"]
    fingerprint_col = fingerprint("text")
    result_df = documents(spark, enumerate(texts)).select(
        fingerprint_col,
        estimate_similarity(fingerprint_col, fingerprint(F.lit(other_text))),
    )
    for text, (lanes, similarity) in zip(texts, result_df.collect()):
        a = reference_lane_sums(text)
        b = reference_lane_sums(other_text)
        assert lanes == (a % 2**32).tolist()
        assert similarity == pytest.approx(
            max(a @ b / np.linalg.norm(a) / np.linalg.norm(b), 0)
        )


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\r\n\n a",
        "a\nb\na",
        "ab",
        "a\n" * 65_536,
        "x" * 2_000_000,
    ]
    texts += ["x" * 1_999_999 + "y", "a\nb"]
    fingerprints_df = documents(spark, enumerate(texts)).select(
        "doc_id", to_hex(fingerprint("text"))
    )
    actual = {
        (paragraph_multiset(texts[i]), hex_digest)
        for i, hex_digest in collect_sorted_tuples(fingerprints_df)
    }

    assert (
        len(actual)
        == len(dict(actual))
        == len({hex_digest for _, hex_digest in actual})
    )
    assert dict(actual)[()] == "0" * 8 * LANES
    assert not any(
        operator in get_executed_plan(fingerprints_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_incremental_insert_and_delete_match_full_recompute(spark):
    df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    df = df.select("text", from_hex(to_hex(fingerprint("text"))).alias("stored"))
    added_text = F.lit("one more\nand another")
    recomputed = fingerprint(F.concat_ws("\n", added_text, "text"))
    checks_df = df.select(
        insert("stored", added_text) == recomputed,
        delete(recomputed, added_text) == F.col("stored"),
    )
    assert set(collect_sorted_tuples(checks_df)) == {(True, True)}


def test_combined_fingerprint_matches_concatenated_text(spark):
    full_text = "\n".join(text or "" for text in reversed(EDGE_CASE_TEXTS))
    fingerprints_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        fingerprint("text", 8).alias("lanes")
    )
    assert fingerprints_df.agg(
        combine_fingerprints("lanes", 8) == fingerprint(F.lit(full_text), 8)
    ).first()[0]
    assert (
        fingerprints_df.limit(0).agg(combine_fingerprints("lanes", 8)).first()[0]
        == [0] * 8
    )


def test_similarity_approximates_paragraph_overlap(spark):
    rng = random.Random(1)
    lines = [random_text(rng, 5) for _ in range(40)]
    pairs = [
        ("\n".join(lines[:20]), "\n".join(lines[n : n + 20])) for n in (0, 5, 10, 20)
    ]
    pairs += [(None, ""), (None, "a")]
    rows = [dict(number=pair_id, a=a, b=b) for pair_id, (a, b) in enumerate(pairs)]
    fingerprints_df = make_df(
        spark, rows, "number int, a string, b string"
    ).withColumns({name: fingerprint(name, 1024) for name in "ab"})
    similarities = [
        value
        for _, value in collect_sorted_tuples(
            fingerprints_df.select("number", estimate_similarity("a", "b"))
        )
    ]
    assert (similarities[0], *similarities[4:]) == (1.0, 1.0, 0.0)
    assert all(
        abs(value - overlap) < 0.1
        for value, overlap in zip(similarities[1:4], (0.75, 0.5, 0))
    )
