"""Test operators whose tasks open files directly, with all scratch space on mounted storage."""

import random

import pytest

from tests.llm.texts import documents, random_text
from tests.support import make_df, collect_sorted_tuples
from yardbook.llm.corpus import get_tokenizer_path
from yardbook.llm.decontamination import find_contamination
from yardbook.llm.repeats import query_repeated_substrings
from yardbook.llm.token_files import TOKENIZER_FILE, read_token_files, write_token_files
from yardbook.sources import scratch


@pytest.fixture(autouse=True)
def mounted_scratch_space(mounted, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_root", lambda spark: f"{mounted}/scratch")


def test_token_files_round_trip(spark, mounted):
    output_dir = f"{mounted}/tokens"
    write_token_files(
        documents(spark, enumerate("abc")),
        output_dir,
        get_tokenizer_path(TOKENIZER_FILE),
    )
    assert collect_sorted_tuples(
        read_token_files(spark, output_dir), "doc_id", "start"
    ) == [(0, 0), (1, 2), (2, 4)]


def test_detects_benchmark_contamination(spark):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 30)
    df = documents(
        spark,
        enumerate([random_text(rng, 80), f"{random_text(rng, 40)} {benchmark_text}"]),
    )
    benchmark_df = make_df(
        spark, [{"item_id": 7, "text": benchmark_text}], "item_id bigint, text string"
    )
    result_df = find_contamination(df, benchmark_df)
    assert collect_sorted_tuples(result_df, "doc_id", "contaminated") == [
        (0, False),
        (1, True),
    ]


def test_removes_repeated_substrings(spark, mounted):
    passage = random_text(random.Random(2), 100, "abcdefgh")
    df = documents(spark, enumerate([f"1{passage}2", f"34{passage}56", "alone"]))
    df.write.parquet(f"{mounted}/documents.parquet")
    removed = collect_sorted_tuples(
        query_repeated_substrings(spark, mounted), "doc_id", "n_removed"
    )
    assert removed == [(0, len(passage)), (1, len(passage)), (2, 0)]
