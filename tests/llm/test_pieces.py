import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tests.support import data_dir, collect_dicts, collect_sorted_tuples
from yardbook.llm import pieces
from yardbook.llm.corpus import get_tokenizer_path
from yardbook.llm.pieces import (
    MODEL_FILE,
    PieceModel,
    encode_documents,
    query_sampled_pieces,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(get_tokenizer_path(MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(MODEL_FILE)
    )


def segmentations(text, processor):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                (piece_id, *rest) for rest in segmentations(text[end:], processor)
            )


def test_decoding_is_lossless_and_matches_sentencepiece(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 5000,
        "é" * 3001,
        random_text(random.Random(1), 100_000),
    ]
    df = documents(spark, [*enumerate(texts), (None, "no id"), (None, "no id")])
    encoded_df = df.select(
        "text", model.encode("text", "doc_id", alpha=0.2).alias("ids")
    )
    rows = collect_dicts(encoded_df.withColumn("decoded", model.decode("ids")))
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row["decoded"] == library.decode(row["ids"]) == (row["text"] or "")


@pytest.mark.parametrize("alpha", [0.0, 0.3])
def test_segmentations_are_sampled_in_proportion_to_weight(
    spark, model, library, alpha
):
    paths = list(segmentations("▁réal▁in", library))
    weights = np.exp(
        [alpha * model.log_probabilities[list(path)].sum() for path in paths]
    )
    df = documents(spark, ((doc_id, "réal in") for doc_id in range(20_000)))
    observed = Counter(
        tuple(row["piece_ids"])
        for row in collect_dicts(encode_documents(df, model, alpha))
    )

    expected = 20_000 * weights / weights.sum()
    assert observed.keys() <= set(paths) and len(paths) > 20
    assert all(
        abs(observed[path] - n) < 4.5 * n**0.5 + 2 for path, n in zip(paths, expected)
    )


def test_sampling_depends_only_on_text_key_and_seed(spark, model):
    rng = random.Random(2)
    rows = [(doc_id, random_text(rng, 80)) for doc_id in range(30)]

    def sample_piece_ids(df, seed):
        encoded = collect_dicts(encode_documents(df, model, seed=seed))
        return {row["doc_id"]: tuple(row["piece_ids"]) for row in encoded}

    baseline = sample_piece_ids(documents(spark, rows), seed=0)
    assert (
        sample_piece_ids(documents(spark, rows[::-2]).repartition(3), seed=0).items()
        <= baseline.items()
    )
    assert (
        not sample_piece_ids(documents(spark, rows), seed=1).items() & baseline.items()
    )


def test_long_word_is_sampled_from_full_lattice(model, monkeypatch):
    texts = pa.array([" " + "-" * 2600, " " + "ing" * 800 + " é"] * 40)
    seeds = pa.array(np.arange(80) << 40)
    samples = model._sample(texts, seeds, 0.5).to_pylist()
    monkeypatch.setattr(pieces, "_LOCKSTEP_BYTES", 10**9)
    assert model._sample(texts, seeds, 0.5).to_pylist() == samples

    lengths = np.array([len(surface) for surface in model.surfaces.to_pylist()])
    boundary_counts = Counter(
        end for ids in samples[::2] for end in lengths[ids].cumsum()[:-1]
    )
    assert max(count for end, count in boundary_counts.items() if 50 < end < 2550) < 20


def test_null_and_control_ids_decode_to_empty_string(spark, model):
    df = spark.sql(
        "SELECT * FROM VALUES (array(1, NULL, 2)), (NULL), (array()) AS t(ids)"
    )
    assert collect_sorted_tuples(df.select(model.decode("ids"))) == [("",)] * 3
    assert encode_documents(documents(spark, []), model).collect() == []


def test_query_round_trips_every_document(spark):
    assert (
        collect_sorted_tuples(
            query_sampled_pieces(spark, data_dir("sf0.001")), "lossless"
        )
        == [(True,)] * 200
    )
