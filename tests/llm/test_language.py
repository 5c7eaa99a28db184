import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tests.support import data_dir, collect_dicts, load, collect_sorted_tuples
from yardbook.llm import gru, language
from yardbook.llm.language import (
    LanguageModel,
    filter_by_language,
    query_document_languages,
    train_language_model,
)
from yardbook.sources.journal import Journal

LETTERS = {"even": "abcdefé", "odd": "defghijü"}


def make_labelled_documents(spark, count):
    rng = random.Random(1)
    rows = [
        (i, random_text(rng, 20, LETTERS["odd" if i % 2 else "even"]))
        for i in range(count)
    ]
    lang = F.when(F.col("doc_id") % 2 == 1, "odd").when(
        F.col("doc_id") % 2 == 0, "even"
    )
    return documents(spark, [*rows, (0, None), (1, ""), (None, "abc")]).withColumn(
        "lang", lang
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_labelled_documents(spark, 60), units=4, steps=30)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.Network(*(w.astype(float) for w in gru.init_network(3, 4, rng)))
    windows = rng.integers(0, 5, (4, 7))
    labels = np.array([0, 1, 2, 1])
    windows[1, 4:] = gru.PADDING

    def loss(perturbed_network):
        label_probs = gru.predict_windows(perturbed_network, windows)[
            :, labels, np.arange(4)
        ]
        return -np.log(label_probs[windows.T != gru.PADDING]).mean()

    for name, gradient in (
        gru.compute_gradients(network, windows, labels)._asdict().items()
    ):
        delta, weights = 1e-6 * rng.normal(size=gradient.shape), getattr(network, name)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: weights + d})) for d in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def reference_probabilities(network, symbols):
    """Return per-byte language probabilities from a sequential bidirectional GRU pass."""

    def softsign(values):
        return values / (1 + abs(values))

    logits = np.tile(network.bias.T, (len(symbols), 1)).astype(float)
    for direction, positions in enumerate(
        (range(len(symbols)), range(len(symbols))[::-1])
    ):
        inputs = network.inputs[:, 257 * direction :].astype(float)
        state = np.zeros(inputs.shape[2])
        for pos in positions:
            input_proj = inputs[:, symbols[pos]]
            hidden_proj = state @ network.recurrent[:, direction]
            update, reset = (softsign(input_proj[:2] + hidden_proj[:2]) + 1) / 2
            state = state + update * (
                softsign(input_proj[2] + reset * hidden_proj[2]) - state
            )
            logits[pos] += network.readout[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


@pytest.mark.parametrize("lanes", [1, 7, 512])
@pytest.mark.parametrize("memory", [0, 300])
def test_parallel_lanes_match_sequential_pass_for_short_and_long_memory(lanes, memory):
    rng = np.random.default_rng(2)
    network = gru.init_network(6, 4, rng)
    symbols = rng.integers(0, 256, 1500)
    network.inputs[0] -= memory
    actual = np.hstack(list(gru.predict_sequence(network, symbols, lanes)))
    assert actual.T == pytest.approx(
        reference_probabilities(network, symbols), abs=1e-5
    )


def test_scores_match_weighted_mean_of_reference_probabilities(model):
    rng = random.Random(5)
    texts = [random_text(rng, count, "abcdefghijéü") for count in (300, 1, 40, 2, 150)]
    for text, actual in zip(texts, model._pooled(pa.array(texts))):
        probs = reference_probabilities(model.network, list(text.encode()))
        expected = np.average(probs, axis=0, weights=probs.var(axis=1) + 1e-6)
        assert actual == pytest.approx(expected, abs=1e-4)


def test_tie_resolves_to_first_language(model):
    assert model._identify(pa.array(["я"])).to_pylist() == [
        {"lang": "even", "score": 0.5}
    ]


def test_window_sampling_ignores_duplicates_and_covers_full_text(spark):
    df = make_labelled_documents(spark, 400).select("lang", "text")
    duplicates_df = df.limit(1).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    base_sample, sample_with_duplicates = (
        language._sample_training_windows(input_df, 100, 500, 8)
        for input_df in (df, df.union(duplicates_df.drop("copy")))
    )
    assert base_sample.equals(sample_with_duplicates) and 70 < len(base_sample) <= 100

    long_text_df = documents(
        spark, [(1, "".join(letter * 5000 for letter in "abcdefgh"))]
    )
    sample = language._sample_training_windows(
        long_text_df.withColumn("lang", F.lit("xx")), 100, 500, 8
    )
    assert set(sample["windows"][0].as_py()) == set(b"abcdefgh\0")


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(2)
    mixed_text = f"{random_text(rng, 20_000, LETTERS['even'])} {random_text(rng, 60_000, LETTERS['odd'])}"
    ((prediction,),) = (
        documents(spark, [(1, mixed_text)]).select(model.identify()).collect()
    )
    assert prediction.lang == "odd" and 0.6 < prediction.score < 0.85


def test_prediction_is_robust_to_shared_boilerplate(spark):
    boilerplate = " xy zw" * 30
    train_df = make_labelled_documents(spark, 200).withColumn(
        "text", F.concat("text", F.lit(boilerplate))
    )
    model = train_language_model(train_df, units=4, steps=80)
    rng = random.Random(3)
    texts = [
        random_text(rng, 30, letters) + boilerplate * 10 for letters in LETTERS.values()
    ]
    rows = documents(spark, enumerate(texts)).select(model.identify()).collect()
    assert [
        prediction.lang for (prediction,) in rows if prediction.score > 0.8
    ] == list(LETTERS)


def test_filter_drops_text_mostly_in_unknown_script(spark, model):
    rng = random.Random(4)
    known = random_text(rng, 10, LETTERS["odd"])
    unknown = random_text(rng, 200, "бвгдзиклмн")
    df = documents(
        spark, enumerate([known, f"{known} я", f"{unknown} {known}", unknown])
    )
    assert collect_sorted_tuples(
        filter_by_language(df, model, min_score=0.6), "doc_id"
    ) == [(0,), (1,)]


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "abc"), (None, "abc")])
    expected_count = 0
    for text, prediction in df.select("text", model.identify()).collect():
        has_letter = any(character.isalpha() for character in text or "")
        expected_count += has_letter
        assert (
            (prediction.lang in LETTERS and prediction.score >= 0.5)
            if has_letter
            else prediction == ("und", 0)
        )
    filtered_df = filter_by_language(df, model)
    assert (filtered_df.columns, filtered_df.count()) == (df.columns, expected_count)
    assert filter_by_language(df.filter("text = 'abc'"), model, ["odd"]).count() == 0


def test_model_is_unchanged_by_repartitioning_and_save_load(spark, model, tmp_path):
    repartitioned_df = make_labelled_documents(spark, 60).repartition(5)
    train_language_model(repartitioned_df, units=4, steps=30).save(spark, tmp_path)
    reloaded = LanguageModel.load(spark, tmp_path)
    assert (reloaded.languages, reloaded.alphabet) == (model.languages, model.alphabet)
    assert all(np.array_equal(a, b) for a, b in zip(reloaded.network, model.network))


def test_load_rejects_weights_for_incompatible_gru_gates(spark, tmp_path):
    Journal(spark, tmp_path).add({"languages": ["even"], "weights": []})
    with pytest.raises(ValueError, match="other gates"):
        LanguageModel.load(spark, tmp_path)


def test_untrained_model_predicts_undetermined(spark):
    untrained = train_language_model(make_labelled_documents(spark, 0).limit(0))
    predictions_df = documents(spark, [(1, "abc")]).select(untrained.identify()["lang"])
    assert collect_sorted_tuples(predictions_df) == [("und",)]
    filtered_df = filter_by_language(
        documents(spark, [(1, "abc"), (2, "12"), (3, None)]), untrained
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(1,)]


def test_query_is_accurate_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in load(data_dir("sf0.01"), "documents")
    }
    rows = collect_dicts(query_document_languages(spark, data_dir("sf0.01")))
    assert len(rows) == len(labels)
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0) for r in rows
    )
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        > 0.98
    )
