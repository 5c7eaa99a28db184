# The abusive texts in this file are synthetic test data.
import math
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tests.support import data_dir, collect_dicts, make_df, load, collect_sorted_tuples
from yardbook.llm.families import select_family_representatives
from yardbook.llm.label_model import UNLABELLED, LabelModel, fit_label_model
from yardbook.llm.toxicity import (
    ToxicityModel,
    query_toxicity_scores,
    train_toxicity_model,
)
from yardbook.llm.voters import PATTERNS, STEM_LENGTHS, Vocabulary
from yardbook.llm.words import Words


def labels(spark, rows):
    rows = [
        {"doc_id": doc_id, "toxic": toxic, "text": "extra"} for doc_id, toxic in rows
    ]
    return make_df(spark, rows, "doc_id bigint, toxic int, text string")


def scores(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score())
    return [score for _, score in collect_sorted_tuples(scored_df)]


def test_label_model_recovers_rates_and_voter_correlation_without_labels():
    rng = np.random.default_rng(1)
    rates = np.array([[0.02, 0.05, 0.1, 0.03, 0.3], [0.7, 0.6, 0.8, 0.5, 0.3]])
    true_labels = (rng.random(60_000) < 0.2).astype(int)
    votes = rng.random((len(true_labels), 5)) < rates[true_labels]
    correlated_votes = votes[:, 2] ^ (rng.random(len(true_labels)) < 0.02)
    patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]) * 1, axis=0, return_counts=True
    )
    unlabelled = np.full(len(counts), UNLABELLED)
    model = fit_label_model(
        patterns, counts, unlabelled, 1 - 0.5 ** patterns[:, :4].sum(axis=1)
    )

    assert model.prevalence == pytest.approx(0.2, abs=0.03)
    assert model.rates[:, :5] == pytest.approx(rates, abs=0.06)
    assert model.accuracies[0] > 0.8 > 0.3 > model.accuracies[4]
    assert model.correlations[0, 2, 5] > 0.8 > 0.1 > abs(model.correlations[0, 0, 4])
    p_correlated, p_independent = model.posterior(
        np.array([[0, 0, 1, 0, 0, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert p_correlated < 0.5 < p_independent


def test_posteriors_match_bayes_rule_on_true_distribution():
    def joint_probability(votes, prior, first_rate, second_rate, conditional_rates):
        """Return P(class, votes). The first voter is independent; the third depends on the second."""
        rates = first_rate, second_rate, conditional_rates[votes[1]]
        return prior * math.prod(
            rate if vote else 1 - rate for vote, rate in zip(votes, rates)
        )

    patterns = np.array(list(product((0, 1), repeat=3)))
    p_benign = np.array(
        [joint_probability(votes, 0.7, 0.1, 0.2, (0.05, 0.9)) for votes in patterns]
    )
    p_toxic = np.array(
        [joint_probability(votes, 0.3, 0.6, 0.5, (0.2, 0.95)) for votes in patterns]
    )
    model = LabelModel._from_counts(patterns, 1e9 * p_benign, 1e9 * p_toxic)
    assert model.posterior(patterns) == pytest.approx(
        p_toxic / (p_toxic + p_benign), abs=1e-6
    )


def test_scores_match_reference_sum_over_words_stems_and_patterns():
    def extract_terms(text):
        for word in set(re.findall(r"[^\W_]+", text.lower())):
            yield word, 0
            yield from (
                (word[:size], size) for size in STEM_LENGTHS if len(word) >= size
            )

    rng = random.Random(6)
    texts = [random_text(rng, count, "abéD") for count in (0, 1, 30, 700)] + [
        "Shut up, STOP NOW!"
    ]
    term_weights = {
        term: rng.uniform(0, 0.05) for term in sorted(set(extract_terms(texts[2])))
    }
    hashes = (
        Words(pa.array([token for token, _ in term_weights])).hashes().view(np.int64)
    )
    weights = np.array([*term_weights.values(), *[1.5] * len(PATTERNS), -0.5])
    model = ToxicityModel(
        Vocabulary(hashes + [size for _, size in term_weights]), weights, -3, {}
    )

    for text, actual in zip(texts, model._score(pa.array(texts)).to_pylist()):
        margin = sum(
            term_weights.get(term, 0) * min(n, 3)
            for term, n in Counter(extract_terms(text)).items()
        )
        margin += sum(1.5 for pattern in PATTERNS.values() if re.search(pattern, text))
        margin -= 3 + 0.5 * int(math.log2(max(len(text.split()) / 128, 1)))
        assert actual == pytest.approx(1 / (1 + math.exp(-margin)))


def test_learns_new_abusive_terms_from_noisy_labels(spark):
    rng = random.Random(1)

    def make_toxic_text(length):
        return f"{random_text(rng, length)} Zorv{random_text(rng, 1)}, zorv{random_text(rng, 1)} zorv{random_text(rng, 1)}!"

    rows = [
        (i, make_toxic_text(30) if i % 8 == 0 else random_text(rng, 33))
        for i in range(300)
    ]
    rows += [rows[0], (None, "no id"), *enumerate(EDGE_CASE_TEXTS, start=1)]
    label_rows = [(i, int(i % 8 == 0)) for i in range(100)] + [
        (0, 0),
        (1, 0),
        (None, 1),
        (200, None),
    ]
    model = train_toxicity_model(
        documents(spark, rows), labels(spark, [*label_rows, (999, 1)]), 80
    )

    assert (
        min(scores(spark, model, [make_toxic_text(10), make_toxic_text(100_000)])) > 0.5
    )
    benign_scores = scores(spark, model, [*EDGE_CASE_TEXTS, random_text(rng, 2000)])
    assert (
        benign_scores[0] == benign_scores[1]
        and 0 <= min(benign_scores)
        and max(benign_scores) < 0.5
    )


def test_near_duplicates_of_long_toxic_text_do_not_degrade_recall(spark):
    rng = random.Random(3)
    stem_by_alphabet = {
        "abcdefgh": "zorv",
        "ijklmnop": "wuxy",
        "αβγδεζηθ": "ψωχφ",
        "абвгдежз": "щыэю",
    }

    def make_toxic_text(alphabet, length=20, num_insults=3):
        insults = [
            stem_by_alphabet[alphabet] + random_text(rng, 1, alphabet)
            for _ in range(num_insults)
        ]
        return " ".join([random_text(rng, length, alphabet), *insults])

    base_text = make_toxic_text("abcdefgh", 400, num_insults=1)
    train_rows = [
        (make_toxic_text(alphabet), 1)
        for alphabet in stem_by_alphabet
        for _ in range(10)
    ]
    train_rows += [
        (random_text(rng, 23, alphabet), 0)
        for alphabet in stem_by_alphabet
        for _ in range(90)
    ]
    train_rows += [(f"{base_text} {i}", 1) for i in range(len(train_rows) // 2)]
    texts, toxic = zip(*train_rows)
    train_dfs = documents(spark, enumerate(texts)), labels(spark, enumerate(toxic))
    model = train_toxicity_model(*train_dfs)

    held_out_texts = [
        make_toxic_text(alphabet) for alphabet in stem_by_alphabet for _ in range(20)
    ]
    held_out_texts += [
        random_text(rng, 23, alphabet)
        for alphabet in stem_by_alphabet
        for _ in range(20)
    ]
    flagged = (
        np.reshape(scores(spark, model, held_out_texts), (2, len(stem_by_alphabet), -1))
        >= 0.5
    )
    recall, false_positive_rate = flagged.mean(axis=2)
    assert recall.min() >= 0.95 and false_positive_rate.max() <= 0.05


def test_near_duplicate_family_has_one_representative_per_label(spark):
    rng = random.Random(4)
    base_text = random_text(rng, 300)
    other_texts = [random_text(rng, 40) for _ in range(50)]
    rows = [(f"{base_text} {i}", i % 2) for i in range(600)]
    rows += [(text, 2) for text in other_texts * 2] + [("", 3), (" \n", 3)]
    df = make_df(
        spark, [{"text": t, "label": n} for t, n in rows], "text string, label int"
    )
    representatives = collect_sorted_tuples(
        select_family_representatives(df, ["label"]), "label"
    )
    assert Counter(label for (label,) in representatives) == {
        0: 1,
        1: 1,
        2: len(other_texts),
        3: 1,
    }


def test_additional_near_duplicates_do_not_change_model(spark):
    rng = random.Random(5)
    train_rows = [
        (
            f"{random_text(rng, 20)} zorv{random_text(rng, 1)} zorv{random_text(rng, 1)}",
            1,
        )
        for _ in range(12)
    ]
    train_rows += [(random_text(rng, 22), 0) for _ in range(100)]
    base_text = f"{random_text(rng, 400)} you idiot"

    def train_with_duplicates(num_copies):
        texts, toxic = zip(
            *train_rows, *((f"{base_text} {i}", 1) for i in range(num_copies))
        )
        train_dfs = documents(spark, enumerate(texts)), labels(spark, enumerate(toxic))
        return train_toxicity_model(*train_dfs)

    baseline_model = train_with_duplicates(1)
    duplicates_model = train_with_duplicates(500)
    texts = [base_text, *(text for text, _ in train_rows)]
    assert duplicates_model.voter_accuracies == pytest.approx(
        baseline_model.voter_accuracies
    )
    assert scores(spark, duplicates_model, texts) == pytest.approx(
        scores(spark, baseline_model, texts)
    )


def test_built_in_voters_detect_toxicity_without_labels(spark, tmp_path):
    rng = random.Random(2)
    toxic_phrases = ["you idiot", "stupid", "scum", "shut up", "bullshit"]
    texts = [random_text(rng, 20) for _ in range(200)]
    texts += [
        f"{random_text(rng, 20)} {' '.join(rng.sample(toxic_phrases, 3))} zorv"
        for _ in range(40)
    ]
    model = train_toxicity_model(documents(spark, enumerate(texts)), labels(spark, []))
    toxicity_scores = scores(spark, model, texts)
    assert max(toxicity_scores[:200]) < 0.5 < min(toxicity_scores[200:])
    assert model.voter_accuracies["insults"] > 0.9

    model.save(spark, tmp_path)
    assert scores(spark, ToxicityModel.load(spark, tmp_path), texts) == toxicity_scores


def test_model_trained_on_empty_input_flags_nothing(spark):
    model = train_toxicity_model(documents(spark, []), labels(spark, []))
    assert 0 < max(scores(spark, model, EDGE_CASE_TEXTS)) < 0.5


def test_query_is_accurate_on_held_out_labels(spark):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in load(data_dir("sf0.1"), "labels")
    }
    rows = collect_dicts(query_toxicity_scores(spark, data_dir("sf0.1")))
    assert len(rows) == 10_000
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0) for r in rows
    )
    held_out_rows = [r for r in rows if r["held_out"] and r["doc_id"] in true_labels]
    predicted, toxic = np.array(
        [(r["predicted"], true_labels[r["doc_id"]]) for r in held_out_rows]
    ).T
    assert 2 * (predicted & toxic).sum() / (predicted.sum() + toxic.sum()) > 0.95
