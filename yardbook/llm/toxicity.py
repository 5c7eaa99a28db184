"""A toxicity classifier trained by weak supervision.

1. Lexicons are induced from a sample of labelled documents and added to the built-in voters.
2. The voters are applied to all documents, and Spark counts how often each vote pattern occurs.
3. A generative label model learns the voters' accuracies and correlations from those counts.
4. A sparse logistic regression on words, stems and patterns is fitted to the posterior labels,
   which lets it generalize to terms that no voter covers.

Near-duplicates with the same label or votes are counted once at every step (:mod:`families`).
Only the vote counts (at most 2**20 patterns) and the bounded samples' features are collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.batches import (
    make_batched_udf,
    binary_array,
    flatten_bytes,
    split_batches,
)
from yardbook.llm.corpus import held_out, materialize, text_or_empty
from yardbook.llm.families import select_family_representatives
from yardbook.llm.label_model import UNLABELLED, LabelModel, fit_label_model
from yardbook.llm.voters import (
    MAX_TERM_COUNT,
    MIN_GAIN,
    PATTERNS,
    Vocabulary,
    Voters,
    select_covering_terms,
    false_positive_cost,
    pattern_hits,
    extract_terms,
)
from yardbook.llm.words import Words
from yardbook.sources.journal import Journal
from yardbook.sources.tables import read_table

_MIN_ODDS_RATIO = 4
_NUM_ITERATIONS = 40
_L1_PENALTY = 1.0
_L2_PENALTY = 0.02
# Per-term counts in non-toxic texts, toxic texts and toxic texts with no selected term, plus the
# net gain. All are multiples of 0.5, so their floating-point sums do not depend on row order.
_TERM_SUMS = ("harmless", "toxic", "missed", "gain")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_features(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return each text's term counts, pattern hits and, last, log2(words / 128), at least 0."""
    words = Words(texts)
    log_length = np.log2(np.maximum(np.diff(words.offsets) / 128, 1)).astype(np.uint8)
    return np.column_stack([vocabulary.counts(words), pattern_hits(texts), log_length])


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier, with the label model's estimated voter accuracies for inspection."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float
    voter_accuracies: dict[str, float]

    def _score(self, texts: pa.Array) -> pa.Array:
        weighted_sums = (_extract_features(texts, self.vocabulary) * self.weights).sum(
            axis=1
        )
        return pa.array(_sigmoid(weighted_sums + self.bias))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null text is treated as empty."""
        return make_batched_udf(self._score, "double")(text_or_empty(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model as the latest version in the directory ``path``."""
        arrays = {
            "vocabulary": self.vocabulary.terms.tolist(),
            "weights": self.weights.tolist(),
        }
        Journal(spark, path).add(vars(self) | arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel | None:
        """Load the latest model from the directory ``path``, or return None if there is none."""
        if (stored := Journal(spark, path).latest()) is None:
            return None
        return cls(
            Vocabulary(stored.pop("vocabulary")),
            np.array(stored.pop("weights")),
            **stored,
        )


def _sum_terms(
    picked: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial ``_TERM_SUMS`` of each term's capped counts, one batch per input slice."""
    for batch in split_batches(batches, "text", 1 << 21):
        text_ids, terms = map(np.concatenate, zip(*extract_terms(Words(batch["text"]))))
        term_ids, terms = pd.factorize(terms)
        pair_keys, counts = np.unique(
            term_ids * len(batch) + text_ids, return_counts=True
        )
        term_ids, text_ids = np.divmod(pair_keys, len(batch))
        counts = np.minimum(counts, MAX_TERM_COUNT)
        hits = np.bincount(text_ids, counts * np.isin(terms, picked.terms)[term_ids])[
            text_ids
        ]
        toxic = counts * (batch["target"].to_numpy() >= 0.5)[text_ids]
        non_toxic = counts - toxic
        gain = np.clip(MAX_TERM_COUNT - hits, 0, toxic) - false_positive_cost(non_toxic)
        metrics = non_toxic, toxic, toxic * (hits == 0), gain
        sums = (np.bincount(term_ids, metric).astype(float) for metric in metrics)
        yield pa.record_batch([terms, *sums], ["term", *_TERM_SUMS])


def _rank_candidate_terms(
    sample: DataFrame, picked: Vocabulary, is_toxic: np.ndarray, is_covered: np.ndarray
) -> DataFrame:
    """Rank terms associated with toxicity by an upper bound on their ``gain`` given ``picked``.

    A term qualifies by its odds ratio on either all toxic texts or those with no selected term,
    since a heavily duplicated text raises the baseline odds beyond what other terms can exceed.
    """

    def exceeds_odds_ratio(count_col: str, mask: np.ndarray) -> Column:
        odds = float(mask.sum() / max((~is_toxic).sum(), 1))
        return F.col(count_col) > _MIN_ODDS_RATIO * odds * F.col("harmless")

    schema = ", ".join(["term bigint", *(f"{name} double" for name in _TERM_SUMS)])
    return (
        sample.mapInArrow(partial(_sum_terms, picked), schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _TERM_SUMS))
        .where(
            exceeds_odds_ratio("toxic", is_toxic)
            | exceeds_odds_ratio("missed", is_toxic & ~is_covered)
        )
        .where(F.col("gain") >= MIN_GAIN)
        .orderBy(F.desc("gain"), "term")
    )


def _collect_features(
    sample: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded sample's features and targets, sorted by value for determinism."""
    num_features = len(vocabulary.terms) + len(PATTERNS) + 1

    def featurize(texts: pa.Array) -> pa.Array:
        features = np.ascontiguousarray(_extract_features(texts, vocabulary))
        return binary_array(features, np.arange(len(texts) + 1) * num_features)

    rows = sample.select(
        make_batched_udf(featurize, "binary")("text").alias("features"), "target"
    )
    rows = rows.toArrow().sort_by([("features", "ascending"), ("target", "ascending")])
    features = flatten_bytes(rows["features"].combine_chunks())[0].reshape(
        -1, num_features
    )
    return features, rows["target"].to_numpy()


def _select_terms(
    sample: DataFrame, terms_per_pass: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return terms that cover the toxic texts, and whether each occurs in a non-toxic text.

    Each pass re-ranks all terms by marginal gain and collects the top unseen candidates. Selection
    pauses when an uncollected term could be better, and stops when no term has enough gain.
    """
    is_toxic = sample.select("target").toArrow()["target"].to_numpy() >= 0.5
    counts = np.zeros((len(is_toxic), 0), np.uint8)
    selected = pending = seen = np.zeros(0, np.int64)
    while True:
        ranked = _rank_candidate_terms(
            sample, Vocabulary(selected), is_toxic, counts.any(axis=1)
        )
        candidates = ranked.where(~F.col("term").isin(seen.tolist())).take(
            terms_per_pass
        )
        if not candidates and not len(pending):
            return selected, counts[~is_toxic].any(axis=0)
        new_terms = np.array([row.term for row in candidates], np.int64)
        seen = np.append(seen, new_terms)
        terms = np.append(selected, np.union1d(pending, new_terms))
        features, targets = _collect_features(sample, Vocabulary(terms))
        counts = features[:, : len(terms)]
        is_toxic = targets >= 0.5
        min_gain = (
            candidates[-1].gain if len(candidates) == terms_per_pass else MIN_GAIN
        )
        columns, gains = select_covering_terms(
            counts, is_toxic, min_gain, settled=len(selected)
        )
        selected = terms[columns]
        pending = terms[gains >= MIN_GAIN]
        counts = counts[:, columns]


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to soft targets by coordinate descent.

    Term and pattern weights are non-negative and the length weight is non-positive, so a text
    with no toxicity signal is never flagged for its length alone.
    """
    weights, bias = np.zeros(features.shape[1]), -2.0
    logits = np.full(len(targets), bias)
    nonzero_rows = [np.flatnonzero(column) for column in features.T]
    log_lengths = features[:, -1].astype(float)

    def update_coordinate(
        value: float, rows, inputs, penalty_grad: float, bounds: tuple[float, float]
    ) -> float:
        probs = _sigmoid(logits[rows])
        gradient = np.sum(inputs * (probs - targets[rows])) + penalty_grad
        hessian = np.sum(inputs**2 * probs * (1 - probs)) + 0.1
        new_value = float(np.clip(value - np.clip(gradient / hessian, -1, 1), *bounds))
        logits[rows] += (new_value - value) * inputs
        return new_value

    for _ in range(_NUM_ITERATIONS):
        for column, rows in enumerate(nonzero_rows[:-1]):
            inputs, penalty_grad = (
                features[rows, column].astype(float),
                _L1_PENALTY + _L2_PENALTY * weights[column],
            )
            weights[column] = update_coordinate(
                weights[column], rows, inputs, penalty_grad, (0, np.inf)
            )
        weights[-1] = update_coordinate(
            weights[-1], slice(None), log_lengths, weights[-1], (-0.5, 0)
        )
        bias = update_coordinate(
            bias, slice(None), 1.0, 0.1 * (bias + 2), (-np.inf, np.inf)
        )
    return weights, bias


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Sample up to ``size`` ids by hash, keeping one text per duplicate family and ``target``."""
    sampled_labels = (
        labels.select(
            "doc_id", (F.col("toxic").cast("double") > 0).cast("double").alias("target")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("target").alias("target"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(size)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    joined = texts.join(F.broadcast(materialize(sampled_labels)), "doc_id")
    unique_docs = joined.groupBy("doc_id", "target").agg(F.min("text").alias("text"))
    unique_texts = materialize(
        unique_docs.groupBy("text").agg(F.max("target").alias("target"))
    )
    representatives = select_family_representatives(unique_texts, ["target"]).select(
        "text_hash"
    )
    return materialize(
        unique_texts.join(
            representatives, F.xxhash64("text") == F.col("text_hash"), "semi"
        )
    )


def _compute_family_votes(documents: DataFrame, voters: Voters) -> DataFrame:
    """Vote on all documents and keep one ``text_hash`` per duplicate family and ``pattern``."""
    texts = documents.select(text_or_empty().alias("text"))
    with_votes = texts.withColumn(
        "pattern", make_batched_udf(voters.vote, "bigint")("text")
    )
    return materialize(select_family_representatives(with_votes, ["pattern"]))


def _sample_family_texts(
    documents: DataFrame, families: DataFrame, size: int
) -> DataFrame:
    """Sample up to ``size`` family representatives by hash and return their texts."""
    texts = documents.select(text_or_empty().alias("text"))
    sampled_hashes = materialize(
        families.select("text_hash").orderBy("text_hash").limit(size)
    )
    join_condition = F.xxhash64("text") == F.col("text_hash")
    return texts.join(F.broadcast(sampled_hashes), join_condition, "semi").distinct()


def _train_label_model(
    families: DataFrame, labelled: DataFrame, voters: Voters
) -> LabelModel:
    vote_udf = make_batched_udf(voters.vote, "bigint")
    corpus_votes = families.select("pattern", F.lit(UNLABELLED).alias("label"))
    labelled_votes = labelled.select(
        vote_udf("text").alias("pattern"), F.col("target").cast("int")
    )
    vote_counts = (
        corpus_votes.union(labelled_votes).groupBy("pattern", "label").count().toArrow()
    )
    vote_counts = vote_counts.sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in vote_counts.columns)
    votes = Voters.unpack(patterns)
    return fit_label_model(
        votes, counts, labels, first_guess=1 - 0.3 ** votes.sum(axis=1)
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    terms_per_pass: int = 500,
) -> ToxicityModel:
    """Train on all ``documents`` and on ``labels`` (``doc_id``, ``toxic``), which may be empty.

    Lexicons are induced from at most ``max_documents`` labelled documents. The classifier is
    fitted on those and on at most as many distinct texts with posterior labels. Both steps select
    from all terms in their texts, collected ``terms_per_pass`` at a time, until none adds enough
    coverage. The label model uses the votes on every document. Exact and near-duplicates count
    once unless their labels or votes differ, so duplicating a page does not bias the model.

    Labels with a null or with no matching document are ignored, and conflicting labels resolve to
    toxic. If documents share a labelled id, the label applies to the text that sorts first. Other
    columns of either table are ignored.
    """
    labelled = _sample_labelled_texts(documents, labels, max_documents)
    learned_terms, is_ambiguous = _select_terms(labelled, terms_per_pass)
    voters = Voters(learned_terms, learned_terms[~is_ambiguous])
    families = _compute_family_votes(documents, voters)
    label_model = _train_label_model(families, labelled, voters)

    def predict_posterior(texts: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(Voters.unpack(voters.vote(texts).to_numpy()))
        )

    pseudo_labelled = _sample_family_texts(documents, families, max_documents).join(
        labelled, "text", "anti"
    )
    pseudo_labelled = pseudo_labelled.withColumn(
        "target", make_batched_udf(predict_posterior, "double")("text")
    )
    sample = materialize(pseudo_labelled).unionByName(labelled)
    selected_terms, _ = _select_terms(sample, terms_per_pass)
    terms = pd.unique(np.concatenate([selected_terms, voters.vocabulary.terms]))
    weights, bias = _fit_logistic_regression(
        *_collect_features(sample, Vocabulary(terms))
    )
    unused_indices = np.flatnonzero(weights[: len(terms)] == 0)
    vocabulary = Vocabulary(np.delete(terms, unused_indices))
    accuracies = dict(zip(Voters.names, label_model.accuracies.tolist()))
    return ToxicityModel(
        vocabulary, np.delete(weights, unused_indices), bias, accuracies
    )


def query_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the 20% holdout's labels."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    score = train_toxicity_model(documents, labels).score()
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
