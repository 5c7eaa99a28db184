"""Language identification with a bidirectional recurrent network over bytes.

Each text is lower-cased and processed in full, once in each direction. The network classifies every
byte, and the document's probabilities are a weighted mean over all its bytes. Scoring is map-only;
only the windows sampled for training are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm import gru
from yardbook.llm.batches import (
    make_batched_udf,
    binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    expand_ranges,
)
from yardbook.llm.corpus import hash_fraction, held_out, text_or_empty
from yardbook.sources.frames import create_local_dataframe
from yardbook.sources.journal import Journal
from yardbook.sources.tables import read_table

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER_PATTERN = r"\p{L}"
_MIN_WEIGHT = 1e-6
_BATCH_SIZE = 96


@dataclass(frozen=True)
class LanguageModel:
    """A network, the ``languages`` it predicts and the ``alphabet`` of bytes seen in training."""

    languages: tuple[str, ...]
    network: gru.Network | None
    alphabet: tuple[int, ...] = ()

    def _evidence(self, probs: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Weight each byte's language probabilities for pooling.

        A byte is weighted by the variance of its probabilities, so numbers, markup and boilerplate
        common to all languages have little effect. A byte outside the alphabet gets the weight of a
        fully confident prediction and a uniform distribution, so an unknown script lowers the score.
        """
        n_languages = len(self.languages)
        is_known = np.isin(symbols, [*self.alphabet, gru.PADDING])
        probs *= probs.var(axis=0) + _MIN_WEIGHT
        probs[:, ~is_known] = (
            (n_languages - 1) / n_languages**2 + _MIN_WEIGHT
        ) / n_languages
        return probs

    def _pooled(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        sequence = np.insert(data.astype(np.int16), offsets, gru.PADDING)
        text_starts = offsets[:-1] + np.arange(len(texts))
        sums = np.zeros((len(texts), len(self.languages)))
        start = 0
        for probs in gru.predict_sequence(self.network, sequence) if len(texts) else ():
            end = start + probs.shape[1]
            rows = slice(
                np.searchsorted(text_starts, start, "right") - 1,
                np.searchsorted(text_starts, end),
            )
            weighted_probs = self._evidence(probs, sequence[start:end])
            sums[rows] += np.add.reduceat(
                weighted_probs, np.maximum(text_starts[rows] - start, 0), axis=1
            ).T
            start = end
        return sums / sums.sum(axis=1, keepdims=True)

    def _identify(self, texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            probs[has_letter, 1:] = self._pooled(texts.filter(has_letter))
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, probs.max(axis=1)], ["lang", "score"]
        )

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the full text's most likely ``lang`` and its probability, ``score``.

        A text that is null or has no letters gets ``und`` with score 0, as does every text if the
        model had no training data. Ties are broken alphabetically. Other texts in the same batch
        affect a score only through floating-point rounding.
        """
        identify_udf = make_batched_udf(
            self._identify, "lang string, score double", 1 << 20
        )
        return identify_udf(text_or_empty(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model as the latest version in the directory ``path``."""
        weights = [array.tolist() for array in self.network or ()]
        state = {
            "languages": self.languages,
            "weights": weights,
            "alphabet": self.alphabet,
        }
        Journal(spark, path).add({**state, "activation": gru.ACTIVATION})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel | None:
        """Load the latest model from the directory ``path``, or return None if there is none."""
        if (state := Journal(spark, path).latest()) is None:
            return None
        if state.get("activation") != gru.ACTIVATION:
            raise ValueError(
                f"the model in {path} has other gates; train one in a new folder"
            )
        weights = [np.array(values, np.float32) for values in state["weights"]]
        network = gru.Network(*weights) if weights else None
        return cls(tuple(state["languages"]), network, tuple(state["alphabet"]))


def _sample_training_windows(
    labelled: DataFrame, max_texts: int, n_windows: int, width: int
) -> pa.Table:
    """Sample about ``n_windows`` windows from at most ``max_texts`` distinct texts, chosen by hash.

    Both budgets are split equally across languages. A window can lie anywhere in its text.
    """

    def sample_windows(texts: pa.Array, seeds: pa.Array, counts: pa.Array) -> pa.Array:
        (data, offsets), counts = flatten_bytes(pc.utf8_lower(texts)), counts.to_numpy()
        text_indices = np.arange(len(texts)).repeat(counts)
        hashes = mix64(expand_ranges(seeds.to_numpy(), counts).view(np.uint64)).view(
            np.int64
        )
        starts = (
            offsets[text_indices]
            + hashes % np.maximum(np.diff(offsets) - width + 1, 1)[text_indices]
        )
        positions = starts[:, None] + np.arange(width)
        windows = data.take(positions, mode="clip").astype(np.int16)
        windows[positions >= offsets[text_indices + 1, None]] = gru.PADDING
        return binary_array(
            windows, lengths_to_offsets(counts) * width * windows.itemsize
        )

    labelled = labelled.select("lang", text_or_empty().alias("text")).dropna(
        subset="lang"
    )
    labelled = labelled.filter(F.col("text").rlike(_LETTER_PATTERN))
    distinct_texts = F.count_distinct(F.xxhash64("text"))
    lang_counts = labelled.groupBy("lang").agg(distinct_texts).take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sampling_rates = [
        (
            lang,
            max_texts / len(lang_counts) / count,
            -(-n_windows // min(max_texts, count * len(lang_counts))),
        )
        for lang, count in lang_counts
    ]
    sampling_rates = create_local_dataframe(
        labelled.sparkSession, sampling_rates, "lang string, share double, each bigint"
    )
    windows = make_batched_udf(sample_windows, "binary")(
        "text", F.xxhash64("text"), "each"
    )
    return (
        labelled.join(F.broadcast(sampling_rates), "lang")
        .filter(hash_fraction("text") < F.col("share"))
        .select("lang", windows.alias("windows"))
        .distinct()
        .orderBy(F.xxhash64("windows", "lang"))
        .limit(max_texts)
        .toArrow()
    )


def _balanced_batches(
    windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    cumulative_weights = np.cumsum(1 / np.bincount(labels)[labels])
    while True:
        rows = np.searchsorted(
            cumulative_weights, rng.random(_BATCH_SIZE) * cumulative_weights[-1]
        )
        yield windows[rows], labels[rows]


def train_language_model(
    labelled: DataFrame,
    max_texts: int = 16_000,
    units: int = 16,
    steps: int = 250,
    seed: int = 0,
    window_bytes: int = 64,
) -> LanguageModel:
    """Train on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    The network is fitted on a sample of at most ``max_texts`` texts, which is independent of row
    order, partitioning and duplicate rows. Each of the ``steps`` backpropagates through 96 windows
    of ``window_bytes``, sampled from anywhere in those texts. ``units`` is the hidden state size
    per direction. Increase ``steps`` and ``units`` for many or similar languages. Other columns
    are ignored.
    """
    sample = _sample_training_windows(
        labelled, max_texts, steps * _BATCH_SIZE, window_bytes
    )
    if not sample.num_rows:
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = flatten_bytes(sample["windows"].combine_chunks())
    windows = data.view(np.int16).reshape(-1, window_bytes)
    labels = labels.repeat(np.diff(offsets) // windows[0].nbytes)
    rng = np.random.default_rng(seed)
    network = gru.init_network(len(languages), units, rng)
    batches = _balanced_batches(windows, labels, rng)
    gru.train(network, batches, rates=np.linspace(0.03, 0.002, steps))
    alphabet = np.setdiff1d(windows, gru.PADDING)
    return LanguageModel(tuple(languages), network, tuple(alphabet.tolist()))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.35,
) -> DataFrame:
    """Keep documents that score at least ``min_score`` in one of ``languages`` (default: any).

    If the model had no training data, every text with a letter is kept. Null texts and texts without
    letters are dropped. Duplicate rows are kept or dropped together, and all columns are preserved.
    """
    if not model.languages:
        return documents.filter(text_or_empty().rlike(_LETTER_PATTERN))
    allowed_languages = list(model.languages if languages is None else languages)

    def is_accepted(prediction: Column) -> Column:
        return prediction["lang"].isin(allowed_languages) & (
            prediction["score"] >= min_score
        )

    return documents.filter(F.exists(F.array(model.identify()), is_accepted))


def query_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~held_out()))
    predictions = documents.select("doc_id", model.identify().alias("found"))
    return predictions.select("doc_id", held_out(), "found.lang", "found.score").toDF(
        "doc_id", "held_out", "lang_pred", "score"
    )
