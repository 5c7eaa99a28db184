"""Lossless SentencePiece tokenization with subword sampling.

Each segmentation of a text is a path through a lattice. Forward filtering sums the weight of
all paths up to each byte, and backward sampling then draws one path with probability
proportional to its weight (Kudo, "Subword regularization", 2018). The lattice splits into
independent segments wherever no piece can span two adjacent bytes, so each batch runs the forward
pass once per distinct segment and samples each occurrence independently.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.batches import (
    make_batched_udf,
    binary_array,
    flatten_bytes,
    list_array,
    mix64,
)
from yardbook.llm.corpus import as_column, text_or_empty, get_tokenizer_path
from yardbook.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARK = "\u2581"
_INVALID_UTF8_BYTE = 0xFF
_SEGMENTS_PER_BATCH = 1 << 15
# Segments up to this length are vectorised, one byte or piece per step. Longer ones are too rare
# to benefit, so they are processed individually, with the same lattice and random draws.
_LOCKSTEP_BYTES = 256


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or Zipf log probabilities over BPE merge ranks."""
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / (np.arange(len(scores)) + 10.0)
    return np.log(weights / weights.sum())


def _forward_filter_segment(
    longest_pieces: list[int], table: list[tuple[int, float, int]]
) -> list[float]:
    """Run the forward pass on one segment, given each piece's length, weight and longest suffix."""
    log_totals = [0.0]
    for piece in longest_pieces:
        scale, total = log_totals[-1], 0.0
        while piece >= 0:
            length, weight, piece = table[piece]
            total += math.exp(log_totals[-length] + weight - scale)
        log_totals.append(scale + math.log(total))
    return log_totals[1:]


def _uniform_from_counters(counters: np.ndarray) -> np.ndarray:
    return mix64(counters.view(np.uint64)).view(np.int64) * 2.0**-64 + 0.5


class PieceModel:
    """A tokenizer loaded from a SentencePiece model file, which must have byte fallback.

    Text is not normalised, because normalisation is lossy. As in SentencePiece, each text is
    prefixed with a space, and out-of-vocabulary characters are encoded as bytes.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        surfaces = [b""] * model.get_piece_size()
        normal_pieces: dict[bytes, int] = {}
        self._byte_pieces = np.full(256, -1)
        for piece in range(len(surfaces)):
            name = model.id_to_piece(piece)
            if model.is_byte(piece):
                surfaces[piece] = bytes.fromhex(name[3:5])
                self._byte_pieces[surfaces[piece][0]] = piece
            elif not (
                model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_unused(piece)
            ):
                surfaces[piece] = name.replace(_SPACE_MARK, " ").encode()
                normal_pieces[surfaces[piece]] = piece
        if (self._byte_pieces < 0).any():
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text"
            )

        self.surfaces = pa.array(surfaces, pa.binary())
        self._lengths = np.array([len(surface) for surface in surfaces])
        ids = list(normal_pieces.values())
        log_probs = _log_probabilities(
            np.array([model.get_score(piece) for piece in ids])
        )
        self.log_probabilities = np.full(len(surfaces), log_probs.min())
        self.log_probabilities[ids] = log_probs
        self._index_endings(normal_pieces)

    def _index_endings(self, pieces: dict[bytes, int]) -> None:
        """Build a trie of the reversed pieces, and link each piece to its longest suffix."""
        edges: dict[int, int] = {}
        piece_by_node: dict[int, int] = {}
        self._shorter = np.full(len(self._lengths), -1)
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        for surface, piece in pieces.items():
            node = 0
            for byte in reversed(surface):
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            piece_by_node[node] = piece
            suffixes = (surface[start:] for start in range(1, len(surface)))
            self._shorter[piece] = next(
                (pieces[s] for s in suffixes if s in pieces), -1
            )
            for pair in zip(surface, surface[1:]):
                self._joinable[pair] = True
        self._edges = pd.Index(list(edges))
        self._piece_at = np.full(len(edges) + 1, -1)
        self._piece_at[list(piece_by_node)] = list(piece_by_node.values())

    def _segment_offsets(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _longest_pieces(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each byte; suffix links give the shorter matches."""
        longest_pieces = self._byte_pieces[symbols]
        ends = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(ends):
            nodes = self._edges.get_indexer(nodes << 8 | symbols[ends - depth]) + 1
            active = np.flatnonzero(nodes)
            ends = ends[active]
            nodes = nodes[active]
            depth = depth + 1
            pieces = self._piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            longest_pieces[ends[matched]] = pieces[matched]
        return longest_pieces

    def _filter_forward(
        self,
        longest_pieces: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log total weight of all paths from a segment's start to each byte."""
        log_totals = np.zeros(len(longest_pieces))
        is_long = ends - starts > _LOCKSTEP_BYTES
        if is_long.any():
            table = list(
                zip(self._lengths.tolist(), weights.tolist(), self._shorter.tolist())
            )
            for span in map(slice, starts[is_long] + 1, ends[is_long] + 1):
                log_totals[span] = _forward_filter_segment(
                    longest_pieces[span].tolist(), table
                )
        nodes, ends = starts[~is_long] + 1, ends[~is_long]
        while len(nodes):
            scale = log_totals[nodes - 1]
            sums = np.zeros(len(nodes))
            rows = np.arange(len(nodes))
            pieces = longest_pieces[nodes]
            while len(rows):
                path_scores = (
                    log_totals[nodes[rows] - self._lengths[pieces]] + weights[pieces]
                )
                sums[rows] += np.exp(path_scores - scale[rows])
                pieces = self._shorter[pieces]
                active = np.flatnonzero(pieces >= 0)
                rows, pieces = rows[active], pieces[active]
            log_totals[nodes] = scale + np.log(sums)
            unfinished = np.flatnonzero(nodes < ends)
            nodes = nodes[unfinished] + 1
            ends = ends[unfinished]
        return log_totals

    def _draw_pieces(
        self,
        nodes: np.ndarray,
        draws: np.ndarray,
        longest_pieces: np.ndarray,
        log_totals: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Sample one piece ending at each lattice node, in proportion to its total path weight."""
        sampled = longest_pieces[nodes]
        rows, pieces = np.arange(len(nodes)), sampled
        while len(rows):
            path_scores = log_totals[nodes - self._lengths[pieces]] + weights[pieces]
            draws = draws - np.exp(path_scores - log_totals[nodes])
            pieces = self._shorter[pieces]
            active = np.flatnonzero((draws >= 0) & (pieces >= 0))
            rows = rows[active]
            nodes = nodes[active]
            draws = draws[active]
            pieces = pieces[active]
            sampled[rows] = pieces
        return sampled

    def _sample(self, texts: pa.Array, seeds: pa.Array, alpha: float) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        bounds = self._segment_offsets(data, text_offsets)
        segments = binary_array(data, bounds).dictionary_encode()
        distinct_data, offsets = flatten_bytes(segments.dictionary)
        symbols = np.insert(distinct_data, offsets[:-1], _INVALID_UTF8_BYTE)
        starts = offsets[:-1] + np.arange(len(offsets) - 1)
        ends = starts + np.diff(offsets)

        weights = alpha * self.log_probabilities
        longest_pieces = self._longest_pieces(symbols)
        log_totals = self._filter_forward(longest_pieces, starts, ends, weights)

        # Draws depend only on the row's seed and the position in its text, not on batching.
        counters = np.repeat(
            seeds.to_numpy() - text_offsets[:-1],
            np.diff(np.searchsorted(bounds, text_offsets)),
        )
        occurrences = np.stack(
            [ends[segments.indices.to_numpy()], bounds[1:] - 1, counters]
        )
        piece_by_end = np.full(len(data), -1, np.int32)
        long_indices = np.flatnonzero(np.diff(bounds) > _LOCKSTEP_BYTES)
        for (end, last, counter), first in zip(
            occurrences[:, long_indices].T, bounds[long_indices]
        ):
            back_offsets = np.arange(last - first + 1)
            draws = _uniform_from_counters(counter + (last - back_offsets))
            pieces = self._draw_pieces(
                end - back_offsets, draws, longest_pieces, log_totals, weights
            )
            lengths = self._lengths[pieces].tolist()
            consumed = 0
            while consumed < len(lengths):
                piece_by_end[last - consumed] = pieces[consumed]
                consumed += lengths[consumed]
        occurrences = np.delete(occurrences, long_indices, axis=1)
        for first in range(0, len(segments), _SEGMENTS_PER_BATCH):
            nodes, positions, counters = occurrences[
                :, first : first + _SEGMENTS_PER_BATCH
            ]
            while len(nodes):
                draws = _uniform_from_counters(counters + positions)
                pieces = self._draw_pieces(
                    nodes, draws, longest_pieces, log_totals, weights
                )
                piece_by_end[positions] = pieces
                lengths = self._lengths[pieces]
                nodes = nodes - lengths
                positions = positions - lengths
                active = np.flatnonzero(symbols[nodes] != _INVALID_UTF8_BYTE)
                nodes = nodes[active]
                positions = positions[active]
                counters = counters[active]
        piece_ends = np.flatnonzero(piece_by_end >= 0)
        return list_array(
            piece_by_end[piece_ends], np.searchsorted(piece_ends, text_offsets)
        )

    def encode(
        self, text: Column | str, key: Column | str, alpha: float = 0.5, seed: int = 0
    ) -> Column:
        """Encode the full text as the piece ids of one sampled segmentation.

        Segmentations are sampled in proportion to their probability raised to ``alpha``: 0 samples
        uniformly, and 10 almost always gives the most likely one. The result is deterministic for
        a given text, ``key`` and ``seed``, so pass the epoch as the seed. Null is a valid key.
        Null or empty text yields an empty array.
        """
        if not 0 <= alpha <= 10:
            raise ValueError("alpha must be between 0 and 10")

        def sample_pieces(texts: pa.Array, seeds: pa.Array) -> pa.Array:
            return self._sample(texts, seeds, alpha)

        prefixed = F.concat(F.lit(" "), F.nullif(as_column(text), F.lit("")))
        sample_udf = make_batched_udf(sample_pieces, "array<int>", 1 << 21)
        return sample_udf(text_or_empty(prefixed), F.xxhash64(F.lit(seed), key))

    def _join_pieces(self, ids: pa.Array) -> pa.Array:
        bounds = ids.offsets.to_numpy()
        data, offsets = flatten_bytes(
            self.surfaces.take(ids.values[bounds[0] : bounds[-1]])
        )
        return binary_array(data, offsets[bounds - bounds[0]])

    def decode(self, ids: Column | str) -> Column:
        """Decode piece ids to text. Nulls and control ids are skipped; unknown ids are an error."""
        joined = make_batched_udf(self._join_pieces, "binary")(ids)
        return F.regexp_replace(text_or_empty(joined), r"\A ", "")


def encode_documents(
    documents: DataFrame, model: PieceModel, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, the sampled ``piece_ids`` and ``n_pieces`` for each input row.

    Texts are not truncated, and null or empty text yields no pieces. ``doc_id`` seeds the sampling,
    even when null, so duplicate rows get the same pieces. Other columns are ignored.
    """
    ids = model.encode("text", F.col("doc_id").cast("long"), alpha, seed)
    encoded = documents.select("doc_id", ids.alias("piece_ids"))
    return encoded.withColumn("n_pieces", F.size("piece_ids").cast("long"))


def query_sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled piece ids and whether they round-trip to its exact text."""
    model = PieceModel(get_tokenizer_path(MODEL_FILE))
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", model.encode("text", "doc_id").alias("piece_ids")
    )
    return encoded.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        (model.decode("piece_ids") == text_or_empty()).alias("lossless"),
    )
