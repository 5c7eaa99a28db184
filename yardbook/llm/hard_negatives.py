"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor and scores just below a positive.

Vectors are quantized to integers and scored exactly (see :mod:`yardbook.llm.residues`), so ties
and score window boundaries are deterministic across machines. The search is exhaustive. Anchors and
candidate rows are hash-partitioned by id into blocks of bounded size. Each task scores one tile (an
anchor block against a row block) and returns only the top-k rows per anchor and window. Frequent
labels and heavily duplicated vectors do not skew tile sizes.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.llm.corpus import materialize
from yardbook.llm.residues import NO_SCORE, choose_primes, inner_products, to_residues
from yardbook.operators.ranking import keep_min_by

BLOCK_VALUES = 1 << 21

# Score this many anchors and rows per batch so the working set fits in the CPU cache.
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 32, 2048
# Minimum vector width used for block sizing, since anchors also need memory for their results.
_MIN_WIDTH = 32
_CANDIDATE_COLUMNS = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")
_MAX_COMPONENT = float(np.finfo(np.float32).max)


def _quantize_vectors(vectors: pa.Array, scale: int) -> np.ndarray:
    """Scale and floor the vectors into a zero-padded matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix *= scale
    return np.floor(matrix, out=matrix)


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, top_scores: np.ndarray, top_ids: np.ndarray
):
    """Merge ``scores`` into each row's top-k in place. ``ids`` must ascend within and across calls."""
    rows = np.arange(len(scores))
    for _ in range(top_scores.shape[1]):
        best = scores.argmax(axis=1)
        improved = np.flatnonzero(scores[rows, best] > top_scores[:, -1])
        if not len(improved):
            break
        top_scores[improved, -1], top_ids[improved, -1] = (
            scores[improved, best[improved]],
            ids[best[improved]],
        )
        order = np.argsort(~top_scores, axis=1, kind="stable")
        top_scores[:], top_ids[:] = (
            top_scores[rows[:, None], order],
            top_ids[rows[:, None], order],
        )
        scores[rows, best] = NO_SCORE


@dataclass(frozen=True)
class _TopKSearch:
    """Finds the top ``count`` same-label or different-label rows per anchor and score window."""

    count: int
    same_label: bool
    scale: int

    def in_tile(self, tile: pa.Table) -> pa.Table:
        """Search one tile. Anchors have score ``windows``; that column is null for other rows."""
        (tile,) = tile.sort_by("vec_id").combine_chunks().to_batches()
        windows = tile["windows"].flatten()
        parent_rows = pc.list_parent_indices(tile["windows"]).to_numpy()
        anchors, offsets, anchor_idx = np.unique(
            parent_rows, return_index=True, return_inverse=True
        )
        slots = np.arange(len(parent_rows)) - offsets[anchor_idx]
        upper_bounds = np.full((slots.max(initial=0) + 1, len(anchors)), NO_SCORE)
        upper_bounds[slots, anchor_idx] = windows.field("high")

        scores, ids = (
            result[slots, anchor_idx]
            for result in self._best(tile, anchors, upper_bounds)
        )
        window, rank = np.nonzero(scores >= windows.field("low").to_numpy()[:, None])
        positives = (
            windows.field(name).take(window) for name in _CANDIDATE_COLUMNS[1:3]
        )
        anchor_ids = tile["vec_id"].take(parent_rows[window])
        return pa.table(
            [anchor_ids, *positives, ids[window, rank], scores[window, rank]],
            _CANDIDATE_COLUMNS,
        )

    def _best(
        self, tile: pa.RecordBatch, anchors: np.ndarray, upper_bounds: np.ndarray
    ):
        """Return the top-k scores and row ids per window and anchor, up to each upper bound."""
        ids = tile["vec_id"].to_numpy()
        labels = tile["label"].dictionary_encode().indices.to_numpy()
        rows = np.flatnonzero(tile["windows"].is_null())
        matrix = _quantize_vectors(tile["embedding"], self.scale)
        primes = choose_primes(matrix[anchors], matrix[rows])
        residues = to_residues(matrix, primes)

        results = np.full((2, *upper_bounds.shape, self.count), NO_SCORE)
        label_order = np.argsort(labels[anchors], kind="stable")
        for group in np.split(
            label_order, range(_ANCHORS_AT_ONCE, len(anchors), _ANCHORS_AT_ONCE)
        ):
            anchor_batch, (top_scores, top_ids) = anchors[group], results[:, :, group]
            candidates = (
                rows[np.isin(labels[rows], labels[anchor_batch])]
                if self.same_label
                else rows
            )
            for start in range(0, len(candidates), _ROWS_AT_ONCE):
                row_batch = candidates[start : start + _ROWS_AT_ONCE]
                scores = inner_products(
                    residues.take(anchor_batch, 1), residues.take(row_batch, 1), primes
                )
                excluded = (
                    labels[anchor_batch, None] == labels[row_batch]
                ) != self.same_label
                scores[excluded | (ids[anchor_batch, None] == ids[row_batch])] = (
                    NO_SCORE
                )
                for slot, upper_bound in enumerate(upper_bounds[:, group]):
                    masked_scores = np.where(
                        scores <= upper_bound[:, None], scores, NO_SCORE
                    )
                    _merge_top_k(
                        masked_scores, ids[row_batch], top_scores[slot], top_ids[slot]
                    )
            results[:, :, group] = top_scores, top_ids
        return results


@dataclass(frozen=True)
class _Tiles:
    """The vectors to search and the numbers of anchor and row blocks to partition them into."""

    vectors: DataFrame
    anchor_blocks: int
    row_blocks: int

    @classmethod
    def of(cls, vectors: DataFrame, block_values: int) -> _Tiles:
        agg_exprs = F.count("*"), F.count_if("is_anchor"), F.max(F.size("embedding"))
        num_rows, num_anchors, width = vectors.agg(*agg_exprs).first()
        rows_per_block = max(1, block_values // max(width or 0, _MIN_WIDTH))
        anchor_blocks = max(1, ceil(num_anchors / rows_per_block))
        min_row_blocks = (
            vectors.sparkSession.sparkContext.defaultParallelism / anchor_blocks
        )
        return cls(
            vectors, anchor_blocks, ceil(max(num_rows / rows_per_block, min_row_blocks))
        )

    def search(self, anchors: DataFrame, search: _TopKSearch) -> DataFrame:
        """Run ``search`` over all vectors and return the top-k rows per window with their ``rank``."""

        def assign_tiles(
            df: DataFrame, block_col: str, blocks: int, replica_col: str, replicas: int
        ) -> DataFrame:
            block_id = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
            replica_id = F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
            return df.withColumn(block_col, block_id).withColumn(
                replica_col, replica_id
            )

        by_anchor = ("anchor_block", self.anchor_blocks)
        by_row = ("row_block", self.row_blocks)
        tiled_dfs = assign_tiles(anchors, *by_anchor, *by_row), assign_tiles(
            self.vectors, *by_row, *by_anchor
        )
        tile_id = F.col("anchor_block") * self.row_blocks + F.col("row_block")
        rank_window = Window.partitionBy(*_CANDIDATE_COLUMNS[:2]).orderBy(
            F.desc("score"), "vec_id"
        )
        return (
            DataFrame.unionByName(*tiled_dfs, allowMissingColumns=True)
            .select(
                tile_id.cast("int").alias("tile"),
                "vec_id",
                "label",
                "embedding",
                "windows",
            )
            .repartitionById(self.anchor_blocks * self.row_blocks, "tile")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: search.in_tile(tile),
                " long, ".join(_CANDIDATE_COLUMNS) + " long",
            )
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= search.count)
        )


def _get_valid_vectors(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), "label", "embedding", is_anchor.alias("is_anchor")
    )
    is_finite = F.forall(
        "embedding", lambda component: F.abs(component) <= _MAX_COMPONENT
    )
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
    )
    return keep_min_by(valid_df, ["vec_id"], ["label", "embedding", "is_anchor"])


def _score_window(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    fields = dict(
        positive_id=positive_id, positive_score=positive_score, low=low, high=high
    )
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Mine training triplets from ``vec_id``, ``embedding`` and ``label``, ignoring other columns.

    Each component x is quantized to ``floor(scale * x)``. Rows are scored by inner product with the
    anchor and ranked by score descending, then id ascending. An anchor's positives are the top
    ``positives`` other rows with the same label. For each positive, the result contains the top
    ``negatives`` rows with a different label whose scores, as a percentage of the positive's, fall
    in the inclusive ``percent`` range. The output columns are ``anchor_id``, ``positive_id``,
    ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows are dropped if the id, label or vector is null, or if any component is null or not finite
    in float32. Rows are deduplicated by id, keeping the smallest label and vector. Shorter vectors
    are zero-padded, and scores that overflow 64 bits are excluded. Anchors without positives,
    positives without negatives and empty input produce no rows. ``block_values`` limits the number
    of vector components per block and does not affect the result.
    """
    if min(positives, negatives) < 1 or not 0 <= percent[0] <= percent[1] <= 100:
        raise ValueError(
            "the counts must be positive, and the percentages rise within 0 to 100"
        )
    vectors = materialize(_get_valid_vectors(embeddings, is_anchor))
    tiles = _Tiles.of(vectors, block_values)
    anchors = vectors.filter("is_anchor")

    unbounded = _score_window(*map(F.lit, (None, None, NO_SCORE + 1, -(NO_SCORE + 1))))
    positive_search = _TopKSearch(positives, same_label=True, scale=scale)
    top_positives = tiles.search(
        anchors.withColumn("windows", F.array(unbounded)), positive_search
    )

    low, high = (F.col("score").cast("decimal(19)") * pct / 100 for pct in percent)
    window = _score_window(F.col("vec_id"), F.col("score"), F.ceil(low), F.floor(high))
    windows = (
        top_positives.groupBy("anchor_id")
        .agg(F.collect_list(window))
        .toDF("vec_id", "windows")
    )
    negative_search = _TopKSearch(negatives, same_label=False, scale=scale)
    return tiles.search(
        materialize(anchors.join(windows, "vec_id")), negative_search
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
