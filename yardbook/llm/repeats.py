"""Exact deduplication of long substrings, using suffix arrays built column by column.

A single suffix array over the corpus would need one Spark job per symbol of the longest text.
Instead, texts are split into short excerpts, keyed so that equal windows are co-located
(:mod:`anchors`), and each task streams the Burrows-Wheeler transform (BWT) of one large block of
excerpts at a time (:mod:`collection_bwt`). An excerpt with a unique anchor cannot contain a
duplicate, so its bytes are never shuffled.

Every step emits the windows that occur *once*. Any number of duplicate excerpts can then be
aggregated into one row before a shuffle, and their positions never need to be collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.anchors import extract_excerpts
from yardbook.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    expand_ranges,
    runs,
    split_batches,
    rebatch_by_key,
)
from yardbook.llm.collection_bwt import SYMBOL_BYTES, BwtChunk, build_bwt
from yardbook.llm.corpus import row_key, materialize
from yardbook.sources.files import to_qualified_uri
from yardbook.sources.frames import union_by_name
from yardbook.sources.scratch import create_scratch_folder
from yardbook.sources.tables import read_table

BLOCK_BYTES = 32 << 20

_SLICE_BYTES = 1 << 20
_EXCERPTS_PER_BATCH = 4096
_RUN_SCHEMA = "doc_id bigint, text_hash bigint, first bigint, windows bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"

Batches = Iterator[pa.RecordBatch]


class _Block(NamedTuple):
    """Concatenated excerpts, each padded to a whole number of symbols."""

    data: np.ndarray
    copies_at: (
        np.ndarray
    )  # occurrence count of the window starting at each byte, capped at 2
    excerpts: (
        pa.RecordBatch
    )  # each excerpt's position in its text, ``padding`` and ``symbols``


def _with_document_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    keys = {name: batch[name].take(row_indices) for name in ("doc_id", "text_hash")}
    return pa.record_batch(keys | columns)


def _flatten_unique_runs(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch-relative start offsets and lengths of the runs in the ``unique`` column."""
    unique_runs = batch["unique"].flatten()
    text_starts = np.repeat(offsets[:-1], batch["unique"].value_lengths().fill_null(0))
    return (
        text_starts + unique_runs.field("first").to_numpy(),
        unique_runs.field("windows").to_numpy(),
    )


def _list_anchors(batches: Batches, window: int) -> Batches:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        excerpts = extract_excerpts(*flatten_bytes(batch["text"]), window)
        yield _with_document_keys(
            batch,
            excerpts.text,
            first=excerpts.first,
            windows=excerpts.windows,
            key=excerpts.key,
        )


def _extract_candidate_excerpts(batches: Batches, window: int) -> Batches:
    """Yield the excerpts not yet known to be ``unique``, including their bytes."""
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        excerpts = extract_excerpts(data, offsets, window)
        starts = offsets[excerpts.text] + excerpts.first
        candidates = np.flatnonzero(
            ~np.isin(starts, _flatten_unique_runs(batch, offsets)[0])
        )
        for batch_start in range(0, len(candidates), _EXCERPTS_PER_BATCH):
            rows = candidates[batch_start : batch_start + _EXCERPTS_PER_BATCH]
            text_indices, first, windows, lead, key = (
                column[rows] for column in excerpts
            )
            lengths = windows + window - 1
            content = binary_array(
                data[expand_ranges(starts[rows], lengths)], lengths_to_offsets(lengths)
            )
            yield _with_document_keys(
                batch,
                text_indices,
                first=first,
                windows=windows,
                key=key,
                lead=lead,
                content=content,
            )


def _build_aligned_block(batch: pa.RecordBatch) -> _Block:
    """Build a block with every anchor on a symbol boundary, so that equal windows are aligned."""
    content, bounds = flatten_bytes(batch["content"])
    windows, lead, copies = (
        batch[name].to_numpy() for name in ("windows", "lead", "copies")
    )
    padding = -lead % SYMBOL_BYTES
    lengths = np.diff(bounds)
    symbol_counts = -(-(padding + lengths) // SYMBOL_BYTES)
    starts = lengths_to_offsets(symbol_counts)[:-1] * SYMBOL_BYTES + padding
    data, window_counts = np.zeros((2, symbol_counts.sum() * SYMBOL_BYTES), np.uint8)
    data[expand_ranges(starts, lengths)] = content
    window_counts[expand_ranges(starts, windows)] = np.repeat(
        np.minimum(copies, 2), windows
    )
    metadata = {
        "first": np.array(batch["first"]),
        "padding": padding,
        "symbols": symbol_counts,
    }
    return _Block(
        data,
        window_counts,
        _with_document_keys(batch, np.arange(len(batch)), **metadata),
    )


def _iter_blocks(batches: Batches, block_bytes: int) -> Iterator[_Block]:
    """Buffer excerpts and yield a block on reaching ``block_bytes``, never splitting a key."""
    buffer: list[_Block] = []

    def flush() -> _Block:
        data, window_counts, excerpts = zip(*buffer)
        buffer.clear()
        return _Block(
            np.concatenate(data),
            np.concatenate(window_counts),
            pa.concat_batches(excerpts),
        )

    for batch in rebatch_by_key(split_batches(batches, "content", _SLICE_BYTES), "key"):
        buffer.append(_build_aligned_block(batch))
        if sum(len(block.data) for block in buffer) >= block_bytes:
            yield flush()
    if buffer:
        yield flush()


def _regroup_by_common_prefix(
    chunks: Iterable[BwtChunk], min_bytes: int
) -> Iterator[BwtChunk]:
    """Rechunk the BWT so that suffixes sharing a prefix of ``min_bytes`` are in the same chunk."""
    buffer: list[Iterable[np.ndarray]] = []
    for chunk in chunks:
        split_index = np.flatnonzero(chunk.common_bytes < min_bytes).max(initial=-1)
        if split_index >= 0:
            completed = [*buffer, [column[:split_index] for column in chunk]]
            yield BwtChunk(*map(np.concatenate, zip(*completed)))
            buffer = []
        buffer.append([column[max(split_index, 0) :] for column in chunk])
    yield BwtChunk(*map(np.concatenate, zip(*buffer)))


def _unique_window_mask(
    chunks: Iterable[BwtChunk], window_counts: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows that occur once; ``window_counts`` is positive at window starts.

    A window starts up to seven bytes before a suffix. Two windows are equal if their suffixes share
    a longest common prefix (LCP) interval and their preceding symbols end in the same bytes.
    """
    is_unique = np.zeros(len(window_counts), bool)
    for chunk in _regroup_by_common_prefix(chunks, window - SYMBOL_BYTES + 1):
        for shift in range(SYMBOL_BYTES):
            starts = chunk.position * SYMBOL_BYTES - shift
            rows = np.flatnonzero(window_counts[starts])
            interval_ids = np.cumsum(chunk.common_bytes < window - shift)[rows]
            preceding_ids = pd.factorize(chunk.preceding[rows] & (256**shift - 1))[0]
            group_ids = pd.factorize(interval_ids * len(rows) + preceding_ids)[0]
            is_unique[starts[rows]] = (
                np.bincount(group_ids, window_counts[starts[rows]])[group_ids] == 1
            )
    return is_unique


def _find_unique_runs(
    batches: Batches, window: int, folder: str, block_bytes: int
) -> Batches:
    """Yield the runs of windows that occur once. The input excerpts must be sorted by key."""
    for data, window_counts, excerpts in _iter_blocks(batches, block_bytes):
        offsets = lengths_to_offsets(excerpts["symbols"].to_numpy())
        starts = offsets[:-1] * SYMBOL_BYTES + excerpts["padding"].to_numpy()
        run_starts, run_ends = runs(
            _unique_window_mask(build_bwt(data, offsets, folder), window_counts, window)
        )
        excerpt_indices = np.searchsorted(starts, run_starts, "right") - 1
        first = (
            excerpts["first"].to_numpy()[excerpt_indices]
            + run_starts
            - starts[excerpt_indices]
        )
        yield _with_document_keys(
            excerpts, excerpt_indices, first=first, windows=run_ends - run_starts
        )


def _remove_repeated_spans(batches: Batches, window: int) -> Batches:
    """Remove from each text the bytes covered by any window that is not ``unique``."""
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        unique_starts, lengths = _flatten_unique_runs(batch, offsets)
        tail_starts = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        # Repeated windows are the gaps between unique runs and text tails too short for a window.
        starts = np.sort(np.concatenate([[0], unique_starts + lengths, offsets[1:]]))[
            :-1
        ]
        ends = np.sort(np.concatenate([unique_starts, tail_starts]))
        starts, ends = starts[starts < ends], ends[starts < ends] + window - 1
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        text_indices = text_indices[is_new_span]

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
        text_starts = offsets[text_indices]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": list_array(spans, span_offsets),
            "kept": binary_array(
                retained_bytes,
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
        yield pa.record_batch(columns)


def _sum_copies(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` per key. The location columns are only meaningful when the total is 1."""
    location_aggs = [
        F.max(name).alias(name) for name in ("doc_id", "text_hash", "first", "windows")
    ]
    return df.groupBy(*keys).agg(F.sum("copies").alias("copies"), *location_aggs)


def _split_excerpts(excerpts: DataFrame, width: int, window: int) -> DataFrame:
    """Split excerpts into parts of at most ``width`` windows, with more selective keys.

    Windows whose anchor falls in the same band of ``width`` positions all contain the same
    ``window - width + 1`` bytes around it. Keying on those bytes keeps equal windows co-located.
    """
    lead = F.col("lead")
    last_lead = lead - F.col("windows") + 1
    bands = F.sequence(last_lead - last_lead % width, lead, F.lit(width))
    new_lead = F.least(lead, F.col("band") + width - 1)
    windows = new_lead - F.greatest(last_lead, "band") + 1
    shared_bytes = F.substring(
        "content", (lead - F.col("band") + 1).cast("int"), window - width + 1
    )
    start = (lead - new_lead + 1).cast("int")
    length = (windows + window - 1).cast("int")
    parts = excerpts.withColumn("band", F.explode(bands)).withColumns(
        {
            "key": F.xxhash64("band", shared_bytes),
            "lead": new_lead,
            "content": F.substring("content", start, length),
            "first": F.col("first") + lead - new_lead,
            "windows": windows,
        }
    )
    return _sum_copies(parts, "key", "lead", "content")


def _split_hot_keys(excerpts: DataFrame, window: int, max_group: int) -> DataFrame:
    """Split hot keys until none exceeds ``max_group`` rows or the key covers the entire window."""
    completed, width = [], window
    while True:
        excerpts = materialize(excerpts)
        hot_keys = materialize(
            excerpts.groupBy("key").count().where(F.col("count") > max_group)
        )
        if width == 1 or hot_keys.isEmpty():
            return union_by_name([*completed, excerpts])
        completed.append(excerpts.join(hot_keys, "key", "anti"))
        width = max(1, width // 6)
        excerpts = _split_excerpts(
            excerpts.join(hot_keys, "key", "semi"), width, window
        )


def _collect_runs_by_document(unique_runs: DataFrame) -> DataFrame:
    return unique_runs.groupBy(F.struct("doc_id", "text_hash").alias("row")).agg(
        F.collect_list(F.struct("first", "windows")).alias("unique")
    )


def remove_repeats(
    documents: DataFrame,
    window: int = 200,
    max_group: int = 1_000,
    work_folder: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes, treating null as empty. Occurrences may be in the same text
    and may overlap, but never cross a text boundary. All occurrences are removed, so no copy is
    kept among duplicate rows. Ids may be null or duplicated. Returns one row per input row:
    ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (end exclusive), and the ``kept``
    bytes, which are binary because a range can end inside a character. Other columns are ignored.

    Keys with more than ``max_group`` distinct excerpts are split, without affecting the result.
    ``work_folder`` is an existing folder for the BWT files and defaults to a new one under
    ``spark.checkpoint.dir``. Each block of excerpts writes one file per column there, and uses
    about ten times ``block_bytes`` of task memory.
    """
    if not 16 <= window <= 10_000:
        raise ValueError("window must be between 16 and 10,000 bytes")
    spark = documents.sparkSession
    folder = to_qualified_uri(
        spark, work_folder or create_scratch_folder(spark, "transforms")
    )
    texts = documents.select(
        row_key().alias("row"), F.col("text").cast("binary").alias("text")
    )

    def join_unique_runs(document_runs: DataFrame) -> DataFrame:
        return texts.join(document_runs, "row", "left").select(
            "row.*", "text", "unique"
        )

    anchors = texts.select("row.*", "text").mapInArrow(
        partial(_list_anchors, window=window), f"{_RUN_SCHEMA}, key bigint"
    )
    unique_anchor_runs = _sum_copies(
        anchors.withColumn("copies", F.lit(1)), "key"
    ).where("copies = 1")
    unique_anchor_runs = materialize(_collect_runs_by_document(unique_anchor_runs))

    candidates = join_unique_runs(unique_anchor_runs).mapInArrow(
        partial(_extract_candidate_excerpts, window=window),
        f"{_RUN_SCHEMA}, key bigint, lead bigint, content binary",
    )
    distinct_excerpts = _sum_copies(
        candidates.withColumn("copies", F.lit(1)), "key", "lead", "content"
    )
    find_runs = partial(
        _find_unique_runs, window=window, folder=folder, block_bytes=block_bytes
    )
    bwt_runs = (
        _split_hot_keys(distinct_excerpts, window, max_group)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(find_runs, _RUN_SCHEMA)
    )
    unique_runs = (
        unique_anchor_runs.unionByName(_collect_runs_by_document(bwt_runs))
        .groupBy("row")
        .agg(F.flatten(F.collect_list("unique")).alias("unique"))
    )
    return join_unique_runs(materialize(unique_runs)).mapInArrow(
        partial(_remove_repeated_spans, window=window), _RESULT_SCHEMA
    )


def query_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal counts for repeated 200-byte substrings and a hash of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
