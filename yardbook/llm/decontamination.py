"""Detect benchmark contamination in documents using word-level fuzzy matching.

Every item-sized window of every document is a candidate. Lossless prefilters prune most windows by
counting their distinct words, the bigrams and trigrams they share with items of the same size
class, and then the trigrams they share with any single item (:mod:`shared_triples`). The remaining
windows are hashed with the CGK embedding (:mod:`cgk`). Each collision identifies a candidate item,
which is verified by exact edit distance.

Tasks index the benchmark in blocks and store the indexes under ``spark.checkpoint.dir``. The corpus
is read and tokenized once. Each task probes the indexes sequentially with a few megabytes of text,
so it holds one index in memory at a time and the search never shuffles documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.llm.batches import lengths_to_offsets, expand_ranges, split_batches
from yardbook.llm.cgk import WindowHashes, calibrate_hashes
from yardbook.llm.corpus import (
    hash_fraction,
    row_key,
    materialize,
    text_or_empty,
    exclude_rows,
)
from yardbook.llm.shared_triples import TripleIndex
from yardbook.llm.words import Words, ngram_hashes
from yardbook.operators.joins import join_lookup
from yardbook.sources.files import resolve_arrow_path, to_qualified_uri
from yardbook.sources.scratch import create_scratch_folder
from yardbook.sources.tables import read_table

# Items whose lengths are within this factor of each other share a window size.
_SIZE_STEP = 1.25
# Longer items are indexed as several equal parts. At least one part has no more than its
# proportional share of the edits, and a collision on any part triggers verification of the item.
_MAX_WINDOW = 96
_WALKS_PER_STEP = 1 << 16
_GRAM_SIZES = (2, 3)
_BYTES_PER_PROBE = 1 << 19
_BYTES_PER_LOAD = 1 << 21
_MATCH_FIELDS = ("item_id", "start", "end", "distance")


class _SizeClass(NamedTuple):
    hashes: WindowHashes
    max_edits: int
    least_variety: int  # minimum number of distinct words in a matching window
    mark: int  # bit flag set for the bigrams and trigrams of this class's items
    has_item: np.ndarray
    keys: pd.Index
    key_offsets: np.ndarray
    parts: np.ndarray


def _count_distinct_symbols(windows: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(windows)), axis=1)


def _find_best_match(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span in ``region`` closest to ``item``."""
    # Encode each cell as distance * base + start, so taking the minimum also tracks the start.
    base = len(region) + 1
    row = np.arange(base)
    insertion_costs = row * base
    for word in item:
        next_row = row + base
        np.minimum(next_row[1:], row[:-1] + (region != word) * base, out=next_row[1:])
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), base), end


class _ItemIndex:
    """Hash index over one block of benchmark items."""

    def __init__(self, items: list[tuple], max_edit_share: float, target_recall: float):
        words = Words(pa.array([text for _, text in items] + [""], pa.string()))
        self._ids = [item_id for item_id, _ in items]
        self._words = words.hashes()
        self._offsets = words.offsets
        self._lengths = np.diff(words.offsets)
        self._max_edits = (self._lengths * max_edit_share + 1e-9).astype(np.int64)
        self._gram_bits = len(self._words).bit_length() + 6
        self._gram_marks = np.zeros(1 << self._gram_bits, np.uint8)
        self._triples = TripleIndex(self._words, words.owners())

        part_counts = -(-self._lengths // _MAX_WINDOW)
        self._part_items = np.repeat(np.arange(len(part_counts)), part_counts)
        per_part = np.stack([self._lengths, self._max_edits]) // np.maximum(
            part_counts, 1
        )
        widths, edits = per_part[:, self._part_items]
        self._part_leads = (
            expand_ranges(np.zeros_like(part_counts), part_counts) * widths
        )

        self._classes = []
        unassigned = np.arange(len(widths))
        while len(unassigned):
            width = int(widths[unassigned].min())
            parts = unassigned[widths[unassigned] <= width * _SIZE_STEP]
            hashes = calibrate_hashes(width, int(edits[parts].max()), target_recall)
            self._classes.append(
                self._size_class(parts, hashes, int(edits[parts].max()))
            )
            unassigned = np.setdiff1d(unassigned, parts)

    def _gram_slots(self, words: np.ndarray, n: int) -> np.ndarray:
        return (ngram_hashes(words, n) >> (64 - self._gram_bits)).view(np.int64)

    def _size_class(
        self, parts: np.ndarray, hashes: WindowHashes, max_edits: int
    ) -> _SizeClass:
        starts = self._offsets[self._part_items[parts]] + self._part_leads[parts]
        positions = starts[:, None] + np.arange(hashes.width)
        windows = self._words[positions].astype(np.uint32) | 1
        slots, keys = pd.factorize(hashes.keys(windows).ravel())
        parts_by_key = parts.repeat(hashes.repetitions)[np.argsort(slots)]
        class_bit = 1 << len(self._classes) % 8
        for n in _GRAM_SIZES:
            self._gram_marks[
                self._gram_slots(self._words, n)[positions[:, : 1 - n]]
            ] |= class_bit
        table = pd.Index(keys), lengths_to_offsets(np.bincount(slots)), parts_by_key
        has_item = (
            np.bincount(self._part_items[parts], minlength=len(self._lengths)) > 0
        )
        min_distinct = _count_distinct_symbols(windows).min() - max_edits
        return _SizeClass(hashes, max_edits, min_distinct, class_bit, has_item, *table)

    def _collisions(
        self, words: np.ndarray, text_ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield colliding (part, window start) pairs, encoded as ``part * len(words) + start``."""
        symbols = words.astype(np.uint32) | 1
        max_width = max(
            (size_class.hashes.width for size_class in self._classes), default=0
        )
        all_starts = np.arange(len(words))
        ngram_flags = {
            n: np.pad(self._gram_marks[self._gram_slots(words, n)], (1, max_width + n))
            for n in _GRAM_SIZES
        }
        trigram_hits = self._triples.hits(words, np.flatnonzero(ngram_flags[3]) - 1)
        for (
            hashes,
            max_edits,
            min_distinct,
            class_bit,
            has_item,
            *table,
        ) in self._classes:
            keys, key_offsets, parts = table
            starts = slice(len(words))
            for n in _GRAM_SIZES:
                # Each edit changes at most ``n`` of a window's n-grams.
                num_ngrams = hashes.width - n + 1
                if (min_shared := num_ngrams - n * max_edits) > 0:
                    cum_hits = np.cumsum(
                        ngram_flags[n] & class_bit != 0, dtype=np.int32
                    )
                    starts = all_starts[starts][
                        cum_hits[num_ngrams:][starts] - cum_hits[starts] >= min_shared
                    ]
                    starts = starts[
                        cum_hits[text_ends[starts] - 1] - cum_hits[starts] >= min_shared
                    ]
                    if n == 3 and len(starts):
                        starts = starts[
                            trigram_hits.most_shared(starts, num_ngrams, has_item)
                            >= min_shared
                        ]
            starts = all_starts[starts]
            batch_size = max(
                1, _WALKS_PER_STEP // max(hashes.repetitions, hashes.width)
            )
            for batch in (
                starts[i : i + batch_size] for i in range(0, len(starts), batch_size)
            ):
                positions = batch[:, None] + np.arange(hashes.width)
                windows = symbols.take(positions, mode="clip") * (
                    positions < text_ends[batch, None]
                )
                is_candidate = _count_distinct_symbols(windows) >= min_distinct
                slots = keys.get_indexer(hashes.keys(windows[is_candidate]).ravel())
                hits = np.flatnonzero(slots >= 0)
                lo = key_offsets[slots[hits]]
                hi = key_offsets[slots[hits] + 1]
                hit_starts = batch[is_candidate][hits // hashes.repetitions].repeat(
                    hi - lo
                )
                yield pd.unique(
                    parts[expand_ranges(lo, hi - lo)] * len(words) + hit_starts
                )

    def _regions(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (text, item, start, end) for each merged region around colliding windows."""
        text_indices = words.owners()
        collisions = [
            np.zeros(0, np.int64),
            *self._collisions(hashes, words.offsets[text_indices + 1]),
        ]
        parts, starts = np.divmod(np.concatenate(collisions), max(len(hashes), 1))
        hits = np.stack(
            [
                starts - self._part_leads[parts],
                text_indices[starts],
                self._part_items[parts],
            ]
        )
        starts, texts, items = hits[:, np.lexsort(hits)]
        max_edits = self._max_edits[items]
        region_starts = np.maximum(starts - 2 * max_edits, words.offsets[texts])
        region_ends = np.minimum(
            starts + self._lengths[items] + 2 * max_edits, words.offsets[texts + 1]
        )
        is_new = np.ones(len(items), bool)
        is_new[1:] = (items[1:] != items[:-1]) | (region_starts[1:] >= region_ends[:-1])
        return zip(
            texts[is_new],
            items[is_new],
            region_starts[is_new],
            region_ends[np.roll(is_new, -1)],
        )

    def search(self, words: Words, hashes: np.ndarray) -> pa.Array:
        best_matches: list[dict] = [{} for _ in words.offsets[1:]]
        for text_idx, item_idx, start, end in self._regions(words, hashes):
            item_words = self._words[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ]
            region = hashes[start:end]
            if (
                len(set(item_words.tolist()).difference(region.tolist()))
                > self._max_edits[item_idx]
            ):
                continue
            distance, lo, hi = _find_best_match(item_words, region)
            previous = best_matches[text_idx].get(item_idx)
            if distance <= self._max_edits[item_idx] and (
                not previous or distance < previous[-1]
            ):
                offset = words.text_starts[text_idx]
                span = (
                    words.starts[start + lo] - offset,
                    words.ends[start + hi - 1] - offset,
                )
                best_matches[text_idx][item_idx] = (
                    self._ids[item_idx],
                    *span,
                    distance,
                )
        match_type = pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.int64()))
        return pa.array(
            [list(matches.values()) for matches in best_matches], pa.list_(match_type)
        )


def _store_index(index: _ItemIndex, uri: str) -> None:
    file_system, path = resolve_arrow_path(uri)
    with file_system.open_output_stream(path, compression="zstd") as stream:
        stream.write(cloudpickle.dumps(index))


def _load_index(uri: str) -> _ItemIndex:
    file_system, path = resolve_arrow_path(uri)
    with file_system.open_input_stream(path, compression="zstd") as stream:
        return cloudpickle.loads(stream.read())


def _search_batches(
    batches: Iterator[pa.RecordBatch], indexes: list[str]
) -> Iterator[pa.RecordBatch]:
    load_cached = lru_cache(maxsize=1)(_load_index)
    for batch in split_batches(batches, "text", _BYTES_PER_LOAD):
        chunks = list(split_batches([batch], "text", _BYTES_PER_PROBE))
        tokenized = [
            (words, words.hashes())
            for words in (Words(chunk["text"]) for chunk in chunks)
        ]
        for index in map(load_cached, indexes):
            for chunk, words in zip(chunks, tokenized):
                matches = index.search(*words)
                row_keys = chunk["row"].take(matches.value_parent_indices())
                yield pa.record_batch(
                    [row_keys, *matches.flatten().flatten()], ["row", *_MATCH_FIELDS]
                )


def _assign_blocks(benchmark: DataFrame, block_characters: int) -> DataFrame:
    """Deduplicate items and assign each to a ``block`` of about ``block_characters`` characters.

    Blocks are ranges of item length, so each needs few window sizes. Items of equal length are
    distributed by hash, so the global sort handles only one row per length.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    items = items.distinct().withColumn("length", F.length("text") + 1)
    length_totals = items.groupBy("length").agg(F.sum("length").alias("characters"))
    offset = F.sum("characters").over(Window.orderBy("length")) - F.col("characters")
    with_offsets = items.join(
        F.broadcast(length_totals.withColumn("before", offset)), "length"
    )
    position = F.col("before") + hash_fraction("item_id", "text") * F.col("characters")
    return with_offsets.select(
        "item_id", "text", F.floor(position / block_characters).alias("block")
    )


def _build_block_indexes(
    blocks: DataFrame, max_edit_share: float, target_recall: float
) -> list[str]:
    """Build and write each block's index on the executors, collecting only the file URIs."""
    spark = blocks.sparkSession
    index_dir = to_qualified_uri(spark, create_scratch_folder(spark, "item-indexes"))

    def build_index(block: pa.Table) -> pa.Table:
        items = list(zip(block["item_id"].to_pylist(), block["text"].to_pylist()))
        # Each task attempt writes its own file, so a partially written index is never read.
        uri = f"{index_dir}/{uuid.uuid4().hex}"
        _store_index(_ItemIndex(items, max_edit_share, target_recall), uri)
        return pa.table({"uri": [uri]})

    index_files = blocks.groupBy("block").applyInArrow(build_index, "uri string")
    return [row.uri for row in index_files.collect()]


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    target_recall: float = 0.99,
    block_characters: int = 2_000_000,
) -> DataFrame:
    if not 0 <= max_edit_share < 0.5:
        raise ValueError("max_edit_share must be at least 0 and below 0.5")
    indexes = _build_block_indexes(
        _assign_blocks(benchmark, block_characters), max_edit_share, target_recall
    )
    texts = documents.select(row_key().alias("row"), text_or_empty().alias("text"))
    schema_fields = [
        f"row {texts.dtypes[0][1]}",
        *(f"{name} bigint" for name in _MATCH_FIELDS),
    ]
    return materialize(
        texts.mapInArrow(
            partial(_search_batches, indexes=indexes), ", ".join(schema_fields)
        )
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return one row per document with ``doc_id``, a ``contaminated`` flag and ``matches``.

    A document matches a benchmark item (``item_id``, ``text``) if a span of its words differs from
    the full item by at most ``max_edit_share`` (default 0.2) word edits per item word. Case and
    punctuation are ignored. Each match reports the closest span: ``item_id``, ``start`` and ``end``
    in code points, and ``distance``. Ties go to the earliest span.

    Exact matches are always found, and matches at the maximum distance are found with probability
    ``target_recall`` (default 0.99). Each index covers about ``block_characters`` (default
    2,000,000) characters of the benchmark. Documents and items with no words never match, duplicate
    items count once, and ids may be null or duplicated. Other columns are ignored.
    """
    matches = _find_matches(documents, benchmark, **options)
    matches_by_row = matches.groupBy("row").agg(
        F.collect_set(F.struct(*_MATCH_FIELDS)).alias("matches")
    )
    return join_lookup(
        documents.select(row_key().alias("row")), matches_by_row, ["row"]
    ).select(
        "row.doc_id",
        F.col("matches").isNotNull().alias("contaminated"),
        F.coalesce(F.sort_array("matches"), F.array()).alias("matches"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_rows(documents, _find_matches(documents, benchmark, **options))


def query_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark matches, allowing up to one edit per five words."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_table(spark, data_dir, "documents"), benchmark)
