"""Pack documents into training sequences, splitting only those longer than one sequence.

Only the histogram of piece lengths is collected to the driver, at most ``capacity`` rows. The
packing plan built from it (see :mod:`yardbook.llm.complements`) gives the slot of the n-th piece
of each length, so tasks can assign every piece from its rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.batches import (
    binary_array,
    lengths_to_offsets,
    expand_ranges,
    split_batches,
)
from yardbook.llm.complements import PackingPattern, plan_sequences
from yardbook.llm.corpus import text_or_empty, get_tokenizer_path, unique_column_name
from yardbook.llm.ordering import with_row_number
from yardbook.llm.tokenizing import ByteLevelEncoder
from yardbook.sources.frames import create_local_dataframe
from yardbook.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
CAPACITY = 2048
END_ID = 0

_BYTES_PER_LOOKUP = 1 << 22
_PIECE_COLUMN_TYPES = {
    "doc_id": "long",
    "piece": "int",
    "start": "long",
    "length": "long",
    "ids": "binary",
}
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, repeats long, sequence long, offset long"

Batches = Iterator[pa.RecordBatch]


def _tokenize_and_chunk(
    batches: Batches, tokenizer: Broadcast, capacity: int, end_id: int
) -> Batches:
    # A broadcast outlives a task, so storing the encoder in it reuses its word cache across tasks.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = ByteLevelEncoder(tokenizer.value["definition"])
    for batch in split_batches(batches, "text", _BYTES_PER_LOOKUP):
        encoded = tokenizer.value["encoder"].encode(batch["text"])
        n_tokens = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(n_tokens), end_id
        ).astype("<u4")
        n_pieces = n_tokens // capacity + 1
        doc_indices = np.arange(len(batch)).repeat(n_pieces)
        piece_indices = expand_ranges(np.zeros_like(n_pieces), n_pieces)
        ends = (n_tokens % capacity + 1)[doc_indices] + piece_indices * capacity
        lengths = np.minimum(ends, capacity)
        columns = (
            batch["doc_id"].take(doc_indices),
            piece_indices.astype(np.int32),
            ends - lengths,
            lengths,
        )
        yield pa.record_batch(
            [*columns, binary_array(ids, 4 * lengths_to_offsets(lengths))],
            list(_PIECE_COLUMN_TYPES),
        )


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split those that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian uint32. Only a document's first piece can be shorter than
    ``capacity``. A null text yields just ``end_id``. Duplicate rows and rows with a null ``doc_id``
    are kept, and other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    chunk_batches = partial(
        _tokenize_and_chunk, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        chunk_batches, ", ".join(map(" ".join, _PIECE_COLUMN_TYPES.items()))
    )


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a slot for each run of each pattern, with the range of piece ranks assigned to it."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = assigned_counts[length]
            assigned_counts[length] += repeats * pattern.sequences
            yield length, first_rank, assigned_counts[
                length
            ], repeats, sequence_id, offset
            offset += repeats * length
        sequence_id += pattern.sequences


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; other columns pass through. Pieces of
    equal length are assigned in order of ``doc_id`` (nulls first) and ``piece``, so the result does
    not depend on partitioning. Ties are broken arbitrarily.
    """
    rank_col = unique_column_name(pieces, "rank")
    slot_col = unique_column_name(pieces, "slot")
    ranked = with_row_number(pieces, "length", ["doc_id", "piece"], rank_col)
    counts = dict(ranked.groupBy("length").count().collect())
    plan = create_local_dataframe(
        pieces.sparkSession,
        _generate_slots(plan_sequences(counts, capacity)),
        _SLOT_SCHEMA,
    )
    # Safe to broadcast: the plan's size is bounded by the capacity, regardless of the piece count.
    plan = F.broadcast(plan.select(F.struct(*plan.columns).alias(slot_col)))

    slot, length = F.col(slot_col), F.col("length")
    rank_in_slot = F.col(rank_col) - slot.first_rank
    join_condition = (
        (length == slot["length"])
        & (rank_in_slot >= 0)
        & (F.col(rank_col) < slot.end_rank)
    )
    position_cols = {
        "sequence_id": slot.sequence
        + F.call_function("div", rank_in_slot, slot.repeats),
        "offset": slot.offset + rank_in_slot % slot.repeats * length,
    }
    return (
        ranked.join(plan, join_condition)
        .withColumns(position_cols)
        .drop(rank_col, slot_col)
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Return packed training sequences with ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` are little-endian uint32 without padding. ``pieces`` lists each piece's ``offset``,
    ``length``, ``doc_id``, ``piece`` and ``start``, for masking attention across documents.
    Sequences with similar piece lengths have adjacent ids, so shuffle them for training. Nulls and
    duplicate rows are handled as in :func:`chunk_documents`, and empty input yields no sequences.
    """
    assigned = assign_pieces_to_sequences(
        chunk_documents(documents, tokenizer_path, capacity, end_id), capacity
    )
    piece = F.struct("offset", "length", "doc_id", "piece", "start", "ids")
    sequences = assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def query_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in sequences of 2048 tokens."""
    pieces = chunk_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(TOKENIZER_FILE)
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
