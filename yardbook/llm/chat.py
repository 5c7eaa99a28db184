"""Format conversations as training text with a loss mask, validated by round-trip parsing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yardbook.llm.batches import split_batches
from yardbook.llm.chat_template import (
    ASSISTANT,
    BOS_TOKEN,
    ParsedTurn,
    Turn,
    parse,
    render,
    unescape,
)
from yardbook.llm.corpus import materialize, text_or_empty
from yardbook.llm.ordering import with_row_number
from yardbook.operators.joins import join_lookup

_CHARACTERS_PER_BATCH = 1 << 21
_PART_KEY_FIELDS = {"conv_id": pa.int64(), "block": pa.int64(), "part": pa.int64()}
_SUB_BLOCK_KEYS = ("conv_id", "block", "first_part")
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DIALOGUE_SCHEMA = pa.schema(
    _PART_KEY_FIELDS
    | {"whole": pa.bool_(), "text": pa.string(), "loss_spans": _SPANS_TYPE}
)
_TURN_SCHEMA = pa.schema(
    _PART_KEY_FIELDS
    | {"position": pa.int64(), "role": pa.string(), "text": pa.string()}
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_PART_OR_DIGEST_SCHEMA = pa.unify_schemas([_DIALOGUE_SCHEMA, _DIGEST_SCHEMA])


def _map_rows(rows: DataFrame, transform, schema: pa.Schema) -> DataFrame:
    """Stream each partition through ``transform``, which consumes and yields rows as dicts."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in transform(
            row for batch in split_batches(batches, "text") for row in batch.to_pylist()
        ):
            buffer.append(row)
            buffer_size += len(row.get("text") or "") + 200
            if buffer_size >= _CHARACTERS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return rows.mapInArrow(map_partition, from_arrow_schema(schema))


def _split_into_parts(
    rows: Iterable[dict], max_characters: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Split a block at turn boundaries, yielding ``(turns, is_last)`` for each part."""
    turns, part_size = [], 0
    for row in rows:
        turn_size = len(row["role"]) + len(row["text"]) + 1
        if turns and part_size + turn_size > max_characters:
            yield turns, False
            turns, part_size = [], 0
        turns.append(Turn(row["role"], row["text"]))
        part_size += turn_size
    if turns:
        yield turns, True


def _render_blocks(rows: Iterable[dict], max_characters: int) -> Iterator[dict]:
    for (conv_id, block, first_part), group in groupby(
        rows, itemgetter(*_SUB_BLOCK_KEYS)
    ):
        first_row = next(group)
        is_marker = first_row["role"] is None
        parts = _split_into_parts(
            group if is_marker else chain([first_row], group), max_characters
        )
        for part, (turns, is_last) in enumerate(parts, first_part):
            text, parsed = render(turns)
            offset = len(BOS_TOKEN) if part or first_row["continues"] else 0
            spans = [
                (start - offset, end - offset)
                for turn, start, end in parsed
                if turn.role == ASSISTANT
            ]
            is_whole = part == 0 and is_last and not is_marker
            yield dict(
                zip(
                    _DIALOGUE_SCHEMA.names,
                    (conv_id, block, part, is_whole, text[offset:], spans),
                )
            )


def _parse_part(text: str) -> list[ParsedTurn]:
    return parse(BOS_TOKEN + text.removeprefix(BOS_TOKEN))


def _split_oversized_blocks(
    rows: DataFrame, oversized_blocks: DataFrame, block_turns: int
) -> DataFrame:
    """Add a ``first_part`` key to split blocks oversized by duplicate or null turn numbers."""
    if oversized_blocks.isEmpty():
        return rows.withColumn("first_part", F.lit(0))
    regular, skewed = (
        join_lookup(rows, oversized_blocks, _SUB_BLOCK_KEYS[:2], how)
        for how in ("anti", "semi")
    )
    skewed = skewed.withColumn("key", F.struct(*_SUB_BLOCK_KEYS[:2]))
    skewed = with_row_number(
        skewed, "key", ["turn", "role", "text"], "first_part"
    ).drop("key")
    skewed = skewed.withColumn(
        "first_part", F.col("first_part") - F.col("first_part") % block_turns
    )
    return regular.withColumn("first_part", F.lit(0)).unionByName(skewed)


def format_conversations(
    conversations: DataFrame, block_turns: int = 1024, max_characters: int = 1_000_000
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as dialogues.

    Returns ``conv_id``, ``block``, ``part``, ``whole``, the dialogue's ``text`` and its
    ``loss_spans``: the code point ranges of the assistant's messages. A typical conversation fits
    in one row, flagged as ``whole``. A long one spans multiple rows, ordered by ``block`` (nulls
    last) and ``part``. Each range of ``block_turns`` turn numbers forms a block that can be
    processed independently, and a block is split at turn boundaries when it exceeds
    ``max_characters``. Concatenating these rows gives the same dialogue regardless of either limit.

    Turns are ordered by ``turn`` (nulls last), then role and text. Duplicate rows are preserved. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long"),
        F.floor(F.col("turn") / block_turns).cast("long").alias("block"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    block = F.col("block")
    is_oversized = F.col("count") > block_turns
    blocks = rows.groupBy("conv_id", "block").count()
    is_split = (F.count("*") > 1) | F.bool_or(is_oversized)
    split_flags = blocks.groupBy("conv_id").agg(
        F.min(block).alias("first"), is_split.alias("split")
    )
    blocks = materialize(
        join_lookup(blocks, split_flags.where("split"), ["conv_id"], "inner")
    )
    # Each block of a split conversation gets a marker row that records whether it continues an
    # earlier block. The marker sorts first because its turn and role are null.
    is_continuation = ~block.eqNullSafe(F.col("first"))
    markers = blocks.select("conv_id", block, F.lit(0), is_continuation).toDF(
        *_SUB_BLOCK_KEYS, "continues"
    )
    sorted_df = (
        _split_oversized_blocks(rows, blocks.where(is_oversized), block_turns)
        .unionByName(markers, allowMissingColumns=True)
        .repartition(*_SUB_BLOCK_KEYS)
        .sortWithinPartitions(*_SUB_BLOCK_KEYS, "turn", "role", "text")
    )
    return _map_rows(
        sorted_df,
        partial(_render_blocks, max_characters=max_characters),
        _DIALOGUE_SCHEMA,
    )


def _parse_dialogues(rows: Iterable[dict]) -> Iterator[dict]:
    for row in rows:
        for position, parsed_turn in enumerate(_parse_part(row["text"])):
            yield row | {"position": position} | parsed_turn.turn._asdict()


def read_turns(dialogues: DataFrame) -> DataFrame:
    """Parse formatted dialogues into one row per turn, with its ``position`` within its part."""
    return _map_rows(
        dialogues.select(*_PART_KEY_FIELDS, "text"), _parse_dialogues, _TURN_SCHEMA
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for (role, text), _, _ in _parse_part(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values))


def _digest_single_part(rows: Iterable[dict]) -> Iterator[dict]:
    for row in rows:
        yield (
            _digest_conversation(row["conv_id"], [row]) | {"whole": True}
            if row["whole"]
            else row
        )


def _digest_multi_part(rows: Iterable[dict]) -> Iterator[dict]:
    for (conv_id, is_whole), group in groupby(rows, itemgetter("conv_id", "whole")):
        yield from group if is_whole else [_digest_conversation(conv_id, group)]


def digest_dialogues(dialogues: DataFrame) -> DataFrame:
    """Compute counts and digests of each conversation's parsed turns and loss-span text.

    Single-part conversations are hashed map-side, so their text is not shuffled. SHA-256 must be
    computed sequentially, so each multi-part conversation streams through a single task in order,
    with one part in memory at a time.
    """
    sorted_df = (
        _map_rows(
            dialogues.select(*_DIALOGUE_SCHEMA.names),
            _digest_single_part,
            _PART_OR_DIGEST_SCHEMA,
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("block"), "part")
    )
    return _map_rows(sorted_df, _digest_multi_part, _DIGEST_SCHEMA)
