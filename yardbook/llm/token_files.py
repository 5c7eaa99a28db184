"""Read and write a tokenized corpus as Simple-8b binary files, in ascending ``doc_id`` order.

A folder contains ``shard-NNNNNNNN.s8b`` files, which a loader reads in name order, and a Parquet
table ``manifest`` with each shard's ``file``, ``start`` (number of ids in all earlier shards),
``n_documents`` and ``n_ids``. The manifest is written last, so a folder without one is incomplete.

A shard is a sequence of frames, each containing whole documents. All numbers are little-endian::

    header           "S8B1", then uint32 counts of documents, blocks, words and escaped ids
    doc_ids          int64 per document
    n_tokens         uint32 per document
    has_doc_id       uint8 per document; 0 indicates a null id
    words            uint64 per word
    escaped          uint32 per escaped id
    word_offsets     uint32 per block, plus an end offset
    escape_offsets   uint32 per block, plus an end offset
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm import simple8b
from yardbook.llm.batches import (
    binary_array,
    lengths_to_offsets,
    split_batches,
    iter_slices,
)
from yardbook.llm.corpus import text_or_empty, get_tokenizer_path
from yardbook.llm.ordering import with_running_sums
from yardbook.llm.tokenizing import TextEncoder
from yardbook.sources import files
from yardbook.sources.scratch import create_scratch_folder, staged
from yardbook.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
FRAME_IDS = 1 << 18

_MAGIC = b"S8B1"
_HEADER = "<4s4I"
_SECTION_TYPES = ("<i8", "<u4", "u1", "<u8", "<u4", "<u4", "<u4")
_MANIFEST_DIR = "manifest"
_SHARD_SCHEMA = "number bigint, file string, n_documents bigint, n_ids bigint"
_BYTES_PER_LOOKUP = 1 << 22

Batches = Iterator[pa.RecordBatch]


def _write_frame(
    stream: BinaryIO, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray
) -> None:
    packed = simple8b.pack(ids)
    counts = (
        len(doc_ids),
        len(packed.word_offsets) - 1,
        len(packed.words),
        len(packed.escaped),
    )
    stream.write(struct.pack(_HEADER, _MAGIC, *counts))
    sections = (doc_ids.fill_null(0), lengths, doc_ids.is_valid(), *packed)
    for section, dtype in zip(sections, _SECTION_TYPES, strict=True):
        stream.write(np.asarray(section).astype(dtype).tobytes())


def read_frames(
    stream: BinaryIO,
) -> Iterator[tuple[pa.Array, np.ndarray, simple8b.Packed]]:
    """Yield the document ids, token counts and packed token ids for each frame of a shard."""
    while header := stream.read(struct.calcsize(_HEADER)):
        magic, n_docs, n_blocks, n_words, n_escaped = struct.unpack(_HEADER, header)
        if magic != _MAGIC:
            raise ValueError("not a frame of a token file")
        counts = n_docs, n_docs, n_docs, n_words, n_escaped, n_blocks + 1, n_blocks + 1
        doc_ids, lengths, has_doc_id, *packed = (
            np.frombuffer(stream.read(count * np.dtype(dtype).itemsize), dtype, count)
            for dtype, count in zip(_SECTION_TYPES, counts)
        )
        yield pa.array(doc_ids, mask=has_doc_id == 0), lengths, simple8b.Packed(*packed)


def _get_cached_encoder(tokenizer: Broadcast) -> TextEncoder:
    """Return the encoder, stored on the broadcast value so its word cache persists across tasks."""
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = TextEncoder(tokenizer.value["definition"])
    return tokenizer.value["encoder"]


def _write_shard(
    batches: Batches, folder: str, tokenizer: Broadcast, end_id: int
) -> Batches:
    """Write a partition to a temporary file unique to this task attempt, then rename it."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = _get_cached_encoder(tokenizer)
    file_system, path = files.resolve_arrow_path(folder)
    partition_id = TaskContext.get().partitionId()
    name = f"shard-{partition_id:08d}.s8b"
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    n_documents = n_ids = 0
    with file_system.open_output_stream(temp_path) as stream:
        for batch in split_batches(
            chain([first_batch], batches), "text", _BYTES_PER_LOOKUP
        ):
            encoded = encoder.encode(batch["text"])
            for frame in iter_slices(encoded, FRAME_IDS):
                lengths = encoded[frame].value_lengths().to_numpy()
                ids = np.insert(
                    encoded[frame].flatten().to_numpy(), np.cumsum(lengths), end_id
                )
                _write_frame(stream, batch["doc_id"][frame], lengths + 1, ids)
                n_documents, n_ids = n_documents + len(lengths), n_ids + len(ids)
    file_system.move(temp_path, f"{path}/{name}")
    shard = {
        "number": partition_id,
        "file": name,
        "n_documents": n_documents,
        "n_ids": n_ids,
    }
    yield pa.RecordBatch.from_pylist([shard])


def _build_manifest(shards: DataFrame) -> DataFrame:
    """Compute each shard's ``start`` with a distributed prefix sum to avoid a single-task sort."""
    keyed_shards = shards.withColumn("corpus", F.lit(0))
    with_ends = with_running_sums(
        keyed_shards, "corpus", "number", {"end": F.col("n_ids")}, {}
    )
    start = F.col("end") - F.col("n_ids")
    return with_ends.select("file", "n_documents", "n_ids", start.alias("start"))


def _read_shards(batches: Batches, folder: str) -> Batches:
    file_system, path = files.resolve_arrow_path(folder)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        start = shard["start"]
        with file_system.open_input_stream(f"{path}/{shard['file']}") as stream:
            for doc_ids, lengths, packed in read_frames(stream):
                offsets = lengths_to_offsets(lengths)
                ids = simple8b.unpack(packed).astype("<u4").reshape(offsets[-1])
                columns = [doc_ids, start + offsets[:-1], np.diff(offsets)]
                yield pa.record_batch(
                    [*columns, binary_array(ids, 4 * offsets)],
                    ["doc_id", "start", "n_tokens", "ids"],
                )
                start += len(ids)
        if start != shard["start"] + shard["n_ids"]:
            raise ValueError(
                f"{shard['file']} does not hold the ids that the manifest lists"
            )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    shard_bytes: int = 32 << 20,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the ids to a new or empty ``folder``.

    A single shuffle range-partitions the texts by ``doc_id``, targeting ``shard_bytes`` of text per
    partition, and each task streams its partition to one file. Null text produces only the end id.
    Duplicate rows are preserved; ties on ``doc_id`` are broken by a hash of the text, and null ids
    sort first. Other columns are ignored, and an empty table produces an empty manifest.
    """
    spark = documents.sparkSession
    if any(files.list_names(spark, folder)):
        raise FileExistsError(f"{folder} is not empty")
    file_system, location = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(location)

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = max(
        -(-total_bytes // shard_bytes), spark.sparkContext.defaultParallelism
    )
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = spark.sparkContext.broadcast({"definition": definition})
    uri = files.to_qualified_uri(spark, folder)
    write_partition = partial(
        _write_shard, folder=uri, tokenizer=tokenizer, end_id=end_id
    )
    shard_metadata = (
        texts.withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(n_partitions, "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    # The manifest may span many files, so rename it into place only after all are written.
    temp_path = files.join(folder, f"{_MANIFEST_DIR}-unfinished")
    with staged(shard_metadata) as shards:
        _build_manifest(shards).write.parquet(temp_path)
    files.replace(spark, temp_path, files.join(folder, _MANIFEST_DIR))
    tokenizer.destroy()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32) per document."""
    manifest = spark.read.parquet(files.join(folder, _MANIFEST_DIR))
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_shards, folder=files.to_qualified_uri(spark, folder)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def query_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(documents, folder, get_tokenizer_path(TOKENIZER_FILE))
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
