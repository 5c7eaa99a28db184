"""Working on Arrow batches inside tasks, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for the arrays derived from a slice to stay in the processor's cache.
SLICE_BYTES = 1 << 18


def iter_slices(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut texts or lists into slices of at most ``max_size`` bytes or elements.

    A value that is larger on its own gets a slice to itself and is never shortened.
    """
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    before = lengths_to_offsets(measure(values).fill_null(0).to_numpy() + 1)
    first = 0
    while first < len(values):
        end = max(
            first + 1,
            int(np.searchsorted(before, before[first] + max_size, "right")) - 1,
        )
        yield slice(first, end)
        first = end


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in :func:`slices` of one of their columns."""
    for batch in batches:
        yield from (batch[part] for part in iter_slices(batch[column], max_size))


def make_batched_udf(
    compute: Callable[..., pa.Array], return_type: str, max_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Make a column function that calls ``compute`` on :func:`slices` of its first argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        parts = iter_slices(columns[0], max_size)
        return pa.concat_arrays(
            [compute(*(column[part] for column in columns)) for part in parts]
        )

    apply.__name__ = compute.__name__
    return F.arrow_udf(apply, return_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by a non-null ``key`` so that no key is in two of them."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key]
        last_group = pc.index(keys, keys[-1]).as_py()
        if last_group or (waiting and waiting[0][key][0] != keys[0]):
            yield pa.concat_batches([*waiting, batch[:last_group]])
            waiting = []
        waiting.append(batch[last_group:])
    if waiting:
        yield pa.concat_batches(waiting)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` in a row, and the offsets between them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    before = lengths_to_offsets(lengths)
    return np.repeat(starts - before[:-1], lengths) + np.arange(before[-1])


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
