"""Column-wise construction of a string collection's Burrows-Wheeler transform and LCP array.

Strings are processed right to left, and each pass adds one symbol, and so one suffix, per string.
A pass streams the partial arrays from one spill file to the next in chunks, merging in the new rows
and computing the insert positions for the next column (Cox, Garofalo, Rosone and Sciortino,
"Lightweight LCP construction for very large collections of strings", 2016). The arrays are never
fully loaded into memory. Runtime is quadratic in the string length in symbols, so each symbol packs
eight bytes; LCP values are still exact to the byte.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from yardbook.sources.files import resolve_arrow_path

SYMBOL_BYTES = 8
# Small enough for the arrays derived from a chunk to stay in the CPU cache.
CHUNK_ROWS = 1 << 16

_NO_SYMBOL = 0
_ROW = np.dtype([("code", np.uint32), ("position", np.uint32), ("common", np.uint16)])
_RAW_ROW = np.dtype((np.void, _ROW.itemsize))


class BwtChunk(NamedTuple):
    """A contiguous range of the sorted non-empty suffixes, with one entry per suffix."""

    preceding: np.ndarray  # symbol before the suffix; 0 at the start of a string
    position: np.ndarray  # start offset of the suffix, in symbols
    common_bytes: np.ndarray  # LCP with the previous suffix in sort order


class _PassUpdate(NamedTuple):
    """The changes applied in one pass. Row indices are ascending and refer to the pass's output."""

    total_rows: int
    rows: np.ndarray  # insert positions of the new suffixes
    codes: np.ndarray
    positions: np.ndarray
    changed: np.ndarray  # rows whose predecessor in sort order changes
    common: np.ndarray


class _SpillFiles:
    """Manages the spill files in ``folder`` that store the partial arrays between passes."""

    def __init__(self, folder: str):
        self._file_system, self._folder = resolve_arrow_path(folder)
        self._written: list[str] = []

    def read_last(self) -> pa.NativeFile:
        """Open the latest spill file and delete the older ones."""
        self._remove(kept=1)
        if not self._written:
            return pa.BufferReader(b"")
        return self._file_system.open_input_stream(self._written[0])

    def write_next(self) -> pa.NativeFile:
        path = f"{self._folder}/{uuid.uuid4().hex}.bwt"
        stream = self._file_system.open_output_stream(path)
        self._written.append(path)
        return stream

    def close(self) -> None:
        self._remove(kept=0)

    def _remove(self, kept: int) -> None:
        while len(self._written) > kept:
            self._file_system.delete_file(self._written.pop(0))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    minima = np.empty(len(starts), values.dtype)
    levels = np.frexp(ends - starts)[1] - 1
    for level in range(levels.max(initial=-1) + 1):
        queries = np.flatnonzero(levels == level)
        width = 1 << level
        minima[queries] = np.minimum(
            values[starts[queries]], values[ends[queries] - width]
        )
        values = np.minimum(values[:-width], values[width:])
    return minima


class _LcpTracker:
    """Answers LCP queries between a row of the current chunk and any earlier row.

    The result is the minimum LCP value between the two rows. From earlier chunks, only values
    smaller than all later ones can be that minimum, and there are fewer of those than there are
    bytes in a string.
    """

    def __init__(self):
        self.first_row = 0
        self._earlier_rows = np.zeros(0, np.int64)
        self._values = np.zeros(0, np.uint16)

    def advance(self, lcp: np.ndarray) -> None:
        """Advance to the next chunk, given its LCP values."""
        suffix_minima = np.minimum.accumulate(self._values[::-1])[::-1]
        keep_mask = np.ones(len(suffix_minima), bool)
        keep_mask[:-1] = suffix_minima[:-1] < suffix_minima[1:]
        earlier_mask, latest_mask = np.split(keep_mask, [len(self._earlier_rows)])
        latest_rows = self.first_row + np.flatnonzero(latest_mask)
        self._earlier_rows = np.concatenate(
            [self._earlier_rows[earlier_mask], latest_rows]
        )
        self._values = np.concatenate([suffix_minima[keep_mask], lcp])
        self.first_row += len(latest_mask)

    def between(self, start_rows: np.ndarray, end_rows: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self._earlier_rows, start_rows, "right")
        starts += np.maximum(start_rows + 1 - self.first_row, 0)
        ends = len(self._earlier_rows) + end_rows + 1 - self.first_row
        return _range_minima(self._values, starts, ends)


class _LfMapping:
    """Computes the LF mapping over one pass's chunks to find the next pass's insert positions.

    Sorting rows by symbol and then by index gives the order of their left-extended suffixes. Only
    rows that share a symbol with a new row need ranking. Each is encoded as a tag: twice its row
    index, plus one if this pass inserts it.
    """

    def __init__(self, alphabet: np.ndarray):
        self._alphabet = alphabet
        self._totals, self._seen, self._last_marks = np.zeros(
            (3, len(alphabet)), np.uint32
        )

    def begin(self, update: _PassUpdate) -> None:
        """Initialize state for the pass that applies ``update``."""
        codes = update.codes[update.codes != _NO_SYMBOL]
        self._added, counts = np.unique(codes, return_counts=True)
        self._totals[self._added] += counts.astype(np.uint32)
        self._seen[self._added] = self._last_marks[self._added] = 0
        self._is_added = np.zeros(len(self._alphabet), bool)
        self._is_added[self._added] = True
        self._prefixes, self._found = _LcpTracker(), []

    def watch(self, chunk: np.ndarray, is_new: np.ndarray) -> None:
        self._prefixes.advance(chunk["common"])
        first_row = self._prefixes.first_row
        rows = np.flatnonzero(self._is_added.take(chunk["code"]))
        sort_keys = (
            chunk["code"][rows].astype(np.int64) << 32
            | 2 * (first_row + rows) + is_new[rows]
        )
        sort_keys.sort()
        codes = sort_keys >> 32
        tags = sort_keys.astype(np.uint32)
        bounds = np.flatnonzero(
            np.diff(codes, prepend=_NO_SYMBOL, append=_NO_SYMBOL) != 0
        )
        starts, symbols = bounds[:-1], codes[bounds[:-1]]
        prev_tags = np.roll(tags, 1)
        prev_tags[starts] = self._last_marks[symbols]

        queries = np.flatnonzero((tags | prev_tags) & 1 != 0)
        prev_rows, curr_rows = (
            side[queries].astype(np.int64) >> 1 for side in (prev_tags, tags)
        )
        ranks = (
            self._seen[codes[queries]]
            + queries
            - starts[np.searchsorted(starts, queries, "right") - 1]
        )
        lcp = np.zeros(len(queries), np.uint16)
        has_prev = ranks > 0
        lcp[has_prev] = SYMBOL_BYTES + self._prefixes.between(
            prev_rows[has_prev], curr_rows[has_prev]
        )
        rows = curr_rows - first_row
        self._found.append(
            (codes[queries], ranks, lcp, is_new[rows], chunk["position"][rows])
        )
        self._seen[symbols] += np.diff(bounds).astype(np.uint32)
        self._last_marks[symbols] = tags[bounds[1:] - 1]

    def next_column(self, num_strings: int, preceding_codes: np.ndarray) -> _PassUpdate:
        codes, ranks, lcp, is_new, positions = map(np.concatenate, zip(*self._found))
        bucket_ends = num_strings + np.cumsum(self._totals, dtype=np.uint32)
        rows = bucket_ends[codes - 1] + ranks
        boundary_codes, boundary_lcp = self._borders()
        changed_rows = np.concatenate(
            [rows[ranks > 0], bucket_ends[boundary_codes - 1]]
        )
        lcp = np.concatenate([lcp[ranks > 0], boundary_lcp])

        insert_order = np.flatnonzero(is_new)[np.argsort(rows[is_new])]
        change_order = np.argsort(changed_rows)
        starts = positions[insert_order] - 1
        inserts = rows[insert_order], preceding_codes[starts], starts
        return _PassUpdate(
            int(bucket_ends[-1]),
            *inserts,
            changed_rows[change_order],
            lcp[change_order],
        )

    def _borders(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code and LCP of each bucket whose first row may be new or follow a new row."""
        present = np.flatnonzero(self._totals != 0)
        is_added = self._is_added[present]
        indices = np.flatnonzero(is_added | np.roll(is_added, 1))
        diff_bits = (
            self._alphabet[present[indices - 1]] ^ self._alphabet[present[indices]]
        )
        byte_limits = np.uint64(256) ** np.arange(SYMBOL_BYTES, dtype=np.uint64)
        lcp = SYMBOL_BYTES - np.searchsorted(byte_limits, diff_bits, "right")
        return present[indices], np.where(indices > 0, lcp, 0)


def _merge_chunks(
    source: pa.NativeFile, update: _PassUpdate, chunk_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge ``update`` into ``source``, yielding each chunk with a mask of its new rows."""
    for first_row in range(0, update.total_rows, chunk_rows):
        chunk = np.zeros(min(chunk_rows, update.total_rows - first_row), _ROW)
        added, changed = (
            slice(*np.searchsorted(rows, [first_row, first_row + len(chunk)]))
            for rows in (update.rows, update.changed)
        )
        new_rows = update.rows[added] - first_row
        is_existing = np.ones(len(chunk), bool)
        is_existing[new_rows] = False
        existing_bytes = source.read((len(chunk) - len(new_rows)) * _ROW.itemsize)
        chunk.view(_RAW_ROW)[is_existing] = np.frombuffer(existing_bytes, _RAW_ROW)
        chunk["code"][new_rows], chunk["position"][new_rows] = (
            update.codes[added],
            update.positions[added],
        )
        chunk["common"][update.changed[changed] - first_row] = update.common[changed]
        yield chunk, ~is_existing


def build_bwt(
    data: np.ndarray, offsets: np.ndarray, folder: str, chunk_rows: int = CHUNK_ROWS
) -> Iterator[BwtChunk]:
    """Build the BWT of the non-empty byte strings in ``data``, delimited by symbol ``offsets``.

    Yields chunks of at most ``chunk_rows`` suffixes in sorted order. ``folder`` is the directory
    URI for spill files, one per symbol of the longest string. All of them are cleaned up.
    """
    alphabet, codes = np.unique(data.view(">u8").astype(np.uint64), return_inverse=True)
    alphabet = np.insert(alphabet, _NO_SYMBOL, 0)
    codes = codes.astype(np.uint32) + 1
    preceding_codes = np.roll(codes, 1)
    preceding_codes[offsets[:-1]] = _NO_SYMBOL

    # The empty suffixes, one per string, always occupy the first rows.
    num_strings = len(offsets) - 1
    ends = offsets[1:]
    empty = np.zeros(0, np.int64)
    update = _PassUpdate(
        num_strings, np.arange(num_strings), codes[ends - 1], ends, empty, empty
    )
    lf_mapping = _LfMapping(alphabet)
    with closing(_SpillFiles(folder)) as spill_files:
        for _ in range(np.diff(offsets).max()):
            lf_mapping.begin(update)
            with spill_files.read_last() as source, spill_files.write_next() as sink:
                for chunk, is_new in _merge_chunks(source, update, chunk_rows):
                    sink.write(chunk.view(np.uint8))
                    lf_mapping.watch(chunk, is_new)
            update = lf_mapping.next_column(num_strings, preceding_codes)

        with spill_files.read_last() as source:
            for chunk_index, (chunk, _) in enumerate(
                _merge_chunks(source, update, chunk_rows)
            ):
                if len(rows := chunk[max(num_strings - chunk_index * chunk_rows, 0) :]):
                    positions = rows["position"].astype(np.int64)
                    yield BwtChunk(alphabet[rows["code"]], positions, rows["common"])
