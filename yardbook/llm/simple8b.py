"""Simple-8b encoding: bit-pack small integers into 64-bit words (Anh and Moffat, 2010).

The top four bits of a word select the count and bit width of the values in its other 60 bits, with
the first value in the lowest bits. Blocks are word-aligned, and per-block offsets allow random
access. Each id is stored as id + 1. Zero is an escape code meaning that the id is the next entry of
an uncompressed list, so that a rare large id does not force its neighbours into wide slots.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from yardbook.llm.batches import lengths_to_offsets

BLOCK_IDS = 256

# Values per word and bits per value, indexed by selector.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_MAX_ESCAPED_SHARE = 0.01


class Packed(NamedTuple):
    words: np.ndarray
    escaped: np.ndarray
    word_offsets: (
        np.ndarray
    )  # start of each block in words, followed by the total count
    escape_offsets: (
        np.ndarray
    )  # start of each block in escaped, followed by the total count


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _densest_selectors(widths: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position, within its block."""
    selectors = np.full(len(widths), len(COUNTS) - 1, np.uint8)
    remaining = np.resize(np.arange(BLOCK_IDS, 0, -1, dtype=np.int16), len(widths))
    max_bits, window = widths, 1
    for count, bits in zip(COUNTS[-2::-1], BITS[-2::-1]):
        max_bits = np.maximum(max_bits[: window - count], max_bits[count - window :])
        window = count
        fits = (max_bits <= bits) & (remaining[: len(max_bits)] >= count)
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def pack(ids: np.ndarray) -> Packed:
    """Pack unsigned 32-bit ids greedily, vectorized across blocks."""
    values = ids.astype(np.uint64) + 1
    widths = _bit_lengths(values)
    n_wider_than = len(ids) - np.cumsum(np.bincount(widths, minlength=BITS[-1] + 1))
    max_bits = next(
        bits for bits in BITS if n_wider_than[bits] <= _MAX_ESCAPED_SHARE * len(ids)
    )
    escapes = np.flatnonzero(widths > max_bits)
    values[escapes] = widths[escapes] = 0

    best_selectors = _densest_selectors(widths)
    block_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    is_word_start = np.zeros(len(ids), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + np.take(COUNTS, best_selectors[positions])
        positions, ends = positions[positions < ends], ends[positions < ends]

    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        bases = starts[indices]
        slots = range(COUNTS[selector])
        words[indices] |= sum(
            values[bases + slot] << (slot * BITS[selector]) for slot in slots
        )
    offsets = (
        np.searchsorted(pos, block_offsets).astype(np.uint32)
        for pos in (starts, escapes)
    )
    return Packed(words, ids[escapes].astype(np.uint32), *offsets)


def unpack(packed: Packed, first_block: int = 0, end_block: int = -1) -> np.ndarray:
    """Decode the ids in a range of blocks (all by default), reading only those blocks' words."""
    words = packed.words[
        packed.word_offsets[first_block] : packed.word_offsets[end_block]
    ]
    escaped = packed.escaped[
        packed.escape_offsets[first_block] : packed.escape_offsets[end_block]
    ]
    selectors = (words >> 60).astype(np.intp)
    starts = lengths_to_offsets(np.take(COUNTS, selectors))
    values = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        bases = starts[indices]
        payload = words[indices]
        bits = BITS[selector]
        for slot in range(COUNTS[selector]):
            values[bases + slot] = payload >> (slot * bits) & ((1 << bits) - 1)
    ids = values.astype(np.uint32) - 1
    ids[values == 0] = escaped
    return ids
