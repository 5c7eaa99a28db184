"""Minimizer-based splitting of texts into excerpts, so identical windows always share a key.

A window's anchor is its minimizer: the shorter, fixed-length substring with the lowest hash, with
ties broken by leftmost position. Identical windows have the same anchor at the same offset. An
excerpt is a run of consecutive windows that share an anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from yardbook.llm.batches import expand_ranges

_WINDOWS_PER_STEP = 1 << 15
_MIN_PERIODIC_REPEATS = 1000
_MULTIPLIER = 0x9E3779B97F4A7C15


class Excerpts(NamedTuple):
    text: np.ndarray  # index of the source text
    first: np.ndarray  # offset of the first window within that text
    windows: np.ndarray  # number of windows
    lead: np.ndarray  # offset of the anchor within the first window
    key: np.ndarray  # hash of the anchor


def anchor_bytes(window: int) -> int:
    """Return the anchor length: the largest power of two up to ``window / 4``, but at least 8."""
    return max(8, 1 << (window.bit_length() - 3))


def _anchor_hashes(data: np.ndarray, anchor_length: int) -> np.ndarray:
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * _MULTIPLIER
    hashes ^= hashes >> 29
    span = 8
    while span < anchor_length:
        hashes = hashes[:-span] * pow(_MULTIPLIER, span, 1 << 64) + hashes[span:]
        span *= 2
    return hashes * _MULTIPLIER


def _anchor_changes(data: np.ndarray, start: int, window: int) -> np.ndarray:
    """Return stacked run starts, anchor offsets and keys for the chunk of windows at ``start``."""
    anchor_length = anchor_bytes(window)
    hashes = _anchor_hashes(
        data[start : start + _WINDOWS_PER_STEP + window - 1], anchor_length
    )
    minimizers = hashes >> 24 << 24 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    num_candidates = window - anchor_length + 1
    while span < num_candidates:
        stride = min(span, num_candidates - span)
        minimizers = np.minimum(minimizers[:-stride], minimizers[stride:])
        span += stride
    run_starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
    anchor_offsets = (minimizers[run_starts] & 0xFFFFFF).astype(np.int64)
    return np.stack(
        [
            run_starts + start,
            anchor_offsets + start,
            hashes[anchor_offsets].view(np.int64),
        ]
    )


def _flag_periodic_repeats(
    data: np.ndarray, starts: np.ndarray, excerpts: Excerpts, window: int
) -> np.ndarray:
    """Flag excerpts that duplicate the previous two, in periodic text with many such repeats."""
    periods = excerpts.windows[1:]
    is_candidate = (
        (np.diff(excerpts.key) == 0)
        & (np.diff(excerpts.windows) == 0)
        & (np.diff(starts) == periods)
    )
    is_duplicate = np.zeros(len(starts), bool)
    for period in np.flatnonzero(
        np.bincount(periods[is_candidate]) >= _MIN_PERIODIC_REPEATS
    ):
        indices = np.flatnonzero(is_candidate & (periods == period)) + 1
        mismatches = np.flatnonzero(data[period:] != data[:-period])
        lo, hi = np.searchsorted(
            mismatches, [starts[indices] - period, starts[indices] + window - 1]
        )
        is_duplicate[indices] = lo == hi
    return is_duplicate & np.roll(is_duplicate, 1)


def extract_excerpts(data: np.ndarray, offsets: np.ndarray, window: int) -> Excerpts:
    """Extract excerpts from the texts in ``data``, which are delimited by ``offsets``.

    Every window belongs to exactly one excerpt, except that only the first two excerpts are kept
    from a long series of identical ones, such as a run of a single character.
    """
    if len(data) < window:
        return Excerpts(*np.zeros((5, 0), np.int64))
    chunk_starts = range(0, len(data) - window + 1, _WINDOWS_PER_STEP)
    changes = np.hstack(
        [_anchor_changes(data, start, window) for start in chunk_starts]
    )
    run_starts, anchor_offsets, keys = changes[:, np.diff(changes[1], prepend=-1) != 0]
    run_ends = np.append(run_starts[1:], len(data))

    # Runs are computed over the whole batch, so clip them to the windows within each text.
    eligible_texts = np.flatnonzero(np.diff(offsets) >= window)
    first_run_idx = np.searchsorted(run_starts, offsets[eligible_texts], "right") - 1
    run_counts = (
        np.searchsorted(run_starts, offsets[eligible_texts + 1] - window, "right")
        - first_run_idx
    )
    run_idx = expand_ranges(first_run_idx, run_counts)
    text_idx = np.repeat(eligible_texts, run_counts)
    starts = np.maximum(run_starts[run_idx], offsets[text_idx])
    ends = np.minimum(run_ends[run_idx], offsets[text_idx + 1] - window + 1)
    excerpts = Excerpts(
        text_idx,
        starts - offsets[text_idx],
        ends - starts,
        anchor_offsets[run_idx] - starts,
        keys[run_idx],
    )
    keep_mask = ~_flag_periodic_repeats(data, starts, excerpts, window)
    return Excerpts(*(column[keep_mask] for column in excerpts))
