"""Locality-sensitive hashing of word windows under edit distance.

The CGK embedding is a random walk over a window: each step emits the current word, then a random
bit derived from the step and the word decides whether to advance. Two walks misaligned by an edit
tend to realign, which maps edit distance to Hamming distance (Chakraborty, Goldenberg and Koucký,
2016). Sampling a few coordinates of the embedding then gives a locality-sensitive hash, and
repeating both steps with independent randomness improves recall (Zhang and Zhang, "EmbedJoin",
2017).
"""

from __future__ import annotations

import numpy as np

PADDING_SYMBOL = 0
SAMPLED_COORDINATES = 4
MAX_REPETITIONS = 4096

_TRIALS = 500


class WindowHashes:
    """Independent hash functions for windows of ``width`` symbols.

    Each symbol must be an odd 32-bit integer or ``PADDING_SYMBOL``.
    """

    def __init__(self, width: int, repetitions: int):
        rng = np.random.default_rng([width, repetitions])
        # On average, a walk needs 2 * width steps to consume every word.
        shape = (2 * width, repetitions)
        self.width, self.repetitions = width, repetitions
        self._coins = rng.integers(1 << 32, size=shape, dtype=np.uint32) | 1
        is_sampled = rng.random(shape).argsort(axis=0) < SAMPLED_COORDINATES
        self._weights = (
            rng.integers(1 << 32, size=shape, dtype=np.uint32) | 1
        ) * is_sampled

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a hash key per window and repetition. Keys never collide across repetitions."""
        # A walk never advances past padding, because the random bit for padding is always 0.
        symbols = np.pad(
            windows, [(0, 0), (0, 1)], constant_values=PADDING_SYMBOL
        ).ravel()
        positions = np.arange(0, len(symbols), self.width + 1)[:, None].repeat(
            self.repetitions, 1
        )
        hashes = np.zeros(positions.shape, np.uint32)
        for multipliers, weights in zip(self._coins, self._weights):
            emitted = symbols.take(positions)
            hashes += emitted * weights
            positions += emitted * multipliers >> 31
        return hashes.astype(np.int64) * self.repetitions + np.arange(self.repetitions)


def _generate_edited_pairs(width: int, num_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return random windows and copies with ``num_edits`` substitutions, inserts or deletes."""
    rng = np.random.default_rng(width)
    source, new_symbols = (
        rng.integers(1 << 32, size=(2, _TRIALS, 2 * width), dtype=np.uint32) | 1
    )
    is_edited = np.zeros(source.shape, bool)
    is_edited[:, :width] = rng.random((_TRIALS, width)).argsort(axis=1) < num_edits
    edit_type = rng.integers(3, size=source.shape)
    candidates = np.stack([new_symbols, source], axis=2).reshape(_TRIALS, -1)
    is_used = np.stack(
        [is_edited & (edit_type < 2), ~is_edited | (edit_type == 0)], axis=2
    )
    used_indices = np.argsort(~is_used.reshape(_TRIALS, -1), axis=1, kind="stable")[
        :, :width
    ]
    return source[:, :width], np.take_along_axis(candidates, used_indices, axis=1)


def calibrate_hashes(width: int, num_edits: int, target_recall: float) -> WindowHashes:
    """Add repetitions until trial pairs with ``num_edits`` edits reach ``target_recall``."""
    originals, edited = _generate_edited_pairs(width, num_edits)
    repetitions = 8
    while repetitions <= MAX_REPETITIONS:
        hashes = WindowHashes(width, repetitions)
        if (hashes.keys(originals) == hashes.keys(edited)).any(
            axis=1
        ).mean() >= target_recall:
            return hashes
        repetitions += repetitions // 2
    raise ValueError(
        f"a recall of {target_recall} is out of reach at {num_edits} edits in {width}"
    )
