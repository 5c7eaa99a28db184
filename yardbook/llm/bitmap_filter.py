"""Bitmap filter that prunes candidate set pairs with no false negatives.

Each element toggles one bit in its set's bitmap, which takes a few machine words. Shared elements
cancel when two bitmaps are XORed, so the Hamming distance is a lower bound on the size of the
symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2017). Unlike a MinHash signature,
this is as precise for near-duplicates as for unrelated texts. Elements unique to one input set are
counted separately, which reserves the bits for those that distinguish near-duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_WORD_BITS = 64
_BITS_PER_MEMBER = 1.5
# Prevents rounding error from pruning a pair that is exactly at the threshold.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Bitmaps:
    """Each set's size, count of unshared elements (``private``) and bitmap (a ``words`` column)."""

    sizes: np.ndarray
    private: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, hash_sets: list[np.ndarray]) -> Bitmaps:
        """Build bitmaps for one or more non-empty sets of 64-bit hashes."""
        sizes = np.array([len(hashes) for hashes in hash_sets])
        num_buckets = 1 << int(sizes.sum()).bit_length()
        buckets_by_set = [
            hashes.view(np.int64) & (num_buckets - 1) for hashes in hash_sets
        ]
        shared_buckets = np.flatnonzero(np.bincount(np.concatenate(buckets_by_set)) > 1)
        target_bits = min(len(shared_buckets), int(_BITS_PER_MEMBER * sizes.mean()))
        num_bits = _WORD_BITS * (target_bits // _WORD_BITS + 1)
        # An element alone in its bucket is private and is counted at the index after the last bit.
        bucket_to_bit = np.full(num_buckets, num_bits, np.int32)
        bucket_to_bit[shared_buckets] = np.arange(len(shared_buckets)) % num_bits
        private_counts = np.zeros(len(hash_sets), np.int64)
        words = np.zeros((num_bits // _WORD_BITS, len(hash_sets)), np.uint64)
        for set_idx, buckets in enumerate(buckets_by_set):
            toggle_counts = np.bincount(bucket_to_bit[buckets], minlength=num_bits + 1)
            private_counts[set_idx] = toggle_counts[num_bits]
            words[:, set_idx] = np.packbits(toggle_counts[:num_bits] & 1).view(
                np.uint64
            )
        return cls(sizes, private_counts, words)

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a candidate mask over all pairs of ``left`` and ``right`` sets.

        An entry is false only if the pair's Jaccard similarity is below ``threshold``.
        """
        min_distance = np.zeros((len(left), len(right)), np.int32)
        for left_words, right_words in zip(
            self.words[:, left, None], self.words[:, right]
        ):
            min_distance += np.bitwise_count(left_words ^ right_words)
        shared_counts = (self.sizes - self.private).astype(np.int32)
        np.maximum(
            min_distance,
            np.abs(shared_counts[left, None] - shared_counts[right]),
            out=min_distance,
        )
        # A matching pair's symmetric difference is at most this fraction of its combined size.
        distance_budget = (
            (1 - threshold) / (1 + threshold) * self.sizes - self.private + _TOLERANCE
        )
        return min_distance <= distance_budget[left, None] + distance_budget[right]
