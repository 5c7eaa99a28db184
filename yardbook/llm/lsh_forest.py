"""A MinHash LSH forest (Bawa, Condie and Ganesan, "LSH forest", 2005).

Each set has one label per tree, made of several MinHash values. A tree's sorted labels are the
leaves of a prefix trie, and two sets of similarity ``s`` share a trie node at depth ``d`` with
probability ``s ** d``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from yardbook.llm.batches import mix64

_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class Forest:
    """LSH forest parameters. ``target_recall`` is the probability of finding all matches of a set."""

    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 32
    depth: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 < self.trees < 64:
            raise ValueError(
                "threshold must be in (0, 1], and there must be 1 to 63 trees"
            )
        if self.miss_chance(1) > 1 - self.target_recall:
            raise ValueError("the target recall needs more trees at this threshold")

    def miss_chance(self, prefix_length: int) -> float:
        """Return the probability that a pair at the threshold shares no prefix of this length."""
        return (1 - self.threshold**prefix_length) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The minimum prefix length: one less than the longest meeting the target for one match."""
        lengths = range(1, self.depth + 1)
        max_length = max(
            n for n in lengths if self.miss_chance(n) <= 1 - self.target_recall
        )
        return max(1, max_length - 1)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute 16-bit MinHash values, indexed by (set, tree, level)."""
        seeds = np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)
        multipliers = mix64(seeds).astype(np.uint32) | 1
        minhashes = np.full((len(sets), len(seeds)), 0xFFFFFFFF, np.uint32)
        for signature, shingles in zip(minhashes, sets):
            shingles = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = shingles[start : start + _SHINGLES_PER_BATCH] * multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return (
            (minhashes * 0x9E3779B1 >> 16)
            .astype(np.uint16)
            .reshape(-1, self.trees, self.depth)
        )

    def subtrees(self, signature: Column | str) -> Column:
        """Return, for each tree, a hash of the subtree that contains all of a set's candidates."""
        prefixes = (
            F.substring(signature, 2 * self.depth * tree + 1, 2 * self.shortest_prefix)
            for tree in range(self.trees)
        )
        return F.array(
            *(F.xxhash64(F.lit(tree), prefix) for tree, prefix in enumerate(prefixes))
        )

    def _trie_nodes(self, signatures: np.ndarray) -> np.ndarray:
        """Return the node ids on the path to each set's leaf, indexed by (level, tree, set)."""
        labels = signatures.T
        order = np.lexsort(labels[::-1])
        trees = np.arange(self.trees)[:, None]
        leaves = labels[:, trees, order]
        branches = np.logical_or.accumulate(leaves[..., 1:] != leaves[..., :-1], axis=0)
        nodes = np.zeros(labels.shape, np.min_scalar_type(len(signatures)))
        nodes[:, trees, order[:, 1:]] = np.cumsum(branches, axis=2)
        return nodes

    def candidates(
        self, signatures: np.ndarray, left: slice, right: slice, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidates among the ``allowed`` left-right pairs, with their first shared tree.

        Each set starts with its full labels and shortens the prefix in all trees at once. It stops
        when the target recall would hold even if each of its candidates so far implied one more
        match at the threshold, so sets in dense regions use shorter prefixes than isolated ones.
        """
        nodes = self._trie_nodes(signatures)

        def shares_prefix(prefix_length: int) -> np.ndarray:
            return (
                nodes[prefix_length - 1, :, left, None]
                == nodes[prefix_length - 1, :, None, right]
            )

        is_candidate = np.zeros_like(allowed)
        is_active = np.ones(len(signatures), bool)
        for prefix_length in range(self.depth, self.shortest_prefix - 1, -1):
            is_pending = (
                allowed
                & ~is_candidate
                & (is_active[left, None] | is_active[None, right])
            )
            if not is_pending.any():
                break
            is_candidate |= is_pending & shares_prefix(prefix_length).any(axis=0)
            estimated_matches = np.ones(len(signatures))
            estimated_matches[left] += is_candidate.sum(axis=1)
            estimated_matches[right] += is_candidate.sum(axis=0)
            is_active = (
                estimated_matches * self.miss_chance(prefix_length)
                > 1 - self.target_recall
            )

        a, b = np.nonzero(is_candidate)
        tree_priority = np.arange(self.trees, 0, -1, dtype=np.uint8)[:, None, None]
        first_tree = (
            self.trees
            - (shares_prefix(self.shortest_prefix) * tree_priority).max(axis=0)[a, b]
        )
        return a + left.start, b + right.start, first_tree.astype(np.int64)
