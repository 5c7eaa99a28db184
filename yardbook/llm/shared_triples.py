"""Upper bound on the number of word triples (trigrams) a window shares with any single item.

With thousands of items, most trigrams of ordinary prose occur in some item, but few of a window's
trigrams occur in the same one. An inverted index therefore maps each trigram to the items that
contain it. Common trigrams, such as those of a question template, have no posting list and count
towards every item. This bounds the work per word of text and never underestimates the overlap.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from yardbook.llm.batches import lengths_to_offsets, expand_ranges
from yardbook.llm.words import ngram_hashes

MAX_LISTED = 8


class Hits(NamedTuple):
    """Trigrams that a text shares with the items, identified by their first word's position."""

    common_before: np.ndarray  # number of common trigrams before each position
    items: np.ndarray  # item of each posting list hit, sorted by item and position
    places: np.ndarray

    def most_shared(
        self, starts: np.ndarray, width: int, item_mask: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each window's overlap with any single item in ``item_mask``.

        Each window covers ``width`` trigrams from its position in ``starts``.
        """
        length = len(self.common_before) - 1
        hit_mask = item_mask[self.items]
        positions = self.places[hit_mask]
        keys = self.items[hit_mask] * (length + width) + positions
        # Moving a window forward to its first hit for an item never reduces their overlap.
        best = np.zeros(length + width, np.int64)
        np.maximum.at(
            best, positions, np.searchsorted(keys, keys + width) - np.arange(len(keys))
        )
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            best = np.maximum(best[:-step], best[step:])
            covered = covered + step
        n_common = (
            self.common_before.take(starts + width, mode="clip")
            - self.common_before[starts]
        )
        return best[starts] + n_common


class TripleIndex:
    """Inverted index from trigrams to items, built from hashed ``words`` and their ``item_ids``."""

    def __init__(self, words: np.ndarray, item_ids: np.ndarray):
        valid_starts = np.flatnonzero(item_ids[:-2] == item_ids[2:])
        codes, trigrams = pd.factorize(ngram_hashes(words, 3)[valid_starts])
        stride = item_ids.max(initial=0) + 1
        codes, items = np.divmod(
            np.unique(codes * stride + item_ids[valid_starts]), stride
        )
        item_counts = np.bincount(codes)
        has_postings = item_counts <= MAX_LISTED
        self._triples = pd.Index(trigrams)
        self._offsets = lengths_to_offsets(item_counts * has_postings)
        self._items = items[has_postings[codes]]

    def hits(self, words: np.ndarray, candidate_starts: np.ndarray) -> Hits:
        """Look up the text's trigrams at ``candidate_starts``, which must be in ascending order."""
        codes = self._triples.get_indexer(ngram_hashes(words, 3)[candidate_starts])
        positions = candidate_starts[codes >= 0]
        codes = codes[codes >= 0]
        posting_starts = self._offsets[codes]
        counts = self._offsets[codes + 1] - posting_starts
        is_common = np.zeros(len(words), bool)
        is_common[positions[counts == 0]] = True
        items = self._items[expand_ranges(posting_starts, counts)]
        order = np.argsort(items, kind="stable")
        return Hits(
            lengths_to_offsets(is_common), items[order], positions.repeat(counts)[order]
        )
