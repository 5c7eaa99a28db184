"""Tokenize batches of text into lower-cased words, represented as 64-bit hashes with offsets."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from yardbook.llm.batches import mix64, lengths_to_offsets, runs, iter_slices

_HASH_BASE = 0x9E3779B97F4A7C15
_BLOCK_BITS = 15
_BLOCK = 1 << _BLOCK_BITS


def is_alphanumeric(character: str) -> bool:
    return character.isalnum()


def is_visible(character: str) -> bool:
    return not character.isspace()


def _powers(step: int, count: int) -> np.ndarray:
    """Return the hash base raised to 0, ``step``, 2 * ``step`` and so on, modulo 2**64."""
    factors = np.full(count, pow(_HASH_BASE, step, 1 << 64), np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def _hash_characters(text: str, is_word_char: Callable[[str], bool]) -> np.ndarray:
    """Return the hash of each lower-cased character, or 0 for non-word characters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points))
    lowered = [
        ord(c.lower()[0]) + 1 if is_word_char(c) else 0
        for c in map(chr, alphabet.tolist())
    ]
    lookup = np.empty(alphabet[-1] + 1, np.uint64)
    lookup[alphabet] = mix64(np.array(lowered, np.uint64))
    return lookup.take(code_points)


class Words:
    """A tokenized batch of texts. A word is a maximal run of characters passing ``is_word_char``.

    Text ``i`` contains words ``offsets[i]`` to ``offsets[i + 1]``. ``starts`` and ``ends`` are
    code point offsets into the batch, in which text ``i`` begins at ``text_starts[i]``.
    """

    def __init__(
        self, texts: pa.Array, is_word_char: Callable[[str], bool] = is_alphanumeric
    ):
        strings = [text or "" for text in texts.to_pylist()]
        joined = " ".join([*strings, ""])
        block_starts = range(0, len(joined), _BLOCK)
        word_mask = np.empty(len(joined), bool)
        self._sums = np.zeros(len(joined) + 1, np.uint64)
        powers = _powers(1, _BLOCK)
        for start, scale in zip(block_starts, _powers(_BLOCK, len(block_starts))):
            hashes = _hash_characters(joined[start : start + _BLOCK], is_word_char)
            word_mask[start : start + _BLOCK] = hashes != 0
            self._sums[start + 1 : start + 1 + _BLOCK] = (
                hashes * powers[: len(hashes)] * scale
            )
        np.cumsum(self._sums, out=self._sums)

        self.text_starts = lengths_to_offsets([len(text) + 1 for text in strings])
        self.starts, self.ends = runs(word_mask)
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self._shifts = _powers(-1, _BLOCK)[self.starts & (_BLOCK - 1)]
        self._shifts *= _powers(-_BLOCK, len(block_starts))[self.starts >> _BLOCK_BITS]

    def hashes(
        self, stem_length: int | None = None, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return polynomial hashes of the words at ``indices``, truncated to ``stem_length``."""
        starts = self.starts[indices]
        ends = self.ends[indices]
        ends = np.minimum(ends, starts + stem_length) if stem_length else ends
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[indices])

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` consecutive word hashes."""
    count = max(len(hashes) - size + 1, 0)
    combined = np.zeros(count, np.uint64)
    for position in range(size):
        combined *= _HASH_BASE
        combined += hashes[position : position + count]
    return mix64(combined)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes. A text under n words is one shingle."""
    sets = []
    for batch_slice in iter_slices(texts):
        words = Words(texts[batch_slice], is_visible)
        hashes = words.hashes()
        ngrams = ngram_hashes(hashes, n)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= n:
                shingles = np.sort(ngrams[start : end - n + 1])
                sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
            else:
                sets.append(ngram_hashes(hashes[start:end], max(end - start, 1)))
    return sets
