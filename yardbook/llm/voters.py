"""Cheap, noisy labelling functions (voters) for toxicity: word lists, regexes and learned lexicons.

A term is a word or one of its stems (prefixes of three to eight characters), stored as a hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from yardbook.llm.batches import mix64
from yardbook.llm.words import Words

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# A term is counted once per distinct matching word in a text, up to this cap.
MAX_TERM_COUNT = 3
# A term whose coverage gain, net of its false positive cost, is below this is treated as noise.
MIN_GAIN = 4
LEARNED_LEXICONS = 8

# Common abusive English words, by category.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile loser losers jerk clown fool dumbass",
    "contempt": "stupid dumb pathetic worthless disgusting brainless despicable",
    "dehumanising": "scum scumbag trash vermin filth subhuman",
    "profanity": "fuck fucking shit bullshit asshole bastard bitch crap",
    "dismissal": "stfu gtfo kys",
}
PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re)? (?:an? |so )?(?:idiot|moron|loser|fool|stupid|dumb)\b",
    "threats": r"(?i)\b(?:kill|hurt|beat|destroy|shoot) (?:you|yourself)\b",
    "commands": r"(?i)\b(?:shut up|go to hell|drop dead|get lost|go die)\b",
    "masked_words": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)",
    "shouting": r"[A-Z]{3} [A-Z]{3,}!",
}


def extract_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and terms for each text's distinct words, then for each stem length."""
    hashes, text_ids = words.hashes(), words.owners()
    is_duplicate = pd.Index(
        (hashes + mix64(text_ids.view(np.uint64))).view(np.int64)
    ).duplicated()
    indices = np.flatnonzero(~is_duplicate)
    yield text_ids[indices], hashes[indices].view(np.int64)
    for length in STEM_LENGTHS:
        indices = indices[words.ends[indices] - words.starts[indices] >= length]
        yield text_ids[indices], (words.hashes(length, indices) + length).view(np.int64)


class Vocabulary:
    """A list of distinct terms to be counted in texts."""

    def __init__(self, terms: Sequence[int]):
        self.terms = np.asarray(terms, np.int64)

    def counts(self, words: Words) -> np.ndarray:
        """Return the document-term matrix, with counts capped at ``MAX_TERM_COUNT``."""
        index = pd.Index(self.terms)
        prefilter = np.zeros(1 << 16, bool)
        prefilter[self.terms & 0xFFFF] = True
        counts = np.zeros((len(words.offsets) - 1, len(index)), np.int32)
        for text_ids, terms in extract_terms(words):
            candidates = np.flatnonzero(prefilter[terms & 0xFFFF])
            columns = index.get_indexer(terms[candidates])
            np.add.at(
                counts, (text_ids[candidates[columns >= 0]], columns[columns >= 0]), 1
            )
        return np.minimum(counts, MAX_TERM_COUNT).astype(np.uint8)


def lexicon_terms() -> list[np.ndarray]:
    """Return the term hashes for each lexicon in ``LEXICONS``."""
    words = Words(pa.array(LEXICONS.values()))
    return np.split(words.hashes().view(np.int64), words.offsets[1:-1])


def pattern_hits(texts: pa.Array) -> np.ndarray:
    """Return a boolean matrix of which ``PATTERNS`` each text matches."""
    return np.column_stack(
        [pc.match_substring_regex(texts, p) for p in PATTERNS.values()]
    )


def false_positive_cost(counts: np.ndarray) -> np.ndarray:
    """Return the penalty for a term's count in a non-toxic text, discounting the first use."""
    return 2 * counts - np.float32(1.5) * (counts > 0)


def select_covering_terms(
    counts: np.ndarray,
    is_toxic: np.ndarray,
    min_gain: float = MIN_GAIN,
    settled: int = 0,
) -> tuple[list[int], np.ndarray]:
    """Greedily select columns of ``counts`` that cover the toxic rows with few false positives.

    Coverage per row is capped, so the ordinary words of a heavily duplicated toxic text are
    skipped once it is covered. A term that mostly overlaps a selected one, as the stems of a word
    do, gains only from its other occurrences. The first ``settled`` columns are always selected.
    Returns the selected column indices and each column's remaining marginal gain.
    """
    toxic_counts = counts[is_toxic]
    cost = false_positive_cost(counts[~is_toxic]).sum(axis=0, dtype=float)
    uncovered = np.full((len(toxic_counts), 1), MAX_TERM_COUNT, np.uint8)
    selected: list[int] = []
    while True:
        gains = np.minimum(toxic_counts, uncovered).sum(axis=0) - cost
        if len(selected) >= settled and gains.max(initial=0) < min_gain:
            return selected, gains
        selected.append(
            len(selected) if len(selected) < settled else int(gains.argmax())
        )
        covered = toxic_counts[:, selected[-1:]]
        uncovered -= np.minimum(uncovered, covered)
        overlap = np.minimum(toxic_counts, covered)
        toxic_counts -= overlap * (
            overlap.sum(axis=0) >= 0.8 * toxic_counts.sum(axis=0)
        )


class Voters:
    """The twenty labelling functions: five word lists, five regexes and ten on ``learned`` terms.

    The learned terms are split round-robin into eight lexicons. One more voter uses only the
    ``unambiguous`` terms, which occur in no non-toxic example, and another requires two hits.
    """

    names = (
        *LEXICONS,
        *(f"learned_{i}" for i in range(LEARNED_LEXICONS)),
        "unambiguous",
        "two_learned",
        *PATTERNS,
    )

    def __init__(self, learned: np.ndarray, unambiguous: np.ndarray):
        learned_lexicons = [
            learned[offset::LEARNED_LEXICONS] for offset in range(LEARNED_LEXICONS)
        ]
        lexicons = [*lexicon_terms(), *learned_lexicons, unambiguous]
        self.vocabulary = Vocabulary(np.unique(np.concatenate(lexicons)))
        membership_masks = [
            np.isin(self.vocabulary.terms, lexicon) for lexicon in lexicons
        ]
        self._members = np.column_stack(membership_masks).astype(np.float32)

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return a vote bitmask per text, with the first voter in the least significant bit."""
        hits = self.vocabulary.counts(Words(texts)) @ self._members
        learned_hits = hits[:, len(LEXICONS) : -1].sum(axis=1)
        votes = np.column_stack([hits > 0, learned_hits >= 2, pattern_hits(texts)])
        return pa.array(votes @ (1 << np.arange(len(self.names))))

    @classmethod
    def unpack(cls, bitmasks: np.ndarray) -> np.ndarray:
        """Unpack the bitmasks from :meth:`vote` into a 0/1 matrix with one column per voter."""
        packed_bytes = bitmasks.astype("<u4").view(np.uint8).reshape(-1, 4)
        return np.unpackbits(
            packed_bytes, axis=1, count=len(cls.names), bitorder="little"
        )
