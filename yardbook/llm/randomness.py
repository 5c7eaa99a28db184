"""Statistical tests of whether tokens were drawn uniformly from their encoding's alphabet.

The tests are vectorised over a batch of tokens, passed as a flat byte array and the offsets of the
token boundaries.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# The character classes of each encoding, smallest alphabet first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}
SEPARATORS = "+/-_"
# Letters in descending order of frequency in English.
LETTERS_BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz"


def _build_byte_lookup(*groups: str) -> np.ndarray:
    """Build a lookup table from each byte to the index of its group, or -1 if it has none."""
    table = np.full(256, -1)
    for index, chars in enumerate(groups):
        table[list(chars.encode())] = index
    return table


_CHAR_CLASS_LOOKUP = np.array(
    [_build_byte_lookup(*classes) for classes in ENCODINGS.values()]
)
_IS_SEPARATOR = _build_byte_lookup(SEPARATORS) == 0
# Frequency rank of each character within its class; higher means rarer in identifiers.
_FREQUENCY_RANK = _build_byte_lookup(
    *(letter + letter.upper() for letter in LETTERS_BY_FREQUENCY), digits
).clip(0)


def infer_encodings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the smallest encoding that covers each token's characters, or -1.

    To exclude numbers, words and numbered words, which are not encoded data, a token must have at
    least two character class transitions, ignoring its first character and any separators.
    """
    matches = np.logical_and.reduceat(
        (_CHAR_CLASS_LOOKUP >= 0)[:, data], offsets[:-1], axis=1
    )
    encoding_ids = matches.argmax(axis=0)
    token_indices = np.arange(len(encoding_ids)).repeat(np.diff(offsets))
    mask = ~_IS_SEPARATOR[data]
    mask[offsets[:-1]] = False
    token_indices, class_ids = (
        token_indices[mask],
        _CHAR_CLASS_LOOKUP[encoding_ids[token_indices], data][mask],
    )
    is_transition = (np.diff(class_ids) != 0) & (np.diff(token_indices) == 0)
    transitions = np.bincount(
        token_indices[1:][is_transition], minlength=len(encoding_ids)
    )
    return np.where(matches.any(axis=0) & (transitions >= 2), encoding_ids, -1)


def _erfc(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, values.tolist()), float, len(values))


def _two_sided_p_value(z: np.ndarray) -> np.ndarray:
    return _erfc(np.abs(z) / math.sqrt(2))


def _uniformity_test(
    categories: np.ndarray, offsets: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Return p-values for Pearson's chi-squared test, using the Wilson-Hilferty approximation."""
    lengths = np.diff(offsets)
    bins = np.arange(len(lengths)).repeat(lengths) * len(probs) + categories
    squares = np.add.reduceat(np.bincount(bins)[bins] / probs[categories], offsets[:-1])
    statistic = squares / lengths - lengths
    dof = np.count_nonzero(probs) - 1
    variance = 2 / (9 * dof)
    z = (np.cbrt(statistic.round(9) / dof) - 1 + variance) / math.sqrt(variance)
    return _erfc(z / math.sqrt(2)) / 2


def _sum_adjacent_pairs(terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the ``terms`` of adjacent byte pairs per token, excluding pairs that span two tokens."""
    terms = np.append(terms, 0.0)
    terms[offsets[1:] - 1] = 0
    return np.add.reduceat(terms, offsets[:-1])


def _runs_test(
    class_ids: np.ndarray, offsets: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Test whether the number of character class transitions is consistent with independence."""
    n_pairs = np.diff(offsets) - 1
    p_same_pair = (probs**2).sum()
    p_same_triple = (probs**3).sum()
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    transitions = _sum_adjacent_pairs(class_ids[1:] != class_ids[:-1], offsets)
    return _two_sided_p_value(
        (transitions - n_pairs * (1 - p_same_pair)) / np.sqrt(variance)
    )


def _serial_correlation_test(
    values: np.ndarray, offsets: np.ndarray, alphabet_size: int
) -> np.ndarray:
    """Test for lag-1 autocorrelation in the characters' alphabet indices."""
    centred = values - (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    products = _sum_adjacent_pairs(centred[1:] * centred[:-1], offsets)
    return _two_sided_p_value(products / variance / np.sqrt(np.diff(offsets) - 1))


def _letter_frequency_test(
    rank_deviations: np.ndarray, variances: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Test whether characters common in identifiers are overrepresented within their classes."""
    excess, variance = (
        np.add.reduceat(terms, offsets[:-1]) for terms in (rank_deviations, variances)
    )
    return _erfc(excess / np.sqrt(2 * variance.clip(1e-9))) / 2


def randomness_p_values(
    data: np.ndarray, offsets: np.ndarray, encoding: str
) -> np.ndarray:
    """Return a p-value per token: approximately uniform for random tokens, and near 0 otherwise.

    Fisher's method combines tests of character uniformity, runs and serial correlation with two
    coarser uniformity tests that retain power when a token is shorter than its alphabet: one
    across character classes, and one of frequent versus rare characters within each class.
    """
    alphabet = "".join(ENCODINGS[encoding])
    alphabet_bytes = list(alphabet.encode())
    class_lookup = _build_byte_lookup(*ENCODINGS[encoding])
    class_sizes = np.bincount(class_lookup[alphabet_bytes])
    mean, mean_square = (
        np.bincount(class_lookup[alphabet_bytes], _FREQUENCY_RANK[alphabet_bytes] ** n)
        / class_sizes
        for n in (1, 2)
    )
    values = _build_byte_lookup(*alphabet)[data]
    class_ids = class_lookup[data]
    class_probs = class_sizes / len(alphabet)
    p_values = [
        _uniformity_test(values, offsets, np.full(len(alphabet), 1 / len(alphabet))),
        _uniformity_test(class_ids, offsets, class_probs),
        _letter_frequency_test(
            mean[class_ids] - _FREQUENCY_RANK[data],
            (mean_square - mean**2)[class_ids],
            offsets,
        ),
        _runs_test(class_ids, offsets, class_probs),
        _serial_correlation_test(values, offsets, len(alphabet)),
    ]
    neg_log_p = -np.log(np.maximum(p_values, 1e-300)).sum(axis=0)
    terms = (neg_log_p**k / math.factorial(k) for k in range(len(p_values)))
    return np.minimum(1.0, np.exp(-neg_log_p) * sum(terms))
