"""Exact integer matrix products using single-precision matrix multiplication.

The matrices are reduced modulo a few primes below 256. Sums of products of these residues are small
enough to be exact in float32, regardless of the BLAS library's summation order. Each integer result
is then reconstructed from its residues with Garner's algorithm (Chinese remainder theorem).
"""

from __future__ import annotations

from collections.abc import Sequence
from math import prod

import numpy as np

# Sentinel for a result that overflows int64. Sorts below every valid score.
NO_SCORE = np.iinfo(np.int64).min

# The odd primes below 256, in descending order.
PRIMES = tuple(
    n for n in range(255, 2, -2) if all(n % factor for factor in range(3, n, 2))
)

# Residues are in [-125, 125] and 1024 * 125 * 125 < 2**24, so each sum is exact in float32.
_COMPONENTS_PER_SUM = 1024


def choose_primes(left: np.ndarray, right: np.ndarray) -> tuple[int, ...]:
    """Return enough primes to uniquely represent the signed inner product of any pair of rows."""
    bound = prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
    )
    for count in range(2, len(PRIMES) + 1):
        if prod(PRIMES[:count]) > 4 * float(bound):
            return PRIMES[:count]
    raise OverflowError("the vectors are too long for the primes below 256")


def _reduce_symmetric(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce integer values in place to their symmetric residues modulo ``prime``."""
    multiples = np.rint(values * np.float32(1 / prime))
    multiples *= prime
    values -= multiples
    return values


def to_residues(matrix: np.ndarray, primes: Sequence[int]) -> np.ndarray:
    """Convert a matrix of integers of any magnitude to one float32 residue matrix per prime."""
    return np.stack(
        [_reduce_symmetric(np.fmod(matrix, p).astype(np.float32), p) for p in primes]
    )


def _product_modulo(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    total = None
    for start in range(0, max(left.shape[1], 1), _COMPONENTS_PER_SUM):
        chunk = slice(start, start + _COMPONENTS_PER_SUM)
        product = left[:, chunk] @ right[:, chunk].T
        total = _reduce_symmetric(product if total is None else product + total, prime)
    return total


def _from_mixed_radix(
    digits: Sequence[np.ndarray], primes: Sequence[int], kind: type
) -> np.ndarray:
    value = digits[-1].astype(kind)
    for digit, prime in zip(digits[-2::-1], primes[-2::-1]):
        value *= prime
        value += digit.astype(kind)
    return value


def inner_products(
    left: np.ndarray, right: np.ndarray, primes: Sequence[int]
) -> np.ndarray:
    """Compute pairwise row inner products as int64 from two :func:`to_residues` outputs.

    Each result is reconstructed in mixed radix as ``d0 + p0 * (d1 + p1 * (d2 + ...))``. The digits
    are centred on zero, so no sign correction is needed.
    """
    digits: list[np.ndarray] = []
    for left_residues, right_residues, prime in zip(left, right, primes):
        digit = _product_modulo(left_residues, right_residues, prime)
        for lower_digit, lower_prime in zip(digits, primes):
            digit -= lower_digit
            digit *= pow(lower_prime, -1, prime)
            _reduce_symmetric(digit, prime)
        digits.append(digit)
    scores = _from_mixed_radix(digits, primes, np.int64)
    if prod(primes) >= 2**63:
        scores[
            np.abs(_from_mixed_radix(digits, primes, np.float64) - scores) > 2.0**62
        ] = NO_SCORE
    return scores
