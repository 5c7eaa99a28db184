"""Choose a p-value threshold that controls the false discovery rate in a stratum of tokens.

Uses a two-groups model (Efron, "Microarrays, empirical Bayes and the two-groups model", 2008).
Random tokens have uniform p-values. Ordinary tokens, such as names and paths, have normally
distributed z-scores whose mean moves further from zero as token length grows. The fraction of
random tokens and the false positive rate of ordinary ones are estimated from the stratum's own
counts. When counts are small, the length-based prior dominates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product
from statistics import NormalDist

import numpy as np

# Candidate p-value thresholds, which are also the bin edges for token counts.
P_VALUE_THRESHOLDS = (1e-9, 1e-6, 1e-4, 0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.5)

# Prior standard deviation of a stratum's mean z-score around its length-based estimate.
_CENTRE_UNCERTAINTY = 0.7
_CENTRES, _SPREADS = np.array(
    list(product(np.arange(0.25, 12.1, 0.25), (1.0, 1.25, 1.5)))
).T
_RANDOM_SHARES = np.append(0, 1 / (1 + np.exp(np.arange(-5, 12, 0.25))))


def _ordinary_bin_probabilities(centre: float, spread: float) -> np.ndarray:
    pass_rates = (
        NormalDist(centre, spread).cdf(-NormalDist().inv_cdf(p))
        for p in P_VALUE_THRESHOLDS
    )
    return -np.diff([1, *pass_rates, 0]) + 1e-15


_ORDINARY_BIN_PROBABILITIES = np.array(
    list(map(_ordinary_bin_probabilities, _CENTRES, _SPREADS))
)
_RANDOM_BIN_PROBABILITIES = np.diff([0, *P_VALUE_THRESHOLDS, 1])


def choose_p_value_threshold(
    counts: Sequence[int], centre: float, false_discovery_rate: float
) -> float:
    """Return the lowest of ``P_VALUE_THRESHOLDS`` expected to meet ``false_discovery_rate``.

    Returns infinity if no threshold qualifies. ``counts`` is the number of tokens per bin in
    ascending p-value order, and ``centre`` is the typical z-score of ordinary tokens with the
    stratum's length and encoding.
    """
    counts = np.asarray(counts)
    random_fractions = _RANDOM_SHARES[:, None, None]
    ordinary_probs = (1 - random_fractions) * _ORDINARY_BIN_PROBABILITIES
    mixture_probs = ordinary_probs + random_fractions * _RANDOM_BIN_PROBABILITIES
    prior_mean = min(centre, _CENTRES.max())
    log_posterior = (
        np.log(mixture_probs) @ counts
        - ((_CENTRES - prior_mean) / _CENTRE_UNCERTAINTY) ** 2 / 2
    )
    # Assign a prior probability of 0.5 to the stratum having no random tokens.
    log_posterior[0] += math.log(len(random_fractions) - 1)
    weights = np.exp(log_posterior - log_posterior.max())[..., None]

    # Add one pseudocount so that the same rule also gives a threshold for an empty stratum.
    weighted = weights * (counts + mixture_probs)
    false_discoveries, discoveries = (
        np.cumsum(x.sum(axis=(0, 1))[::-1])[::-1]
        for x in (weighted * ordinary_probs / mixture_probs, weighted)
    )
    meets_target = false_discoveries[1:] <= false_discovery_rate * discoveries[1:]
    return P_VALUE_THRESHOLDS[meets_target.argmax()] if meets_target.any() else math.inf
