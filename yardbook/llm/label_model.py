"""A generative model of noisy, correlated labelling functions (LFs) for a latent binary label.

Given the label, the votes follow a dependency tree: each LF may depend on one other. Expectation
maximisation estimates the prevalence of positives, each LF's firing rates, and the dependencies
(the Chow-Liu tree of maximum mutual information), so that correlated votes are not counted as
independent evidence. It works on counts of distinct vote patterns, never on documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNLABELLED = -1

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-5
_MIN_DEPENDENCE_LIFT = 1.1
# The prior for each LF: its firing rate for each label, and the strength of that prior as a
# pseudo-count of documents.
_PRIOR_RATES = (0.002, 0.2)
_PRIOR_WEIGHT = 2.0


def _pairwise_joint_probabilities(
    votes: np.ndarray, weights: np.ndarray, prior_rate: float
) -> np.ndarray:
    """Return smoothed joint probabilities, indexed by (LF i, LF j, vote i, vote j)."""
    prior = np.where(np.eye(votes.shape[1]), prior_rate, prior_rate**2) * _PRIOR_WEIGHT
    p_ij = (votes.T @ (votes * weights[:, None]) + prior) / (
        weights.sum() + _PRIOR_WEIGHT
    )
    p_i = p_ij.diagonal()[:, None]
    p_j = p_ij.diagonal()[None, :]
    tables = np.array([[1 - p_i - p_j + p_ij, p_j - p_ij], [p_i - p_ij, p_ij]])
    return np.maximum(tables.transpose(2, 3, 0, 1), 1e-15)


def _product_of_marginals(tables: np.ndarray) -> np.ndarray:
    return tables.sum(axis=3, keepdims=True) * tables.sum(axis=2, keepdims=True)


def _build_chow_liu_tree(tables: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the tree of maximum mutual information, rooted at LF 0."""
    mutual_info = (tables * np.log(tables / _product_of_marginals(tables))).sum(
        axis=(2, 3)
    )
    parents = np.zeros(len(tables), int)
    in_tree = np.arange(len(tables)) == 0
    while not in_tree.all():
        candidate_edges = np.where(
            in_tree[:, None] & ~in_tree[None, :], mutual_info, -np.inf
        )
        parent, child = np.unravel_index(
            candidate_edges.argmax(), candidate_edges.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents


@dataclass(frozen=True)
class LabelModel:
    prevalence: float
    tables: np.ndarray  # indexed by (label, LF i, LF j, vote i, vote j)
    parents: np.ndarray  # indexed by (label, LF)

    @classmethod
    def _from_counts(
        cls, votes: np.ndarray, neg_counts: np.ndarray, pos_counts: np.ndarray
    ):
        tables = [
            _pairwise_joint_probabilities(votes, *pair)
            for pair in zip((neg_counts, pos_counts), _PRIOR_RATES)
        ]
        # Model a dependency on negatives only if it also appears on positives. Otherwise, LFs that
        # agree could equally be explained as producing correlated false positives.
        is_dependent = (
            tables[1][..., 1:, 1:]
            > _MIN_DEPENDENCE_LIFT * _product_of_marginals(tables[1])[..., 1:, 1:]
        )
        is_dependent |= np.eye(len(is_dependent), dtype=bool)[..., None, None]
        tables[0] = np.where(is_dependent, tables[0], _product_of_marginals(tables[0]))
        prevalence = (pos_counts.sum() + 0.1) / (
            pos_counts.sum() + neg_counts.sum() + 1
        )
        return cls(
            prevalence,
            np.array(tables),
            np.array(list(map(_build_chow_liu_tree, tables))),
        )

    @property
    def rates(self) -> np.ndarray:
        """The firing rate of each LF, by label."""
        return self.tables[..., 1, 1].diagonal(axis1=1, axis2=2)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability of a positive label given that it fires."""
        joint_probs = self.rates * [[1 - self.prevalence], [self.prevalence]]
        return joint_probs[1] / joint_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs, by label."""
        rates = self.rates[:, :, None]
        std = np.sqrt(self.rates * (1 - self.rates))[:, :, None]
        return (self.tables[..., 1, 1] - rates * rates.mT) / (std * std.mT)

    def _log_likelihood(self, votes: np.ndarray, label: int) -> np.ndarray:
        tables = self.tables[label]
        total = np.log(tables[0, 0].sum(axis=1))[votes[:, 0]]
        for child, parent in list(enumerate(self.parents[label]))[1:]:
            conditional = tables[parent, child] / tables[parent, child].sum(
                axis=1, keepdims=True
            )
            total += np.log(conditional)[votes[:, parent], votes[:, child]]
        return total

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of binary votes."""
        log_odds = self._log_likelihood(votes, 1) - self._log_likelihood(votes, 0)
        log_odds += np.log(self.prevalence / (1 - self.prevalence))
        return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, first_guess: np.ndarray
) -> LabelModel:
    """Fit to rows of ``votes`` seen ``counts`` times with a label of 0, 1 or ``UNLABELLED``.

    Labelled rows identify the latent classes and are upweighted to match the total weight of the
    unlabelled rows. Without examples of both labels, fitting is initialised from ``first_guess``.
    """
    is_labelled = labels != UNLABELLED
    soft_labels = np.where(is_labelled, labels, first_guess).astype(float)
    weights = initial_weights = counts.astype(float)
    if {0, 1} <= set(labels[is_labelled]):
        weights = (
            np.where(
                is_labelled,
                max(1, counts[~is_labelled].sum() / counts[is_labelled].sum()),
                1,
            )
            * counts
        )
        initial_weights = counts * is_labelled
    model = LabelModel._from_counts(
        votes, initial_weights * (1 - soft_labels), initial_weights * soft_labels
    )
    for _ in range(_MAX_ITERATIONS):
        previous = soft_labels
        soft_labels = np.where(is_labelled, labels, model.posterior(votes))
        model = LabelModel._from_counts(
            votes, weights * (1 - soft_labels), weights * soft_labels
        )
        if weights @ abs(soft_labels - previous) <= _TOLERANCE * weights.sum():
            break
    return model
