"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of table lookups: a 1D table over the bins of each feature, and a 2D table
for each selected feature pair. The tables are learned by cyclic gradient boosting of shallow trees,
one term at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 256
PAIR_BINS = 16
LEARNING_RATE = 0.04

# L2 regularization added to each leaf's Hessian sum, so that leaves with few rows take small steps.
RIDGE = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature, binned at `edges`."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    @classmethod
    def blank(cls, values: np.ndarray, features: tuple[int, ...], n_bins: int) -> Term:
        """Create a zero-initialized term with quantile bins computed from `values`."""
        edges = [_quantile_edges(values[:, feature], n_bins) for feature in features]
        return cls(features, edges, np.zeros([len(cuts) + 1 for cuts in edges]))

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(cuts, values[:, f])
            for f, cuts in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An interpretable binary classifier whose terms can be inspected and plotted individually."""

    intercept: float
    terms: list[Term]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Return each row's log-odds: the intercept plus the contribution of every term."""
        contributions = (term.table.take(term.cells(values)) for term in self.terms)
        return sum(contributions, np.full(len(values), self.intercept))

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1."""
        return _sigmoid(self.log_odds(values))


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, n_rounds: int = 60, pairs: int = 6
) -> AdditiveModel:
    """Fit the main effects, then the `pairs` interactions that best explain the residuals.

    Unless both classes are present, return an intercept-only model of the smoothed class ratio.
    """
    n_positive = int(labels.sum())
    model = AdditiveModel(np.log((n_positive + 1) / (len(labels) - n_positive + 1)), [])
    if not 0 < n_positive < len(labels):
        return model
    features = range(values.shape[1])
    main_terms = [Term.blank(values, (feature,), FEATURE_BINS) for feature in features]
    model = _boost(model, main_terms, _fit_feature_tree, values, labels, n_rounds)

    grad_stats = _gradient_stats(model.log_odds(values), labels)
    pair_terms = [
        Term.blank(values, pair, PAIR_BINS) for pair in combinations(features, 2)
    ]
    pair_terms.sort(
        key=lambda term: -_best_quadrant_split(
            _histogram(term, term.cells(values), grad_stats)
        )[0]
    )
    return _boost(model, pair_terms[:pairs], _fit_pair_tree, values, labels, n_rounds)


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    fit_tree: Callable[[np.ndarray], np.ndarray],
    values: np.ndarray,
    labels: np.ndarray,
    n_rounds: int,
) -> AdditiveModel:
    """Boost zero-initialized terms round-robin, fitting each tree to the current residuals."""
    log_odds = model.log_odds(values)
    cells_per_term = [term.cells(values) for term in terms]
    for _ in range(n_rounds):
        for term, cells in zip(terms, cells_per_term):
            step = LEARNING_RATE * fit_tree(
                _histogram(term, cells, _gradient_stats(log_odds, labels))
            )
            term.table[...] += step
            log_odds += step.take(cells)
    return AdditiveModel(model.intercept, model.terms + terms)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _gradient_stats(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's residual (negative gradient) and Hessian under the logistic loss."""
    prob = _sigmoid(log_odds)
    return labels - prob, prob * (1 - prob)


def _histogram(
    term: Term, cells: np.ndarray, grad_stats: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Sum the residuals (index 0) and Hessians (index 1) in each cell."""
    sums = [np.bincount(cells, stat, term.table.size) for stat in grad_stats]
    return np.reshape(sums, (2, *term.table.shape))


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + RIDGE)


def _split_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_feature_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    total = histogram.sum(axis=1, keepdims=True)
    n_bins = histogram.shape[1]
    if depth == 0 or n_bins == 1:
        return np.repeat(_leaf_value(total), n_bins)
    left = histogram.cumsum(axis=1)[:, :-1]
    split = 1 + np.argmax(_split_gain(left) + _split_gain(total - left))
    return np.concatenate(
        [_fit_feature_tree(child, depth - 1) for child in np.hsplit(histogram, [split])]
    )


def _best_quadrant_split(
    histogram: np.ndarray,
) -> tuple[float, tuple[int, int], np.ndarray]:
    """Return the gain, split points and four leaf values of the best split on both axes."""
    both_low = histogram.cumsum(axis=1).cumsum(axis=2)
    first_low = both_low[:, :, -1:]
    second_low = both_low[:, -1:, :]
    total = both_low[:, -1:, -1:]
    both_high = total - first_low - second_low + both_low
    quadrants = np.stack(
        [both_low, first_low - both_low, second_low - both_low, both_high], -1
    )
    gains = _split_gain(quadrants).sum(axis=-1)
    splits = np.unravel_index(gains.argmax(), gains.shape)
    return gains[splits], splits, _leaf_value(quadrants)[splits]


def _fit_pair_tree(histogram: np.ndarray) -> np.ndarray:
    _, (first_split, second_split), leaves = _best_quadrant_split(histogram)
    first_bin, second_bin = np.indices(histogram.shape[1:])
    return leaves[2 * (first_bin > first_split) + (second_bin > second_split)]


def _quantile_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return quantile bin edges, each at the midpoint of two adjacent distinct values."""
    distinct, counts = np.unique(column, return_counts=True)
    bin_of_value = (counts.cumsum() - counts / 2) * n_bins // len(column)
    boundary_idx = np.flatnonzero(np.diff(bin_of_value))
    return (distinct[boundary_idx] + distinct[boundary_idx + 1]) / 2
