"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of lookup tables, one per binned feature and one per selected feature pair.
The tables are fitted by cyclic gradient boosting with shallow trees. See Lou, Caruana,
Gehrke and Hooker, "Accurate intelligible models with pairwise interactions" (2013).
"""

from collections.abc import Sequence
from itertools import combinations, product
from typing import NamedTuple

import numpy as np

FEATURE_BINS = 64
PAIR_BINS = 32
LEAF_PENALTY = 1.0


class Term(NamedTuple):
    """A lookup table of log-odds, with an axis and bin edges (`borders`) for each feature."""

    features: tuple[int, ...]
    borders: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(b, samples[:, f])
            for f, b in zip(self.features, self.borders)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    """A model that predicts log-odds as an `intercept` plus one table lookup per term."""

    intercept: float
    terms: Sequence[Term]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    pairs: int = 8,
    num_rounds: int = 40,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit the main effects, then the `pairs` interactions that best explain the residuals.

    With no samples, the model predicts 0.5. With a single class, predictions are near that label.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    features = range(samples.shape[1])
    fine_edges = [_compute_bin_edges(column, FEATURE_BINS) for column in samples.T]
    main_effects = [_init_term((feature,), fine_edges) for feature in features]
    _boost(main_effects, samples, labels, log_odds, num_rounds, learning_rate)

    def estimate_gain(term: Term) -> float:
        histogram = _compute_gradient_histogram(
            term, term.cells(samples), labels, log_odds
        )
        return float((histogram[0] * _grow_tree(histogram)).sum())

    coarse_edges = [_compute_bin_edges(column, PAIR_BINS) for column in samples.T]
    candidates = [_init_term(pair, coarse_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=estimate_gain, reverse=True)[:pairs]
    _boost(interactions, samples, labels, log_odds, num_rounds, learning_rate)
    return AdditiveModel(intercept, main_effects + interactions)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges near the quantiles, each midway between two adjacent distinct values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_idx = np.unique(np.searchsorted(distinct, quantiles))
    lower_idx = (
        np.unique(np.minimum(lower_idx, len(distinct) - 2))
        if len(distinct) > 1
        else lower_idx[:0]
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _init_term(features: tuple[int, ...], bin_edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(bin_edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
    )


def _boost(
    terms: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
    learning_rate: float,
) -> None:
    """Fit one tree per term in each round, updating the term tables and `log_odds` in place."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term):
            step = learning_rate * _grow_tree(
                _compute_gradient_histogram(term, cells, labels, log_odds)
            )
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _compute_gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the residuals (negative gradients) and Hessians of the log loss per table cell."""
    predicted = _sigmoid(log_odds)
    weights = (labels - predicted, predicted * (1 - predicted))
    sums = [np.bincount(cells, weight, term.table.size) for weight in weights]
    return np.reshape(sums, (2, *term.table.shape))


def _grow_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a tree with up to four leaves and return the Newton step for each cell.

    A single feature is split greedily to depth two. A pair is split on both features jointly,
    since neither split may reduce the loss on its own.
    """
    return _split_all_axes(histogram, depth=2 if histogram.ndim == 2 else 1)


def _split_all_axes(histogram: np.ndarray, depth: int) -> np.ndarray:
    axes = tuple(range(1, histogram.ndim))
    if not depth or not histogram.size:
        residual, hessian = histogram.sum(axis=axes)
        return np.full(histogram.shape[1:], residual / (hessian + LEAF_PENALTY))
    leaves = [histogram]
    for axis in axes:
        left_sums = [leaf.cumsum(axis) for leaf in leaves]
        leaves = left_sums + [leaf.take([-1], axis) - leaf for leaf in left_sums]
    gains = sum(residual**2 / (hessian + LEAF_PENALTY) for residual, hessian in leaves)
    best_split = np.unravel_index(gains.argmax(), gains.shape)
    steps = np.empty(gains.shape)
    for cells in product(
        *((slice(idx + 1), slice(idx + 1, None)) for idx in best_split)
    ):
        steps[cells] = _split_all_axes(histogram[:, *cells], depth - 1)
    return steps
