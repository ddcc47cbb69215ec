"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds of a row are a sum of table lookups: one table for each feature, indexed by the
feature's bin, and one for each selected feature pair. Tables are learned by cyclic boosting,
which updates each table in turn with one shallow tree scaled by the learning rate.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Positive and negative pseudocounts. With no training data, every row scores 0.75.
PRIOR_COUNTS = (3, 1)

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``ridge`` is an L2 penalty that shrinks leaves with few samples."""

    bins: int = 32
    pairs: int = 6
    cycles: int = 40
    pair_cycles: int = 15
    step: float = 0.05
    ridge: float = 5.0


@dataclass(frozen=True)
class AdditiveModel:
    """The bin edges of each feature, and a lookup table for each feature or pair of features."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def binned(self, features: np.ndarray) -> np.ndarray:
        """Return the bin indices of a feature matrix, with shape (n_features, n_samples)."""
        return np.stack(
            [edges.searchsorted(col) for edges, col in zip(self.edges, features.T)]
        )

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of features."""
        bins = self.binned(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bins[list(term)])]
        return _sigmoid(logits)


def fit(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals."""
    positives, negatives = np.add(
        PRIOR_COUNTS, (labels.sum(), len(labels) - labels.sum())
    )
    edges = [_compute_bin_edges(values, params.bins) for values in features.T]
    model = AdditiveModel(edges, float(np.log(positives / negatives)), {})
    bins = model.binned(features)
    logits = np.full(len(labels), model.intercept)

    def fit_tree(term: Term) -> tuple[np.ndarray, float, np.ndarray]:
        shape = [len(edges[feature]) + 1 for feature in term]
        cell_indices = np.ravel_multi_index(bins[list(term)], shape)
        probs = _sigmoid(logits)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        histograms = [
            np.bincount(cell_indices, w, np.prod(shape)) for w in (residuals, hessians)
        ]
        return (
            *_fit_shallow_tree(np.reshape(histograms, (2, *shape)), params.ridge),
            cell_indices,
        )

    def boost(terms: list[Term], cycles: int) -> None:
        for term in terms * cycles:
            leaf_values, _, cell_indices = fit_tree(term)
            model.tables[term] = model.tables.get(term, 0) + params.step * leaf_values
            logits[:] += params.step * leaf_values.take(cell_indices)

    boost([(feature,) for feature in range(len(edges))], params.cycles)
    ranked_pairs = sorted(
        combinations(range(len(edges)), 2), key=lambda pair: -fit_tree(pair)[1]
    )
    boost(ranked_pairs[: params.pairs], params.pair_cycles)
    return model


def _fit_shallow_tree(histograms: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Fit the best depth-two tree to residual and Hessian histograms; return its table and gain.

    The root splits on the first feature, and each child then splits on the last.
    """
    is_main_effect = histograms.ndim == 2
    grid = (
        histograms[:, :, None] * np.eye(histograms.shape[1])
        if is_main_effect
        else histograms
    )
    prefix_sums = grid.cumsum(axis=1).cumsum(axis=2)
    child_sums = np.stack([prefix_sums, prefix_sums[:, -1:] - prefix_sums], axis=1)
    residual_sums, hessian_sums = np.stack(
        [child_sums, child_sums[..., -1:] - child_sums], axis=2
    )
    leaf_values = residual_sums / (hessian_sums + ridge)
    gains = (residual_sums * leaf_values).sum(axis=1)
    total_gains = gains.max(axis=2).sum(axis=0)
    root_split = total_gains.argmax()

    table = np.empty(grid.shape[1:])
    for child, rows in enumerate((table[: root_split + 1], table[root_split + 1 :])):
        split = gains[child, root_split].argmax()
        rows[:, : split + 1], rows[:, split + 1 :] = leaf_values[
            child, :, root_split, split
        ]
    return table.diagonal() if is_main_effect else table, total_gains[root_split]


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Compute bin edges, half at quantiles and half evenly spaced, so rare values get bins too."""
    if len(values) == 0:
        return np.zeros(0)
    quantile_edges = np.quantile(values, np.linspace(0, 1, bins // 2, endpoint=False))
    uniform_edges = np.linspace(*np.quantile(values, [0.001, 0.999]), bins // 2 + 1)[
        1:-1
    ]
    return np.union1d(quantile_edges, uniform_edges)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
