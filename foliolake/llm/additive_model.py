"""A generalised additive model with pairwise interactions for binary classification.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions",
KDD 2013. Features are binned. Cyclic boosting fits a depth-2 tree to one feature at a time and adds
its leaf values to that feature's lookup table. The feature pairs that best explain the residuals
then get two-dimensional tables in the same way. Trees are not stored: a score sums one entry per
table, and each entry is that term's contribution.
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

Term = tuple[int, ...]

# Bins per feature, keyed by term size: 1 for main effects, 2 for pairwise interactions.
_BINS = {1: 64, 2: 16}
_LEARNING_RATE = 0.1
# L2 penalty. Shrinks leaves with few samples or with samples already predicted confidently.
_RIDGE = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and one lookup table per term, in log odds.

    ``edges`` holds the bin edges, indexed by term size and then by feature.
    """

    intercept: float
    edges: dict[int, list[np.ndarray]]
    tables: dict[Term, np.ndarray]

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log odds of each sample."""
        term_scores = [
            table.take(self.cells(features, term))
            for term, table in self.tables.items()
        ]
        return np.array(term_scores).reshape(len(self.tables), len(features))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each sample."""
        return self.intercept + self.contributions(features).sum(axis=0)

    def shape(self, term: Term) -> tuple[int, ...]:
        """Return the shape of a term's lookup table."""
        return tuple(len(self.edges[len(term)][feature]) + 1 for feature in term)

    def cells(self, features: np.ndarray, term: Term) -> np.ndarray:
        """Return each sample's index into a term's flattened lookup table."""
        bin_indices = [
            np.searchsorted(self.edges[len(term)][feature], features[:, feature])
            for feature in term
        ]
        return np.ravel_multi_index(bin_indices, self.shape(term))


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Apply the logistic function, using the tanh form to avoid overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, cycles: int = 60, interactions: int = 8
) -> AdditiveModel:
    """Boost the main effects, then the top ``interactions`` pairs, for ``cycles`` rounds each.

    Labels must be 0 or 1. With no samples, every predicted probability is 0.5. With a single
    class, predictions tend toward that class.
    """
    edges = {
        size: [_compute_bin_edges(column, max_bins) for column in features.T]
        for size, max_bins in _BINS.items()
    }
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(prior / (1 - prior))), edges, {})
    _boost(
        model,
        [(feature,) for feature in range(features.shape[1])],
        features,
        labels,
        cycles,
    )

    predictions = probability(model.log_odds(features))

    def compute_pair_gain(pair: Term) -> float:
        sums = _build_gradient_histogram(
            model.cells(features, pair), model.shape(pair), labels, predictions
        )
        return float((sums[0] * _fit_tree(sums)).sum())

    ranked_pairs = sorted(
        combinations(range(features.shape[1]), 2), key=compute_pair_gain, reverse=True
    )
    _boost(model, ranked_pairs[:interactions], features, labels, cycles)
    return model


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Place bin edges midway between distinct values, near uniform quantiles and in the widest gaps."""
    unique_values, counts = np.unique(values, return_counts=True)
    midpoints = (unique_values[:-1].astype(float) + unique_values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    quantile_ranks = np.linspace(
        0, len(values), max_bins - max_bins // 8, endpoint=False
    )[1:]
    quantile_indices = np.searchsorted(np.cumsum(counts[:-2]), quantile_ranks)
    widest_gap_indices = np.argsort(np.diff(unique_values), kind="stable")[
        -(max_bins // 8) :
    ]
    return midpoints[np.union1d(quantile_indices, widest_gap_indices)]


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    features: np.ndarray,
    labels: np.ndarray,
    cycles: int,
) -> None:
    log_odds = model.log_odds(features)
    cell_indices = {term: model.cells(features, term) for term in terms}
    model.tables.update({term: np.zeros(model.shape(term)) for term in terms})
    for _ in range(cycles):
        for term in terms:
            sums = _build_gradient_histogram(
                cell_indices[term], model.shape(term), labels, probability(log_odds)
            )
            step = _LEARNING_RATE * _fit_tree(sums)
            model.tables[term] += step
            log_odds += step.ravel()[cell_indices[term]]


def _build_gradient_histogram(
    cell_indices: np.ndarray, shape: Term, labels: np.ndarray, predictions: np.ndarray
) -> np.ndarray:
    """Sum the negative gradients (residuals) and Hessians of the log loss per table cell."""
    derivatives = labels - predictions, predictions * (1 - predictions)
    return np.array(
        [
            np.bincount(cell_indices, weights, np.prod(shape)).reshape(shape)
            for weights in derivatives
        ]
    )


def _fit_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a tree with up to four leaves to a gradient histogram and return per-cell Newton steps."""
    leaves = (
        _split_intervals(sums, 0, sums.shape[1], 2)
        if sums.ndim == 2
        else _split_quadrants(sums)
    )
    steps = np.zeros(sums.shape[1:])
    for leaf in leaves:
        steps[leaf] = sums[0][leaf].sum() / (sums[1][leaf].sum() + _RIDGE)
    return steps


def _split_intervals(sums: np.ndarray, start: int, end: int, depth: int) -> list[slice]:
    if not depth or end - start < 2:
        return [slice(start, end)]
    left_sums = sums[:, start:end].cumsum(axis=1)
    split = (
        start + 1 + (_gain(left_sums) + _gain(left_sums[:, -1:] - left_sums)).argmax()
    )
    return _split_intervals(sums, start, split, depth - 1) + _split_intervals(
        sums, split, end, depth - 1
    )


def _split_quadrants(sums: np.ndarray) -> list[tuple[slice, ...]]:
    """Choose both splits jointly, since in a pure interaction neither has any gain on its own."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:]
    total = top_left[:, -1:, -1:]
    gains = sum(
        map(
            _gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )
    splits = np.unravel_index(gains.argmax(), gains.shape)
    return list(
        product(*((slice(split + 1), slice(split + 1, None)) for split in splits))
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _RIDGE)
