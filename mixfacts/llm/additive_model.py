"""A generalised additive classifier with pairwise interactions.

Implements GA2M from Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise
interactions" (2013). Boosting cycles through the features and fits a shallow tree on each one;
a feature's trees are summed into one lookup table over its bins. The feature pairs that best
explain the residuals are then boosted in the same way. A prediction is a sum of table entries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# The column indices of a single feature or a feature pair.
Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    ``min_gain`` is the gain required to split, and ``ridge`` is an L2 penalty that shrinks the
    values of small leaves.
    """

    bins: int = 256
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 60
    depth: int = 2
    learning_rate: float = 0.05
    ridge: float = 1.0
    min_gain: float = 4.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model whose log-odds are an intercept plus one lookup table entry per term."""

    intercept: float
    edges: Sequence[np.ndarray]
    tables: Mapping[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.take(
                _compute_cell_indices(bins, self.edges, term, table.shape)
            )
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit a model by minimizing log loss on labels in [0, 1].

    A model fitted on empty input always predicts 0.5.
    """
    edges = [_compute_bin_edges(column, settings.bins) for column in features.T]
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    log_odds = np.full(len(labels), intercept)

    def get_shape(term: Term) -> tuple[int, ...]:
        max_bins = settings.bins if len(term) == 1 else settings.pair_bins
        return tuple(min(len(edges[feature]) + 1, max_bins) for feature in term)

    def compute_grad_hess() -> tuple[np.ndarray, np.ndarray]:
        predicted = _sigmoid(log_odds)
        return labels - predicted, predicted * (1 - predicted)

    def boost(terms: Sequence[Term]) -> dict[Term, np.ndarray]:
        tables = {term: np.zeros(get_shape(term)) for term in terms}
        cells = {
            term: _compute_cell_indices(bins, edges, term, get_shape(term))
            for term in terms
        }
        for _ in range(settings.cycles):
            for term, table in tables.items():
                hist = _build_histogram(cells[term], table.shape, compute_grad_hess())
                if len(term) == 1:
                    step = settings.learning_rate * _fit_single_feature_tree(
                        hist, settings.depth, settings
                    )
                else:
                    step = settings.learning_rate * _fit_interaction_tree(
                        hist, settings
                    )
                table += step
                log_odds[:] += step.take(cells[term])
        return tables

    main_effects = boost([(feature,) for feature in range(len(edges))])
    grad_hess = compute_grad_hess()

    def score_interaction(pair: Term) -> float:
        shape = get_shape(pair)
        hist = _build_histogram(
            _compute_cell_indices(bins, edges, pair, shape), shape, grad_hess
        )
        return _quadrant_gains(hist, settings.ridge).sum(axis=(0, 1)).max()

    pairs = sorted(
        combinations(range(len(edges)), 2), key=score_interaction, reverse=True
    )
    return AdditiveModel(
        intercept, edges, main_effects | boost(pairs[: settings.pairs])
    )


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges at the midpoints between evenly spaced quantiles."""
    if len(values) == 0:
        return values
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, max_bins), method="nearest")
    )
    return (quantiles[:-1] + quantiles[1:]) / 2


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(splits, col)
        for splits, col in zip(edges, features.T, strict=True)
    ]


def _compute_cell_indices(
    bins: Sequence[np.ndarray],
    edges: Sequence[np.ndarray],
    term: Term,
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return each row's index into a flattened lookup table. Adjacent bins may share a cell."""
    coords = [
        bins[column] * size // (len(edges[column]) + 1)
        for column, size in zip(term, shape)
    ]
    return np.ravel_multi_index(coords, shape)


def _build_histogram(
    cells: np.ndarray, shape: tuple[int, ...], grad_hess: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the gradient and Hessian sums per cell, stacked along the first axis."""
    sums = [np.bincount(cells, weights, np.prod(shape)) for weights in grad_hess]
    return np.reshape(sums, (2, *shape))


def _gain(sums: np.ndarray, ridge: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + ridge)


def _fit_single_feature_tree(
    hist: np.ndarray, depth: int, settings: BoostingSettings
) -> np.ndarray:
    """Fit a tree greedily and return each bin's leaf value, computed as a Newton step."""
    total = hist.sum(axis=1)
    left_sums = hist.cumsum(axis=1)[:, :-1]
    gains = _gain(left_sums, settings.ridge) + _gain(
        total[:, None] - left_sums, settings.ridge
    )
    if (
        depth == 0
        or gains.max(initial=0) <= _gain(total, settings.ridge) + settings.min_gain
    ):
        return np.full(hist.shape[1], total[0] / (total[1] + settings.ridge))
    children = np.split(hist, [gains.argmax() + 1], axis=1)
    return np.concatenate(
        [_fit_single_feature_tree(child, depth - 1, settings) for child in children]
    )


def _fit_interaction_tree(hist: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    """Fit a two-level tree on a feature pair and return each cell's leaf value.

    The root splits on one feature and each child on the other. The splits are chosen jointly,
    because in a pure interaction the first split has no gain on its own.
    """
    (low_low, low_high), (high_low, high_high) = _quadrant_gains(hist, settings.ridge)
    row_gains = (low_low + low_high).max(axis=1) + (high_low + high_high).max(axis=1)
    column_gains = (low_low + high_low).max(axis=0) + (low_high + high_high).max(axis=0)
    leaves = np.empty(hist.shape[1:])
    if row_gains.max() >= column_gains.max():
        split = row_gains.argmax() + 1
        leaves_view = leaves
    else:
        split = column_gains.argmax() + 1
        leaves_view = leaves.T
        hist = hist.swapaxes(1, 2)
    for side in (slice(split), slice(split, None)):
        leaves_view[side] = _fit_single_feature_tree(
            hist[:, side].sum(axis=1), 1, settings
        )
    return leaves


def _quadrant_gains(hist: np.ndarray, ridge: float) -> np.ndarray:
    """Compute the gains of the four quadrants for every pair of split points on two features."""
    prefix = hist.cumsum(axis=1).cumsum(axis=2)
    rows = prefix[:, :, -1:]
    columns = prefix[:, -1:, :]
    total = prefix[:, -1:, -1:]
    quadrants = (prefix, rows - prefix), (
        columns - prefix,
        total - rows - columns + prefix,
    )
    return np.array(
        [[_gain(quadrant, ridge) for quadrant in side] for side in quadrants]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
