"""Solvers for small dense least-squares problems, run on executors over Spark aggregates."""

import numpy as np

# Components with less than this fraction of the largest variance are treated as rounding error.
_NEGLIGIBLE_VARIANCE = 1e-13
_TOLERANCE = 1e-12


def r_squared_by_variable(correlations: np.ndarray) -> np.ndarray:
    """Return the R-squared from regressing each variable on all the others."""
    r_squared = np.zeros(len(correlations))
    for i, target_corr in enumerate(correlations):
        others = np.arange(len(correlations)) != i
        predictor_corr = correlations[others][:, others]
        weights = np.linalg.lstsq(
            predictor_corr, target_corr[others], _NEGLIGIBLE_VARIANCE
        )[0]
        r_squared[i] = weights @ target_corr[others]
    return r_squared.clip(0, 1)


def solve_non_negative_ridge(
    columns: np.ndarray, target: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the non-negative weights that minimize squared error with an L2 ``penalty``.

    Uses the Lawson-Hanson active-set method.
    """
    weights = np.zeros(columns.shape[1])
    tolerance = _TOLERANCE * np.linalg.norm(columns, axis=0) * np.linalg.norm(target)
    for _ in range(10 * len(weights) + 1):
        is_free = weights > 0
        neg_gradient = np.where(
            is_free, 0, columns.T @ (target - columns @ weights) - tolerance
        )
        if neg_gradient.max(initial=0) <= 0:
            return weights
        is_free[neg_gradient.argmax()] = True
        while True:
            free_columns = columns[:, is_free]
            candidate = np.zeros(len(weights))
            gram = free_columns.T @ free_columns + penalty * np.eye(is_free.sum())
            candidate[is_free] = np.linalg.solve(gram, free_columns.T @ target)
            if len(negative := np.flatnonzero(candidate < 0)) == 0:
                break
            # Step toward the unconstrained optimum until a weight reaches zero, then drop it.
            step_sizes = weights[negative] / (weights[negative] - candidate[negative])
            weights += step_sizes.min() * (candidate - weights)
            is_free[negative[step_sizes.argmin()]] = False
        weights = candidate
    raise RuntimeError("the non-negative weights did not settle")
