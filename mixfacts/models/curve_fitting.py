"""NumPy routines for response curve fitting, run on executors by `mixfacts.models.curves`.

A *series* is one row of `mixfacts.models.curves.build_regional_series`: a single region and
product. It also includes each tactic's current shape parameters (retention and half-saturation)
and ``held_out``, the number of trailing weeks excluded from training.
"""

from collections.abc import Iterator
from itertools import product
from typing import Any

import numpy as np
import pandas as pd

# Initial grid search values. Half-saturation is a multiple of typical spend for a region's size.
FIRST_RETENTION, FIRST_HALF_SATURATION = 0.45, 2.0
MAX_RETENTION = 0.97

# Retention and half-saturation grid offsets that each pass evaluates around the current best shape.
_RETENTION_STEPS, _SATURATION_STEPS = np.array(
    list(product((0, -1, 1, -2, 2), (0, -1, 1)))
).T

# Prior standard deviations of a tactic's share of sales, and of a region's effect relative to
# the product-level effect.
SHARE_PRIOR = 0.05
REGION_PRIOR = 0.5

_WEEKS_PER_YEAR = 365.25 / 7
_MAX_SWEEPS = 100_000
_EPSILON = 1e-12

_FIT_KEY_SCHEMA = "product string, held_out int"
MOMENTS_SCHEMA = (
    f"{_FIT_KEY_SCHEMA}, retentions array<double>, half_saturations array<double>, "
    "weeks long, exposure array<double>, scatter array<double>"
)
SHAPES_SCHEMA = f"{_FIT_KEY_SCHEMA}, retentions array<double>, half_saturations array<double>, effects array<double>"
CURVES_SCHEMA = (
    "product string, region string, tactic string, retention double, half_saturation double, "
    "ceiling double, contribution double, elasticity double, saturation array<double>, "
    "r_squared double"
)
ERRORS_SCHEMA = (
    "product string, region string, held_out_error double, base_only_error double"
)


def sum_moments(batches: Iterator[pd.DataFrame], zoom: int) -> Iterator[pd.DataFrame]:
    """Aggregate each batch into one scatter matrix of candidate features and sales per fit.

    The variance of counts grows with their mean, so each series is weighted by its inverse size.
    """
    for batch in batches:
        for fit_key, regions in batch.groupby(["product", "held_out"]):
            shapes = _build_candidate_grid(regions.iloc[0], zoom)
            weeks = exposure = scatter = 0
            for series in regions.itertuples():
                saturation = _saturated_adstock(series, *shapes).reshape(
                    len(series.volume), -1
                )
                columns = np.column_stack([series.typical * saturation, series.volume])
                n_train = _count_training_weeks(series)
                residuals = _residualize(columns, series)[:n_train]
                weeks += n_train
                exposure += np.append(
                    columns[:n_train, :-1].sum(axis=0), series.typical * n_train
                )
                scatter += residuals.T @ residuals / series.typical
            yield pd.DataFrame(
                [(*fit_key, *map(np.ravel, shapes), weeks, exposure, scatter.ravel())]
            )


def choose_shapes(moments: pd.DataFrame) -> pd.DataFrame:
    """Select each tactic's shape and non-negative effect for a product by coordinate descent.

    The best of many candidates always fits some noise, so a tactic gets a non-zero effect only if
    its gain exceeds that expected by chance (Foster and George's risk inflation criterion).
    """
    exposure = sum(moments["exposure"])
    scatter = sum(moments["scatter"])
    scatter = scatter.reshape(len(exposure), -1)
    noise_variance = scatter[-1, -1] / moments["weeks"].sum()
    penalty = (
        noise_variance * (exposure[:-1] / exposure[-1] / SHARE_PRIOR) ** 2 + _EPSILON
    )
    gram = scatter[:-1, :-1] + np.diag(penalty)
    xty = scatter[:-1, -1]

    min_gain = 2 * np.log(len(_RETENTION_STEPS)) * noise_variance
    effects = np.zeros(len(gram))
    tactics = np.arange(len(gram)).reshape(-1, len(_RETENTION_STEPS))
    fit = moments.iloc[0]
    for _ in range(_MAX_SWEEPS):
        previous = effects.copy()
        for candidates in tactics:
            effects[candidates] = 0
            residual_xty = np.maximum(xty[candidates] - gram[candidates] @ effects, 0)
            estimates = residual_xty / gram[candidates, candidates]
            gains = residual_xty * estimates
            if gains.max() > min_gain:
                effects[candidates[gains.argmax()]] = estimates[gains.argmax()]
        if np.allclose(
            effects[tactics].sum(1), previous[tactics].sum(1), rtol=1e-9, atol=_EPSILON
        ):
            break
    else:
        raise RuntimeError(
            f"the effects of the tactics of {fit['product']!r} did not settle"
        )
    best_indices = tactics[:, 0] + effects[tactics].argmax(axis=1)
    shapes = fit.retentions[best_indices], fit.half_saturations[best_indices]
    return pd.DataFrame(
        [(fit["product"], fit.held_out, *shapes, effects[best_indices])]
    )


def fit_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adjust product effects to each series and decompose its sales into base and tactics."""
    for batch in batches:
        for series in batch.itertuples():
            yield _build_regional_curves(series).assign(
                product=series.product, region=series.region
            )


def judge_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute each series' holdout mean squared error, with and without tactic effects."""
    for batch in batches:
        for series in batch.itertuples():
            saturation, ceiling = _fit_region(series)
            base_volumes = series.volume - saturation @ ceiling, series.volume
            errors = (
                _residualize(volume, series)[_count_training_weeks(series) :]
                for volume in base_volumes
            )
            yield pd.DataFrame(
                [(series.product, series.region, *(np.mean(e**2) for e in errors))]
            )


def _build_candidate_grid(series: Any, zoom: int) -> tuple[np.ndarray, np.ndarray]:
    """Return retentions and half-saturations by tactic and candidate; higher ``zoom`` is finer."""
    retentions = (
        series.retentions[:, None] + _RETENTION_STEPS * FIRST_RETENTION / 2 / 3**zoom
    )
    half_saturations = series.half_saturations[:, None] * 4 ** (
        _SATURATION_STEPS / 2**zoom
    )
    return retentions.clip(0, MAX_RETENTION), half_saturations


def _fit_region(series: Any) -> tuple[np.ndarray, np.ndarray]:
    """Return saturation by week and tactic for the selected shapes, and the regional ceilings."""
    shapes = series.retentions[:, None], series.half_saturations[:, None]
    saturation = _saturated_adstock(series, *shapes)[:, :, 0]
    n_train = _count_training_weeks(series)
    pooled_ceiling = series.typical * series.effects
    design = _residualize(saturation * pooled_ceiling, series)[:n_train]
    residuals = _residualize(series.volume, series)[:n_train] - design.sum(axis=1)
    penalty = (residuals.var() / REGION_PRIOR**2 + _EPSILON) * np.eye(
        len(pooled_ceiling)
    )
    multipliers = (
        1 + np.linalg.lstsq(design.T @ design + penalty, design.T @ residuals)[0]
    )
    return saturation, pooled_ceiling * np.maximum(multipliers, 0)


def _build_regional_curves(series: Any) -> pd.DataFrame:
    saturation, ceiling = _fit_region(series)
    exposure = saturation.sum(axis=0)
    tactics = pd.DataFrame(
        {
            "tactic": series.tactics,
            "retention": series.retentions,
            "half_saturation": series.half_saturations
            * series.typical
            * series.intensity,
            "ceiling": ceiling,
            "contribution": ceiling * exposure,
            "elasticity": (saturation * (1 - saturation)).sum(axis=0)
            / np.maximum(exposure, _EPSILON),
            "saturation": pd.Series(list(saturation.T), dtype=object),
        }
    )[exposure > 0]
    residuals = _residualize(series.volume - saturation @ ceiling, series)
    base_row = {
        "contribution": series.volume.sum() - tactics["contribution"].sum(),
        "saturation": None,
        "r_squared": 1 - residuals.var() / (series.volume.var() or np.nan),
    }
    return pd.concat([tactics, pd.DataFrame([base_row])])


def _count_training_weeks(series: Any) -> int:
    return len(series.volume) - series.held_out


def _saturated_adstock(
    series: Any, retentions: np.ndarray, half_saturations: np.ndarray
) -> np.ndarray:
    """Return adstocked spend saturated to the range 0 to 1, by week, tactic and candidate shape."""
    spend = np.zeros((len(series.volume), len(series.tactics)))
    spend[series.spend_weeks, series.spend_tactics] = series.spend_amounts
    adstock = spend[:, :, None] * (1 - retentions)
    for week in range(1, len(adstock)):
        adstock[week] += retentions * adstock[week - 1]
    adstock = np.maximum(adstock, 0)
    return adstock / (
        adstock + series.typical * series.intensity[:, None] * half_saturations
    )


def _residualize(columns: np.ndarray, series: Any) -> np.ndarray:
    """Regress out level, trend, seasonality and competitor GRPs, fitted on the training weeks."""
    years = np.arange(len(series.volume)) / _WEEKS_PER_YEAR
    seasonality = np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)
    design = np.column_stack(
        [np.ones_like(years), years, *seasonality, series.competitor_grp]
    )
    n_train = _count_training_weeks(series)
    return columns - design @ (np.linalg.pinv(design[:n_train]) @ columns[:n_train])
