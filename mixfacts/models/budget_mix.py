"""Reallocate a fixed budget to maximize the prescriptions predicted by the response curves.

A *cell* is a (product, region, tactic) combination. If its spend is scaled by ``m``, a week with
current fitted saturation ``p`` yields ``ceiling * m * p / (1 - p + m * p)``. These curves are
concave, so the optimal mix equalizes the marginal return across all cells that are not at a bound.

The inverse square root of a cell's marginal return (the ``resistance`` column) is nearly linear in
``m``. Each Newton step linearizes it at the current mix and grid-searches for the common marginal
return that spends the budget, evaluating many candidates in one aggregation. Iteration stops when
the mix converges.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from mixfacts.errors import ConfigurationError, ConvergenceError
from mixfacts.sources.scratch import materialize

_LOG_RETURN_RANGE = (-80.0, 80.0)
_NUM_CANDIDATES = 256
_SEARCH_PASSES = 3
_MAX_NEWTON_STEPS = 50
_SCALE_TOLERANCE = 1e-4
# Cells with no effect rank last, but still absorb any budget left once all others are capped.
_MIN_RETURN = 1e-24


def reallocate_spend(curves: DataFrame, lowest: float, highest: float) -> DataFrame:
    """Return the spend per cell that maximizes predicted prescriptions for the same total budget.

    Each cell is bounded between ``lowest`` and ``highest`` times its current spend, since curves
    extrapolate poorly beyond their fitted range. Cells with no curve or no positive net spend are
    unchanged. ``marginal_return`` is the return on one more unit of spend after reallocation.
    """
    if not 0 <= lowest < 1 < highest:
        raise ConfigurationError("the limits must satisfy 0 <= lowest < 1 < highest")
    spend, scale = col("spend"), col("scale")
    cells = curves.filter(col("tactic").isNotNull()).withColumn("scale", lit(1.0))
    is_adjustable = (spend > 0) & col("saturation").isNotNull()
    optimized = _optimize(cells.filter(is_adjustable), lowest, highest)
    return optimized.unionByName(cells.filter(~is_adjustable)).select(
        "product",
        "region",
        "tactic",
        spend.alias("current_spend"),
        (spend * scale).alias("optimal_spend"),
        col("contribution").alias("current_volume"),
        zeroifnull(scale * _sum_over_weeks(1, 0)).alias("optimal_volume"),
        when(is_adjustable, _sum_over_weeks(1, 1) / spend).alias("marginal_return"),
    )


def _sum_over_weeks(saturation_power: int, headroom_power: int) -> Column:
    """Sum the weekly terms used to compute a cell's response and its derivatives in ``m``."""

    def add_week(acc: Column, p: Column) -> Column:
        denom = 1 - p + col("scale") * p
        return (
            acc + (p / denom) ** saturation_power * ((1 - p) / denom) ** headroom_power
        )

    return col("ceiling") * aggregate("saturation", lit(0.0), add_week)


def _optimize(cells: DataFrame, lowest: float, highest: float) -> DataFrame:
    if cells.isEmpty():
        return cells
    spend = col("spend")
    scale = col("scale")
    gain = col("gain")
    has_effect = gain > _MIN_RETURN
    default = _MIN_RETURN**-0.5
    tangent_cols = {
        "resistance": when(has_effect, gain**-0.5).otherwise(default * (1 + scale)),
        "slope": when(
            has_effect, gain**-1.5 * _sum_over_weeks(2, 1) / spend
        ).otherwise(default),
    }

    def solve_scale(log_return: Column) -> Column:
        unbounded = scale + (exp(-log_return / 2) - col("resistance")) / col("slope")
        return least(greatest(unbounded, lit(lowest)), lit(highest))

    overspend = F.sum(spend * (solve_scale(col("log_return")) - 1))
    for _ in range(_MAX_NEWTON_STEPS):
        marginal_returns = cells.withColumn("gain", _sum_over_weeks(1, 1) / spend)
        linearized = materialize(marginal_returns.withColumns(tangent_cols))
        low, high, weight = _bracket_log_return(linearized, overspend)
        new_scale = (1 - weight) * solve_scale(lit(low)) + weight * solve_scale(
            lit(high)
        )
        cells = linearized.withColumn("scale", new_scale).select(*cells.columns)
        if linearized.filter(F.abs(new_scale - scale) > _SCALE_TOLERANCE).isEmpty():
            return cells
    raise ConvergenceError(f"the mix did not settle in {_MAX_NEWTON_STEPS} steps")


def _bracket_log_return(
    cells: DataFrame, overspend: Column
) -> tuple[float, float, float]:
    """Bracket the log marginal return that spends exactly the budget.

    Return a lower bound that overspends, an upper bound that underspends, and the interpolation
    weight that balances the budget.
    """
    low, high = _LOG_RETURN_RANGE
    for _ in range(_SEARCH_PASSES):
        step_size = (high - low) / _NUM_CANDIDATES
        grid = cells.withColumn(
            "step", explode(sequence(lit(-1), lit(_NUM_CANDIDATES + 1)))
        )
        grid = grid.withColumn("log_return", low + step_size * col("step"))
        steps, excess = np.array(
            sorted(grid.groupBy("step").agg(overspend).collect())
        ).T
        zero_crossings = np.flatnonzero((excess[:-1] >= 0) & (excess[1:] < 0))
        if len(zero_crossings) == 0:
            raise ConvergenceError("no common return spends exactly the budget")
        index = zero_crossings[0]
        low, high = (low + step_size * steps[index : index + 2]).tolist()
    return low, high, float(excess[index] / (excess[index] - excess[index + 1]))
