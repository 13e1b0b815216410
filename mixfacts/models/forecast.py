"""Weekly prescription forecasts per region and product, for use as a planning baseline.

A single region is too noisy to estimate trend or seasonality, so both are fitted on each product's
total, with more weight on recent weeks. A forecast is the region's recent mean plus its share of
the change predicted by that curve. The change is weighted by how clearly recent weeks followed the
curve, so a launch that has plateaued is not extrapolated. The weight is capped at 0.5 to guard
against turning points.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    covar_pop,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    signum,
    sin,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from mixfacts.functions.linear import dot, ridge_coefficients, symmetric_matrix
from mixfacts.functions.numbers import sanitize_model_input, total
from mixfacts.operators.frames import union_all, sum_by
from mixfacts.operators.joins import join_summary
from mixfacts.sources.scratch import materialize

RECENT_WEEKS = 26

_WEEKS_PER_YEAR = 365.25 / 7
_HALF_LIFE_WEEKS = 52
_SPIKE_RATIO = 10
_NEIGHBOUR_WEEKS = 26
_MAX_TREND_WEIGHT = 0.5
_STANDARD_ERRORS = 2.5
_PENALTIES = {"level": 0.0, "trend": 2.0, "sine": 2.0, "cosine": 2.0}
_SERIES_KEYS = ["region", "product"]


def forecast_weeks(weekly: DataFrame, origin: Column, horizon: int) -> DataFrame:
    """Return ``forecast``, ``baseline`` and ``actual`` for ``horizon`` weeks after ``origin``.

    Training uses only weeks up to and including ``origin``, and missing weeks count as 0. The
    baseline is the unadjusted mean of the recent weeks. For the forecast, weeks flagged by
    `find_isolated_spikes` are capped at the magnitude of their largest neighbour.
    """
    week_offset = col("ahead")
    weekly = materialize(_with_week_offset(weekly, origin))
    history = materialize(_with_spikes_damped(weekly.filter(week_offset <= 0)))
    is_recent = week_offset > -RECENT_WEEKS
    series = history.groupBy(*_SERIES_KEYS).agg(
        greatest(total("volume", is_recent) / RECENT_WEEKS, lit(0.0)).alias(
            "recent_mean"
        ),
        (total("delivered", is_recent) / RECENT_WEEKS).alias("baseline"),
    )
    products = series.groupBy("product").agg(F.sum("recent_mean").alias("product_mean"))
    share = zeroifnull(try_divide("recent_mean", "product_mean"))
    trend_adjustment = share * col("trust") * (_fitted_trend() - col("recent_curve"))
    return (
        join_summary(
            series, products.join(_fit_product_trends(history), "product"), ["product"]
        )
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon))))
        .join(
            weekly.filter(week_offset.between(1, horizon)),
            [*_SERIES_KEYS, "ahead"],
            "left",
        )
        .select(
            *_SERIES_KEYS,
            date_add(origin, 7 * week_offset).alias("week"),
            zeroifnull("volume").alias("actual"),
            greatest(col("recent_mean") + trend_adjustment, lit(0.0)).alias("forecast"),
            "baseline",
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean squared error of the forecast and of the baseline it should outperform."""
    return forecasts.agg(
        avg((col("forecast") - col("actual")) ** 2).alias("forecast_error"),
        avg((col("baseline") - col("actual")) ** 2).alias("baseline_error"),
    )


def find_isolated_spikes(weekly: DataFrame, origin: Column) -> DataFrame:
    """Find likely load errors: historical weeks over ten times any other within 26 weeks.

    Sustained growth is not flagged, because a second week near the new level raises the threshold.
    """
    history = _with_spikes_damped(
        _with_week_offset(weekly, origin).filter("ahead <= 0")
    )
    damped = col("volume").alias("learned_as")
    return history.filter("volume <> delivered").select(
        *_SERIES_KEYS, "week", "delivered", damped
    )


def _with_week_offset(weekly: DataFrame, origin: Column) -> DataFrame:
    return weekly.withColumn("ahead", (datediff("week", origin) / 7).cast("int"))


def _with_spikes_damped(history: DataFrame) -> DataFrame:
    observed = col("delivered")
    window = Window.partitionBy(*_SERIES_KEYS).orderBy("ahead")
    frames = window.rangeBetween(-_NEIGHBOUR_WEEKS, -1), window.rangeBetween(
        1, _NEIGHBOUR_WEEKS
    )
    neighbour_max = greatest(
        *(F.max(F.abs(observed)).over(frame) for frame in frames), lit(1.0)
    )
    damped = when(
        F.abs(observed) > _SPIKE_RATIO * neighbour_max, signum(observed) * neighbour_max
    )
    sanitized = history.withColumn("delivered", sanitize_model_input("volume"))
    return sanitized.withColumn("volume", damped.otherwise(observed))


def _fit_product_trends(history: DataFrame) -> DataFrame:
    """Fit weekly product totals, returning ``coefficients``, ``recent_curve`` and ``trust``."""
    min_offset = least(F.min("ahead"), lit(1 - RECENT_WEEKS))
    weeks = history.groupBy("product").agg(sequence(min_offset, lit(0)).alias("ahead"))
    calendar = weeks.withColumn("ahead", explode("ahead"))
    totals = materialize(
        sum_by(union_all([history, calendar]), ["product", "ahead"], "volume")
    )
    scatter = symmetric_matrix(
        [*_PENALTIES, "volume"],
        lambda left, right: expr(f"sum(weight * {left} * {right})"),
    )
    coefficients = ridge_coefficients(col("scatter"), list(_PENALTIES.values()))
    fitted = (
        totals.withColumns({**_regression_terms(), "weight": _recency_weight()})
        .groupBy("product")
        .agg(scatter.alias("scatter"))
        .select("product", coefficients.alias("coefficients"))
    )

    # Regress recent totals on the curve, using the slope's lower confidence bound to discount noise.
    slope = try_divide(covar_pop("volume", "curve"), var_pop("curve"))
    residual_var_ratio = F.abs(
        try_divide(var_pop("volume"), var_pop("curve")) - slope**2
    )
    lower_bound = slope - _STANDARD_ERRORS * sqrt(
        residual_var_ratio / (RECENT_WEEKS - 2)
    )
    trend_weight = least(greatest(lower_bound, lit(0.0)), lit(_MAX_TREND_WEIGHT))
    recent = totals.filter(col("ahead") > -RECENT_WEEKS).join(fitted, "product")
    by_product = recent.withColumn("curve", _fitted_trend()).groupBy(
        "product", "coefficients"
    )
    return by_product.agg(
        avg("curve").alias("recent_curve"), trend_weight.alias("trust")
    )


def _fitted_trend() -> Column:
    return dot(col("coefficients"), array(*_regression_terms().values()))


def _regression_terms() -> dict[str, Column]:
    years = col("ahead") / _WEEKS_PER_YEAR
    angle = math.tau * years
    return {"level": lit(1.0), "trend": years, "sine": sin(angle), "cosine": cos(angle)}


def _recency_weight() -> Column:
    return F.pow(lit(2.0), col("ahead") / _HALF_LIFE_WEEKS)
