"""Response curves that model weekly new prescriptions as a function of spend on each tactic.

For a region and product, the model is::

    adstock[week] = retention * adstock[week - 1] + (1 - retention) * spend[week]
    volume[week]  = base[week] + sum over tactics of ceiling * adstock / (adstock + half_saturation)

The base includes a level, a trend, yearly seasonality and the effect of competitor advertising. A
product's regions share each tactic's retention, and its half-saturation relative to region size.
Regional ceilings are shrunk toward the product-level estimate, so a region deviates from it only
as far as its own data supports.

Fitting uses a coarse-to-fine grid search. Each pass over the regional series aggregates a scatter
matrix of candidate shapes per product, which is sufficient to select the best ones, and the next
pass refines the grid around them. A final pass fits the regions. The same passes also fit a model
with the latest weeks held out for validation. The effects are observational associations, not
experimental results.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from mixfacts.columns import DATE, GEO, PRODUCT, TOUCHPOINT
from mixfacts.functions.numbers import sanitize_model_input
from mixfacts.functions.periods import week_start
from mixfacts.models import curve_fitting
from mixfacts.models.panel import RESPONSE
from mixfacts.operators.frames import rename_for_report, union_all, sum_by
from mixfacts.operators.hierarchy import roll_up_subtactics
from mixfacts.operators.joins import join_summary
from mixfacts.rules import Rules
from mixfacts.sources.scratch import materialize

# Serialize the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(curve_fitting)

HELD_OUT_WEEKS = 13

_SEARCH_PASSES = 4
_FIT_KEYS = ["product", "held_out"]
_SERIES_KEYS = ["product", "region"]
_OBSERVED_COLUMNS = (RESPONSE, "competitor_grp")


def aggregate_weekly_spend(spend: DataFrame, rules: Rules) -> DataFrame:
    """Sum spend by region, product, tactic and week."""
    tactic_spend = roll_up_subtactics(spend, rules).withColumnRenamed("value", "spend")
    week = week_start(DATE, rules.week_anchor).alias("week")
    keys = GEO, PRODUCT, col(TOUCHPOINT).alias("tactic"), week
    return rename_for_report(sum_by(tactic_spend, keys, "spend"))


def fit_curves(panel: DataFrame, spend: DataFrame) -> DataFrame:
    """Fit one curve per product, region and tactic with spend, plus a base row with a null tactic.

    ``spend`` is the total for that key, net of credits, which also reduce adstock. A key whose
    spend overlaps no sales weeks has no curve. A region's contributions sum to its new
    prescriptions. ``saturation`` is the fraction of the ceiling reached in each week, and
    ``elasticity`` is the percentage increase in contribution if all spend increases by one percent.

    The base row holds ``r_squared``, the fraction of weekly variance explained. It also holds
    ``held_out_error``, the mean squared error on the trailing holdout weeks, and
    ``base_only_error``, the same metric for a model without tactics. Curves that do not outperform
    that baseline are not evidence of an effect.
    """
    panel = panel.withColumns(
        {name: sanitize_model_input(name) for name in _OBSERVED_COLUMNS}
    )
    spend = materialize(
        spend.withColumn("spend", sanitize_model_input("spend")).where("spend <> 0")
    )
    series = materialize(build_regional_series(panel, spend))
    fit_inputs = series.withColumn("held_out", explode(lit([0, HELD_OUT_WEEKS])))
    fit_inputs = fit_inputs.where(size("volume") > 2 * col("held_out"))

    def repeat_per_tactic(value: float) -> Column:
        return array_repeat(lit(value), size("tactics"))

    with_shapes = fit_inputs.withColumns(
        {
            "retentions": repeat_per_tactic(curve_fitting.FIRST_RETENTION),
            "half_saturations": repeat_per_tactic(curve_fitting.FIRST_HALF_SATURATION),
        }
    )
    for zoom in range(_SEARCH_PASSES):
        sum_moments = partial(curve_fitting.sum_moments, zoom=zoom)
        moments = with_shapes.mapInPandas(
            sum_moments, curve_fitting.MOMENTS_SCHEMA
        ).groupBy(*_FIT_KEYS)
        shapes = moments.applyInPandas(
            curve_fitting.choose_shapes, curve_fitting.SHAPES_SCHEMA
        )
        with_shapes = join_summary(fit_inputs, shapes, _FIT_KEYS)

    full_fits = with_shapes.where("held_out = 0")
    holdout_fits = with_shapes.where("held_out > 0")
    curves = materialize(
        full_fits.mapInPandas(curve_fitting.fit_regions, curve_fitting.CURVES_SCHEMA)
    )
    errors = holdout_fits.mapInPandas(
        curve_fitting.judge_regions, curve_fitting.ERRORS_SCHEMA
    )
    curve_keys = [*_SERIES_KEYS, "tactic"]
    tactic_rows = sum_by(spend, curve_keys, "spend").join(curves, curve_keys, "left")
    tactic_rows = tactic_rows.fillna(0.0, ["ceiling", "contribution", "elasticity"])
    base_rows = curves.where("tactic IS NULL").join(errors, _SERIES_KEYS, "left")
    return union_all([tactic_rows, base_rows.withColumn("spend", lit(0.0))])


def build_regional_series(panel: DataFrame, spend: DataFrame) -> DataFrame:
    """Build one row per product and region, with weekly values since product launch as arrays.

    ``typical`` is the region's size in weekly prescriptions. ``tactics`` lists the product's
    tactics and ``intensity`` their average spend per prescription. The ``spend_`` arrays store
    spend in sparse form: each amount with its week index and tactic index.
    """
    nonzero_sales = panel.where(col(RESPONSE) != 0)
    launch_weeks = nonzero_sales.groupBy("product").agg(F.min("week").alias("first"))
    sales_series = (
        panel.join(launch_weeks, "product")
        .where("week >= first")
        .groupBy(*_SERIES_KEYS, "first")
        .agg(
            sort_array(collect_list(struct("week", *_OBSERVED_COLUMNS))).alias("sold"),
            F.max("week").alias("last"),
            # Add one prescription so that a region without sales still has a positive size.
            ((F.sum(F.abs(RESPONSE)) + 1) / count("*")).alias("typical"),
        )
    )
    spend_series = spend.groupBy(*_SERIES_KEYS).agg(
        collect_list(struct("week", "tactic", "spend")).alias("paid")
    )
    in_range = F.filter(
        "paid", lambda entry: entry.week.between(col("first"), col("last"))
    )
    series = materialize(
        sales_series.join(spend_series, _SERIES_KEYS, "left").withColumn(
            "paid", coalesce(in_range, array())
        )
    )
    week_indices = transform(
        "paid.week", lambda week: (datediff(week, "first") / 7).cast("int")
    )
    tactic_indices = transform(
        "paid.tactic", lambda name: array_position("mix.tactic", name) - 1
    )
    return join_summary(
        series, _compute_tactic_mix(series), ["product"], "left"
    ).select(
        *_SERIES_KEYS,
        "typical",
        col("sold")[RESPONSE].alias("volume"),
        "sold.competitor_grp",
        coalesce("mix.tactic", array()).alias("tactics"),
        coalesce("mix.intensity", array()).alias("intensity"),
        week_indices.alias("spend_weeks"),
        tactic_indices.alias("spend_tactics"),
        col("paid.spend").alias("spend_amounts"),
    )


def _compute_tactic_mix(series: DataFrame) -> DataFrame:
    """Return each product's tactics and their spend per prescription in the regions using them."""
    prescriptions = (col("typical") * size("sold")).alias("prescriptions")
    entries = series.select(*_SERIES_KEYS, prescriptions, inline("paid"))
    entries = entries.withColumn("spend", F.abs("spend"))
    return (
        sum_by(entries, [*_SERIES_KEYS, "prescriptions", "tactic"], "spend")
        .groupBy("product", "tactic")
        .agg((F.sum("spend") / F.sum("prescriptions")).alias("intensity"))
        .groupBy("product")
        .agg(sort_array(collect_list(struct("tactic", "intensity"))).alias("mix"))
    )
