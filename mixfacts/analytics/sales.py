"""Regional sales trends and joint calibration to regional and monthly totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    lit,
    posexplode,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
    zip_with,
)

from mixfacts.columns import DATE, GEO, PRESCRIBER_KEYS, PRODUCT
from mixfacts.functions.numbers import total
from mixfacts.operators.calibration import filter_calibration_rows, union_feed_volumes
from mixfacts.operators.frames import all_not_null, rename_for_report, sum_by
from mixfacts.operators.geography import filter_with_region
from mixfacts.operators.joins import join_summary, join_preaggregated
from mixfacts.rules import Rules
from mixfacts.sources.scratch import materialize

# Exactly 52 weeks, so weekdays align in year-over-year comparisons.
_DAYS_PER_YEAR = 364


def compute_rolling_growth(weekly_sales: DataFrame, weeks: int) -> DataFrame:
    """Compute rolling volume over ``weeks`` and its year-over-year ratio, by region and product.

    Uses range frames over days rather than row frames, so missing weeks do not widen the window.
    """
    window = Window.partitionBy("region", "product").orderBy(unix_date("week"))

    def rolling_volume(offset_days: int) -> Column:
        frame = window.rangeBetween(-offset_days - 7 * (weeks - 1), -offset_days)
        return zeroifnull(F.sum("volume").over(frame))

    volume_cols = {
        "rolling_volume": rolling_volume(0),
        "prior_volume": rolling_volume(_DAYS_PER_YEAR),
    }
    return weekly_sales.withColumns(volume_cols).withColumn(
        "year_ratio", try_divide(*volume_cols)
    )


def compute_monthly_coverage(
    sell_out: DataFrame, funnel: DataFrame, lookup: DataFrame, rules: Rules
) -> DataFrame:
    """Sum each feed's new prescriptions in the calibration window by product, region and month."""
    calibration_rows = filter_calibration_rows(
        union_feed_volumes(sell_out, funnel), rules
    ).filter(all_not_null(PRODUCT))
    measures = dict.fromkeys(("funnel_volume", "sell_out_volume"), total)
    monthly = calibration_rows.select(
        *PRESCRIBER_KEYS, trunc(DATE, "month").alias("month"), *measures
    )
    joined = join_preaggregated(
        monthly, filter_with_region(lookup), PRESCRIBER_KEYS, measures, "inner"
    )
    return rename_for_report(sum_by(joined, [PRODUCT, GEO, "month"], *measures))


def rake(coverage: DataFrame, sweeps: int) -> DataFrame:
    """Scale positive funnel volumes toward the sell-out totals of each region and month.

    Uses iterative proportional fitting: each sweep fits the regional totals, then the monthly
    totals, skipping non-positive targets. Each region is one row with an array of monthly cells,
    so its factor is computed within the row. A sweep shuffles only monthly sums, never the cells.
    """
    coverage = materialize(coverage)
    months = sorted(
        row.month for row in coverage.select("month").distinct().collect()
    ) or [None]
    month_col = col("month")
    funnel_volume = col("funnel_volume")
    cells = (
        F.sum(when((month_col == month) & (funnel_volume > 0), funnel_volume))
        for month in months
    )
    regions = materialize(
        coverage.groupBy("product", "region").agg(
            array(*cells).alias("cells"),
            array(
                *(total("sell_out_volume", month_col == month) for month in months)
            ).alias("trusted"),
            total("sell_out_volume").alias("target"),
        )
    )

    def scale_factor(target: Column, current_total: Column) -> Column:
        return when(target > 0, try_divide(target, current_total)).otherwise(1.0)

    def month_factor(index: int) -> Column:
        current_total = F.sum(col("cells")[index] * col("region_factor"))
        return scale_factor(F.sum(col("trusted")[index]), current_total)

    scaled = zip_with(
        "cells", "month_factors", lambda cell, factor: zeroifnull(cell * factor)
    )
    region_factor = scale_factor(
        col("target"), aggregate(scaled, lit(0.0), lambda acc, x: acc + x)
    )
    month_factors = array(*map(month_factor, range(len(months)))).alias("month_factors")

    fitted = regions.withColumn("region_factor", lit(1.0))
    factors = regions.groupBy("product").agg(
        lit([1.0] * len(months)).alias("month_factors")
    )
    for _ in range(sweeps):
        fitted = join_summary(regions, factors, ["product"])
        fitted = fitted.withColumn("region_factor", region_factor).drop("month_factors")
        factors = fitted.groupBy("product").agg(month_factors)

    fitted_cells = join_summary(fitted, factors, ["product"])
    fitted_cells = fitted_cells.select(
        "*", posexplode("cells").alias("at", "funnel_volume")
    )
    raked_volume = funnel_volume * col("region_factor") * get("month_factors", "at")
    return fitted_cells.filter(funnel_volume.isNotNull()).select(
        "product",
        "region",
        get(lit(months).cast("array<date>"), "at").alias("month"),
        funnel_volume,
        raked_volume.alias("raked_volume"),
    )
