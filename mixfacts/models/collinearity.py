"""Multicollinearity diagnostics for tactics too correlated for a regression to separate.

A *driver* is a (touchpoint, unit) pair. Each region's weekly values are reduced to a scatter matrix
of its drivers. These are summed across regions, so only one small matrix is solved per product.
"""

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, from_json, to_json

from mixfacts.columns import DATE, GEO, PRODUCT, TOUCHPOINT
from mixfacts.functions.numbers import sanitize_model_input
from mixfacts.functions.periods import week_start
from mixfacts.models import least_squares
from mixfacts.operators.frames import all_not_null, rename_for_report, sum_by
from mixfacts.rules import Rules

cloudpickle.register_pickle_by_value(least_squares)

_MIN_DEVIATION = 1e-9
_SCATTER_SCHEMA = "product string, driver string, other string, scatter double"
_DIAGNOSTICS_SCHEMA = "product string, driver string, deviation double, max_correlation double, explained double"


def compute_driver_collinearity(
    execution: DataFrame, panel: DataFrame, rules: Rules
) -> DataFrame:
    """Compute the within-region standard deviation and collinearity of each non-constant driver.

    ``panel`` defines the observed regions, products and weeks. ``explained`` is the R-squared from
    regressing the driver on the product's other drivers; a value near 1 means that its coefficient
    cannot be estimated reliably.
    """
    num_weeks = panel.select("week").distinct().count()

    def compute_region_scatter(pdf: pd.DataFrame) -> pd.DataFrame:
        drivers, driver_indices = np.unique(pdf["driver"], return_inverse=True)
        design_matrix = np.zeros((num_weeks, len(drivers)))
        design_matrix[pd.factorize(pdf["week"])[0], driver_indices] = pdf["value"]
        design_matrix -= design_matrix[0].copy()
        design_matrix -= design_matrix.mean(axis=0)
        i, j = np.triu_indices(len(drivers))
        pairs = {"driver": drivers[i], "other": drivers[j]}
        scatter = (design_matrix.T @ design_matrix)[i, j]
        return pd.DataFrame(
            {"product": pdf["product"].iat[0], **pairs, "scatter": scatter}
        )

    def compute_product_diagnostics(pdf: pd.DataFrame) -> pd.DataFrame:
        drivers = np.unique(pdf["driver"])
        i, j = (np.searchsorted(drivers, pdf[column]) for column in ("driver", "other"))
        covariance = np.zeros((len(drivers), len(drivers)))
        covariance[i, j] = covariance[j, i] = pdf["scatter"] / pdf["count"]
        has_variance = covariance.diagonal() >= _MIN_DEVIATION**2
        stddev = np.sqrt(covariance.diagonal()[has_variance])
        correlations = covariance[has_variance][:, has_variance] / np.outer(
            stddev, stddev
        )
        abs_off_diagonal = np.abs(correlations - np.diag(correlations.diagonal())).clip(
            0, 1
        )
        diagnostics = {
            "product": pdf["product"].iat[0],
            "driver": drivers[has_variance],
            "deviation": stddev,
            "max_correlation": (
                abs_off_diagonal.max(axis=1) if len(stddev) > 1 else np.nan
            ),
            "explained": least_squares.r_squared_by_variable(correlations),
        }
        return pd.DataFrame(diagnostics)

    is_driver = all_not_null(TOUCHPOINT, "unit") & (
        col(TOUCHPOINT) != rules.rounded_touchpoint
    )
    week = week_start(DATE, rules.week_anchor).alias("week")
    driver = to_json(array(TOUCHPOINT, "unit")).alias("driver")
    weekly = rename_for_report(
        sum_by(execution.where(is_driver), [GEO, PRODUCT, week, driver], "value")
    )
    observed = weekly.join(panel, ["region", "product", "week"], "semi")
    by_region = observed.withColumn("value", sanitize_model_input("value")).groupBy(
        "product", "region"
    )
    scatter = by_region.applyInPandas(compute_region_scatter, _SCATTER_SCHEMA)
    scatter = sum_by(scatter, ["product", "driver", "other"], "scatter")
    by_product = scatter.join(panel.groupBy("product").count(), "product").groupBy(
        "product"
    )
    driver_parts = from_json("driver", "array<string>")
    return by_product.applyInPandas(
        compute_product_diagnostics, _DIAGNOSTICS_SCHEMA
    ).select(
        "product",
        driver_parts[0].alias("touchpoint"),
        driver_parts[1].alias("unit"),
        "deviation",
        "max_correlation",
        "explained",
    )
