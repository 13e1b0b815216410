"""Per-product ridge regression of weekly new prescriptions on marketing drivers.

Variables are demeaned by region (region fixed effects), so the fit uses within-region variation
rather than differences in region size. Two aggregations reduce the panel to one scatter matrix
per product, and each matrix is solved on the executors without being collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    avg,
    col,
    count,
    covar_pop,
    inline,
    lit,
    sqrt,
    transform,
    try_divide,
    zeroifnull,
)

from mixfacts.errors import ConfigurationError
from mixfacts.functions.linear import dot, ridge_coefficients, symmetric_matrix
from mixfacts.models.panel import DRIVERS, RESPONSE
from mixfacts.sources.scratch import materialize

_VARIABLES = (*DRIVERS, RESPONSE)


def fit_ridge(panel: DataFrame, penalty: float) -> DataFrame:
    """Fit the ridge model and return one row per product, region and driver.

    ``coefficient`` is the change in response per standard ``deviation`` of the driver, or 0 for a
    driver with no within-region variance. The result contains everything `predict` needs.
    """
    if penalty <= 0:
        raise ConfigurationError("penalty must be positive")
    # Spark computes covariance around a running mean, so a constant driver yields exactly 0.
    region_stats = materialize(
        panel.groupBy("product", "region").agg(
            count("*").alias("weeks"),
            array(*(avg(name) for name in DRIVERS)).alias("driver_mean"),
            avg(RESPONSE).alias("response_mean"),
            symmetric_matrix(_VARIABLES, covar_pop).alias("covariance"),
        )
    )

    def sum_scatter(row_var: str, col_var: str) -> Column:
        covariance = col("covariance")[_VARIABLES.index(row_var)][
            _VARIABLES.index(col_var)
        ]
        return F.sum(covariance * col("weeks"))

    product_stats = region_stats.groupBy("product").agg(
        F.sum("weeks").alias("observations"),
        symmetric_matrix(_VARIABLES, sum_scatter).alias("scatter"),
    )
    driver_columns = inline(
        arrays_zip("driver", "driver_mean", "deviation", "coefficient")
    )
    return (
        region_stats.join(_solve(product_stats, penalty), "product")
        .withColumn("driver", lit(list(DRIVERS)))
        .select(
            "product",
            "region",
            driver_columns,
            "response_mean",
            "observations",
            "r_squared",
        )
    )


def summarize_model(model: DataFrame) -> DataFrame:
    """Return each product's coefficients and fit statistics, without the regional means."""
    return model.select(
        "product", "driver", "coefficient", "observations", "r_squared"
    ).distinct()


def predict(panel: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``predicted`` new prescriptions for each panel week whose region is in the model."""
    keys = ["region", "product", "week"]
    z_score = zeroifnull(try_divide(col("pressure") - col("driver_mean"), "deviation"))
    return (
        panel.unpivot(keys, list(DRIVERS), "driver", "pressure")
        .join(model, ["product", "region", "driver"])
        .groupBy(*keys)
        .agg(
            (F.max("response_mean") + F.sum(col("coefficient") * z_score)).alias(
                "predicted"
            )
        )
    )


def _solve(product_stats: DataFrame, penalty: float) -> DataFrame:
    """Standardize each product's scatter matrix and solve for the ridge coefficients."""
    response_idx = len(DRIVERS)
    scatter = col("scatter")
    coefficient = col("coefficient")
    stddev = transform(
        F.slice(scatter, 1, response_idx),
        lambda row, i: sqrt(row[i] / col("observations")),
    )
    scale = array_append("deviation", 1.0)

    def standardize_row(row: Column, i: Column) -> Column:
        return transform(
            row, lambda x, j: zeroifnull(try_divide(x, scale[i] * scale[j]))
        )

    # At the optimum, this equals the total sum of squares minus the residual sum of squares.
    explained_ss = dot(coefficient, scatter[response_idx]) + penalty * dot(
        coefficient, coefficient
    )
    return (
        product_stats.withColumn("deviation", stddev)
        .withColumn("scatter", transform(scatter, standardize_row))
        .withColumn(
            "coefficient", ridge_coefficients(scatter, [penalty] * len(DRIVERS))
        )
        .withColumn(
            "r_squared", try_divide(explained_ss, scatter[response_idx][response_idx])
        )
    )
