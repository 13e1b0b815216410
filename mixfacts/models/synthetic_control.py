"""Evaluate a regional test against a synthetic control built from unaffected regions.

A series is identified by region and product. Its donors are the same product's series in other
groups of linked regions, weighted to match it as closely as possible over the pre-test period.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from mixfacts.errors import ConfigurationError
from mixfacts.functions.numbers import sanitize_model_input, total
from mixfacts.models import least_squares
from mixfacts.operators.joins import join_summary

cloudpickle.register_pickle_by_value(least_squares)

SERIES_PER_TASK = 32

_SERIES_KEYS = ["region", "product"]
_WEIGHTS_SCHEMA = "region string, product string, donor string, weight double"


def build_centred_series(panel: DataFrame, test_start: date) -> DataFrame:
    """Return total prescriptions as ``actual`` and centre each series on its pre-test ``mean``."""
    in_test = (col("week") >= test_start).alias("in_test")
    series = panel.select(
        *_SERIES_KEYS,
        "week",
        in_test,
        sanitize_model_input("trx_volume").alias("actual"),
    )
    mean = avg(when(~col("in_test"), col("actual"))).over(
        Window.partitionBy(*_SERIES_KEYS)
    )
    return series.withColumn("mean", mean).withColumn(
        "centred", col("actual") - col("mean")
    )


def fit_donor_weights(
    series: DataFrame, region_groups: DataFrame, penalty: float
) -> DataFrame:
    """Fit a non-negative ridge regression per series and return donors with a positive ``weight``.

    Each product's fits are split across tasks, and every task receives one row per candidate donor.
    """
    if penalty <= 0:
        raise ConfigurationError(
            "the penalty must be positive, or the weights are not unique"
        )

    def fit_block(pdf: pd.DataFrame) -> pd.DataFrame:
        series_matrix = np.column_stack(list(pdf["weeks"]))
        records = []
        for target in pdf[pdf["fitted_in"] == pdf["block"]].itertuples():
            donor_mask = (pdf["group_id"] != target.group_id).to_numpy()
            weights = least_squares.solve_non_negative_ridge(
                series_matrix[:, donor_mask], target.weeks, penalty
            )
            donors = zip(pdf["region"][donor_mask], weights)
            records += [
                (target.region, target.product, *donor)
                for donor in donors
                if donor[1] > 0
            ]
        return pd.DataFrame(records, columns=[*_SERIES_KEYS, "donor", "weight"])

    weekly_values = sort_array(collect_list(struct("week", "centred")))["centred"]
    training = (
        series.where(~col("in_test"))
        .groupBy(*_SERIES_KEYS)
        .agg(weekly_values.alias("weeks"))
    )
    num_blocks = ceil(count("*") / SERIES_PER_TASK).alias("blocks")
    replicated_series = (
        join_summary(training, training.groupBy("product").agg(num_blocks), ["product"])
        .join(region_groups.select("region", "group_id"), "region", "left")
        .select(
            *_SERIES_KEYS,
            "weeks",
            coalesce("group_id", "region").alias("group_id"),
            pmod(xxhash64("region"), "blocks").alias("fitted_in"),
            explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        )
    )
    return replicated_series.groupBy("product", "block").applyInPandas(
        fit_block, _WEIGHTS_SCHEMA
    )


def with_synthetic_controls(series: DataFrame, weights: DataFrame) -> DataFrame:
    """Return weekly ``actual`` and ``control`` (pre-test mean plus weighted donor deviations)."""
    donors = series.select(col("region").alias("donor"), "product", "week", "centred")
    deviation = F.sum(col("weight") * col("centred")).alias("swing")
    deviations = (
        weights.join(donors, ["donor", "product"])
        .groupBy(*_SERIES_KEYS, "week")
        .agg(deviation)
    )
    control = (col("mean") + zeroifnull("swing")).alias("control")
    joined = series.join(deviations, [*_SERIES_KEYS, "week"], "left")
    return joined.select(*_SERIES_KEYS, "week", "in_test", "actual", control)


def summarize_gaps(comparison: DataFrame) -> DataFrame:
    """Compute each series' pre-test RMSE and its total actual-minus-control gap during the test."""
    gap = col("actual") - col("control")
    in_test = col("in_test")
    return comparison.groupBy(*_SERIES_KEYS).agg(
        sqrt(avg(when(~in_test, gap**2))).alias("training_error"),
        total(gap, in_test).alias("test_gap"),
    )
