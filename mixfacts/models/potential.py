"""Clustering of prescribers into the high- and low-potential groups used to build regions.

In one dimension, the optimal two clusters are separated by a cutoff. Running totals score every
candidate cutoff at once, giving the exact k-means optimum without iteration or random seeds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p, struct, try_divide, when

from mixfacts.operators.distribution import with_totals_above
from mixfacts.operators.joins import join_summary


def fit_cutoffs(volumes: DataFrame) -> DataFrame:
    """Find the low cluster's maximum volume per product, by least squares on log(1 + volume).

    A product with only one distinct volume has no high cluster.
    """
    histogram = volumes.groupBy("product", "volume").agg(
        count("*").alias("prescribers"), F.sum(log1p("volume")).alias("logs")
    )
    n_high = col("prescribers_above")
    n_low = col("prescribers_total") - n_high
    mean_diff = (
        try_divide("logs_above", n_high)
        - (col("logs_total") - col("logs_above")) / n_low
    )
    separation = mean_diff**2 * n_high * n_low
    return (
        with_totals_above(histogram, "product", "volume", ["prescribers", "logs"])
        .groupBy("product")
        .agg(F.max(struct(separation, "volume"))["volume"].alias("cutoff"))
    )


def assign_clusters(volumes: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Label known or unseen prescribers ``high`` or ``low``; null if the product has no cutoff."""
    volume, cutoff = col("volume"), col("cutoff")
    cluster = (
        when(volume > cutoff, "high").when(volume <= cutoff, "low").alias("cluster")
    )
    return join_summary(volumes, cutoffs, ["product"], "left").select(
        *volumes.columns, cluster
    )
