"""Distribution of prescription volume across prescribers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from mixfacts.columns import DATE, PRESCRIBER, PRESCRIBER_KEYS, PRODUCT
from mixfacts.functions.periods import semester_label
from mixfacts.operators.distribution import with_totals_above
from mixfacts.operators.frames import all_not_null, rename_for_report, sum_by
from mixfacts.operators.joins import join_summary
from mixfacts.operators.sales import is_total_member
from mixfacts.rules import Rules
from mixfacts.sources.scratch import stage

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_BUCKETS_PER_HEAVY_SHARE = 20


def aggregate_prescriber_volumes(
    sales: DataFrame, rules: Rules, *extra_keys: Column
) -> DataFrame:
    """Sum total prescription volume by product, prescriber and ``extra_keys``."""
    trx_sales = sales.filter(is_total_member(rules) & all_not_null(*PRESCRIBER_KEYS))
    return rename_for_report(
        sum_by(trx_sales, [PRODUCT, PRESCRIBER, *extra_keys], "volume")
    )


def active_prescribers(sales: DataFrame, rules: Rules) -> DataFrame:
    """Return the product-prescriber pairs with positive total volume across all dates."""
    return aggregate_prescriber_volumes(sales, rules).filter("volume > 0")


def rank_into_deciles(volumes: DataFrame) -> DataFrame:
    """Assign each product's prescribers to equal-volume deciles, with top prescribers in decile 10.

    Ranks distinct volumes rather than prescribers, so ties fall in the same decile.
    """
    volumes = stage(volumes)
    histogram = volumes.groupBy("product", "volume").agg(F.sum("volume").alias("held"))
    deciles_above = least(floor(10 * col("held_above") / col("held_total")), lit(9))
    deciles = with_totals_above(histogram, "product", "volume", ["held"]).select(
        "product",
        "volume",
        col("held_above").alias("volume_above"),
        (10 - deciles_above).cast("int").alias("decile"),
    )
    return join_summary(volumes, stage(deciles), ["product", "volume"])


def estimate_volume_quantiles(
    sales: DataFrame, rules: Rules, percents: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of prescriber volume per product and semester."""
    semester = semester_label(DATE).alias("semester")
    fractions = [percent / 100 for percent in percents]
    summaries = (
        aggregate_prescriber_volumes(sales.filter(all_not_null(DATE)), rules, semester)
        .groupBy("product", "semester")
        .agg(
            lit(list(percents)).alias("percent"),
            count("*").alias("prescribers"),
            percentile_approx("volume", fractions, _QUANTILE_ACCURACY).alias("volume"),
        )
    )
    quantile = inline(arrays_zip("percent", "volume"))
    exploded = summaries.select("product", "semester", "prescribers", quantile)
    return exploded.select(*summaries.columns)


def find_heavy_prescribers(sales: DataFrame, min_share: float) -> DataFrame:
    """Find heavy hitters: prescribers with at least ``min_share`` of a product's sales rows.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket always
    meets the threshold, and at most one bucket in twenty can, so the second pass shuffles counts
    for only a few candidates, with no false negatives. The resulting counts are exact.
    """
    bucket = pmod(
        xxhash64(PRESCRIBER), lit(round(_BUCKETS_PER_HEAVY_SHARE / min_share))
    )
    bucketed_sales = sales.filter(all_not_null(*PRESCRIBER_KEYS)).withColumn(
        "bucket", bucket
    )
    is_heavy = col("count") / col("product_rows") >= min_share
    heavy_buckets = (
        bucketed_sales.groupBy(PRODUCT, "bucket")
        .count()
        .withColumn("product_rows", F.sum("count").over(Window.partitionBy(PRODUCT)))
        .filter(is_heavy)
        .drop("count")
    )
    return rename_for_report(
        join_summary(bucketed_sales, heavy_buckets, [PRODUCT, "bucket"])
        .groupBy(PRODUCT, PRESCRIBER, "product_rows")
        .count()
        .filter(is_heavy)
        .withColumnRenamed("count", "estimated_rows")
    )
