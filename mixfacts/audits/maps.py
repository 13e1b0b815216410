"""Audits for over- and undercounting caused by the prescriber map and the market bridge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from mixfacts.columns import (
    ACTIVITY_DETAIL,
    FEED_KEYS,
    GEO,
    MAP_REGION,
    MARKET_KEYS,
    PRESCRIBER_KEYS,
    PRODUCT,
)
from mixfacts.functions.numbers import total
from mixfacts.operators.feeds import with_market
from mixfacts.operators.frames import all_not_null, rename_for_report, union_all, sum_by
from mixfacts.operators.geography import audience_weight, filter_with_region
from mixfacts.operators.joins import join_null_safe, join_summary
from mixfacts.operators.units import apply_unit_rule, classify_units
from mixfacts.rules import Rules
from mixfacts.sources.scratch import materialize

WEIGHT_TOLERANCE = 1e-6


def find_prescriber_conflicts(lookup: DataFrame, sales: DataFrame) -> DataFrame:
    """Return prescribers mapped to multiple regions for a product, with the overcounted volume."""
    region_list = array_join(sort_array(collect_list(GEO)), ",")
    conflicts = materialize(
        filter_with_region(lookup)
        .groupBy(*PRESCRIBER_KEYS)
        .agg(count("*").alias("region_count"), region_list.alias("regions"))
        .filter("region_count > 1")
    )
    matched_sales = join_summary(
        sales.select(*PRESCRIBER_KEYS, "volume"), conflicts, PRESCRIBER_KEYS
    )
    # Union the conflicts back in to keep prescribers with no sales.
    volumes = sum_by(union_all([matched_sales, conflicts]), conflicts.columns, "volume")
    excess_volume = col("volume") * (col("region_count") - 1)
    return rename_for_report(volumes.withColumn("excess_volume", excess_volume))


def check_weight_sums(market_bridge: DataFrame) -> DataFrame:
    """Check that audience weights sum to 1 per region and product, as needed to average ratings."""
    deviation = col("weight_sum") - 1
    status = when(F.abs(deviation) <= WEIGHT_TOLERANCE, "ok").when(
        deviation < 0, "under"
    )
    return rename_for_report(
        with_market(market_bridge)
        .filter(all_not_null(MAP_REGION, PRODUCT))
        .groupBy(col(MAP_REGION).alias(GEO), PRODUCT)
        .agg(
            count("*").alias("links"),
            count_distinct("market").alias("markets"),
            count_if(audience_weight().isNull()).alias("unusable_links"),
            total(audience_weight()).alias("weight_sum"),
        )
        .withColumn("status", status.otherwise("over"))
    )


def compute_market_fanout(
    feeds: DataFrame, links: DataFrame, rules: Rules
) -> DataFrame:
    """Compare each market's input value with the total allocated to its regions, per feed."""
    # Rows with a null key map to no region, but their units still determine the feed's unit rule.
    is_complete = all_not_null(*ACTIVITY_DETAIL).alias("complete")
    totals = materialize(
        sum_by(feeds, [*FEED_KEYS, *MARKET_KEYS, "unit", is_complete], "value")
    )
    units = totals.select(*FEED_KEYS, lit(True).alias("by_market"), "unit").distinct()
    fanout = (
        filter_with_region(links)
        .groupBy(*MARKET_KEYS)
        .agg(F.sum("links").alias("links"), F.sum("weight").alias("weight"))
    )
    joined = join_null_safe(
        totals.filter("complete"), fanout, MARKET_KEYS, "left"
    ).select(
        *FEED_KEYS,
        *MARKET_KEYS,
        "unit",
        col("value").alias("input_value"),
        zeroifnull("links").alias("links"),
        zeroifnull(col("value") * col("links")).alias("value"),
        zeroifnull(col("value") * col("weight")).alias("weighted_value"),
    )
    adjusted = apply_unit_rule(joined, classify_units(units, rules), rules)
    return rename_for_report(
        adjusted.drop("table_name", "weighted_value").withColumnRenamed(
            "value", "regional_value"
        )
    )
