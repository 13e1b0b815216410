"""Aggregate marketing activity to region level.

A feed's unit rule depends on all of its rows, but every rule is linear. The raw rows are therefore
scanned once into *regional sums* that retain everything the rules and reports need, including
unmatched rows and null keys. The rule is then selected and applied on that much smaller table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from mixfacts.columns import (
    ACTIVITY_DETAIL,
    ACTIVITY_KEYS,
    CAMPAIGN,
    FEED_KEYS,
    GEO,
    RESPONSE_GEO,
    TOUCHPOINT,
    TOUCHPOINT_FACT,
)
from mixfacts.functions.numbers import nan_to_null, round_half_even, total
from mixfacts.operators.frames import all_not_null, union_all
from mixfacts.operators.geography import attach_links, attach_regions
from mixfacts.operators.units import apply_unit_rule, classify_units
from mixfacts.rules import Rules


def sum_prescriber_activity(
    feeds: DataFrame,
    lookup: DataFrame | None,
    key_counts: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum labelled prescriber feeds by region, counting each row in full in each of its regions.

    Pass ``lookup=None`` if `attach_regions` has already been applied.
    """
    joined = feeds if lookup is None else attach_regions(feeds, lookup, key_counts)
    return joined.groupBy(*FEED_KEYS, *ACTIVITY_KEYS, *by).agg(
        total("value").alias("value"),
        count("*").alias("pairs"),
        lit(False).alias("by_market"),
    )


def sum_market_activity(
    feeds: DataFrame, links: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum labelled market feeds by region, both unweighted and weighted by audience."""
    df = feeds.select(*FEED_KEYS, "market", *ACTIVITY_DETAIL, *by, "value")
    return (
        attach_links(
            df, links, {"value": total}, summed_by=[*FEED_KEYS, *ACTIVITY_DETAIL, *by]
        )
        .groupBy(*FEED_KEYS, *ACTIVITY_KEYS, *by)
        .agg(
            total(col("value") * col("links")).alias("value"),
            total(col("value") * col("weight")).alias("weighted_value"),
            lit(True).alias("by_market"),
        )
    )


def get_feed_units(regional_sums: DataFrame) -> DataFrame:
    """Return the distinct units that determine each feed's unit rule.

    Prescriber feeds use only the rows matched to a region; market feeds use all rows.
    """
    eligible = regional_sums.filter(col("by_market") | col(GEO).isNotNull())
    return eligible.select(*FEED_KEYS, "by_market", "unit").distinct()


def harmonize(
    regional_sums: DataFrame, rules: Rules, unit_rule: DataFrame | str | None = None
) -> DataFrame:
    """Apply each feed's unit rule to its regional activity, dropping rows with a null key.

    ``unit_rule`` is a rule name or a DataFrame of per-feed rules. By default it is inferred from
    the feeds' units, which scans ``regional_sums`` twice, so materialize that input first.
    """
    if unit_rule is None:
        unit_rule = classify_units(get_feed_units(regional_sums), rules)
    keys = *ACTIVITY_KEYS, *rules.dimensions
    adjusted = apply_unit_rule(
        regional_sums.filter(all_not_null(*keys)), unit_rule, rules
    )
    return adjusted.select(*FEED_KEYS, *keys, "value")


def union_activity(harmonized: DataFrame, pass_through: DataFrame) -> DataFrame:
    """Union harmonized activity with a feed already at region level, without aggregating it."""
    normalized = pass_through.withColumns(
        {GEO: col(GEO).cast("string"), "value": nan_to_null("value")}
    )
    harmonized = harmonized.drop(*FEED_KEYS)
    return union_all([harmonized, normalized]).select(*harmonized.columns)


def to_touchpoint_facts(activity: DataFrame, rules: Rules) -> DataFrame:
    """Convert activity to the touchpoint fact schema, using the unit as the metric."""
    labels = {
        RESPONSE_GEO: lit(rules.response_geo),
        CAMPAIGN: lit(rules.campaign),
        "metric": col("unit"),
    }
    return activity.withColumns(labels).select(*TOUCHPOINT_FACT, *rules.dimensions)


def round_prescriptions(activity: DataFrame, rules: Rules) -> DataFrame:
    """Round calibrated prescription counts to whole numbers."""
    is_count = col(TOUCHPOINT) == rules.rounded_touchpoint
    return activity.withColumn(
        "value", when(is_count, round_half_even("value")).otherwise(col("value"))
    )
