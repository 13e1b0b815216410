"""Adjust a feed's values according to its units when mapping them to regions.

One rule applies to the whole feed. Delivery counts are shared by the potential clusters of an area,
so they are halved. Rating points are rates, so they use an audience-weighted average. A feed that
contains any other unit, or a null unit, is left unchanged.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    every,
    lit,
    some,
    sort_array,
    struct,
    when,
)

from mixfacts.columns import FEED_KEYS
from mixfacts.errors import ConfigurationError
from mixfacts.operators.joins import join_summary
from mixfacts.reporting import log_report
from mixfacts.rules import Rules
from mixfacts.sources.tables import overwrite_table

HALVE, WEIGHT, NONE = "halve", "weight", "none"

# Inline the rules as literals for up to this many adjusted feeds to avoid a join.
MAX_INLINE_FEEDS = 32


def classify_units(units: DataFrame, rules: Rules) -> DataFrame:
    """Determine each feed's ``rule`` from one row per feed and unit with a ``by_market`` flag.

    Only market feeds can be weighted, because the weights come from the market bridge table.
    """
    unit = col("unit")
    is_splittable = coalesce(unit.isin(*rules.split_units), lit(False))
    is_weightable = unit.eqNullSafe(rules.rating_unit) & col("by_market")
    rule = (
        when(every(is_splittable), HALVE)
        .when(every(is_weightable), WEIGHT)
        .otherwise(NONE)
    )
    return units.groupBy(*FEED_KEYS).agg(
        count(unit).alias("unit_count"),
        some(unit.isNull()).alias("has_null_unit"),
        rule.alias("rule"),
    )


def get_unit_rule(unit_rules: DataFrame, table_name: str) -> str:
    """Return the rule for a single-feed table, or `NONE` if it has no classified rows."""
    row = unit_rules.filter(col("table_name") == table_name).first()
    return row.rule if row else NONE


def unadjusted_units(units: DataFrame, unit_rules: DataFrame) -> DataFrame:
    """Return the units of feeds that match no rule, whose values count in full in every region."""
    return (
        _with_rules(units, unit_rules)
        .filter(col("rule") == NONE)
        .select(*units.columns)
    )


def report_unadjusted(unadjusted: DataFrame, path: str) -> DataFrame:
    """Write the output of `unadjusted_units` and log one warning per feed, listing its units."""
    stored = overwrite_table(unadjusted.drop("table_name", "by_market"), path)
    units = sort_array(collect_list(struct("unit")))["unit"].alias("units")
    log_report(
        "no adjustment applies", stored.groupBy("feed").agg(units), logging.WARNING
    )
    return stored


def apply_unit_rule(
    df: DataFrame, unit_rule: DataFrame | str, rules: Rules
) -> DataFrame:
    """Adjust ``value`` using a single named rule or the per-feed rules from `classify_units`.

    Only rows that were joined to the market bridge table have a ``weighted_value``.
    """
    if isinstance(unit_rule, DataFrame):
        with_rule = _with_rules(df, unit_rule)
    elif unit_rule in (HALVE, NONE) or (
        unit_rule == WEIGHT and "weighted_value" in df.columns
    ):
        with_rule = df.withColumn("rule", lit(unit_rule))
    else:
        raise ConfigurationError(
            f"{unit_rule!r} is not a unit rule that these rows can have"
        )
    adjusted = when(col("rule") == HALVE, col("value") / rules.split_divisor)
    if "weighted_value" in df.columns:
        adjusted = adjusted.when(col("rule") == WEIGHT, col("weighted_value"))
    return with_rule.withColumn("value", adjusted.otherwise(col("value"))).select(
        *df.columns
    )


def _with_rules(df: DataFrame, unit_rules: DataFrame) -> DataFrame:
    adjusted_feeds = unit_rules.filter(col("rule") != NONE).take(MAX_INLINE_FEEDS + 1)
    if len(adjusted_feeds) > MAX_INLINE_FEEDS:
        return join_summary(df, unit_rules, FEED_KEYS)
    table, feed = map(col, FEED_KEYS)
    cases = (
        when((table == f.table_name) & (feed == f.feed), f.rule)
        for f in sorted(adjusted_feeds)
    )
    return df.withColumn("rule", coalesce(*cases, lit(NONE)))
