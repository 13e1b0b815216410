"""Aggregate prescriber-level sales to regions and derive the total channel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from mixfacts.columns import (
    CHANNEL,
    DATE,
    GEO,
    PRESCRIBER,
    PRODUCT,
    RESERVED_COLUMNS,
    SALES_DETAIL,
    SALES_KEYS,
    SALES_MEASURES,
)
from mixfacts.functions.numbers import round_half_even, total
from mixfacts.functions.periods import week_start
from mixfacts.operators.frames import (
    Measures,
    all_not_null,
    combine,
    rename_for_report,
    sum_by,
)
from mixfacts.operators.geography import attach_regions, map_to_regions
from mixfacts.rules import Rules

SALES_SUMS: Measures = dict.fromkeys(SALES_MEASURES, total)


def is_new_channel(rules: Rules) -> Column:
    """Return a predicate for rows in any of the new-to-brand channels."""
    return col(CHANNEL).contains(rules.new_marker)


def is_total_member(rules: Rules) -> Column:
    """Return a predicate for rows whose channel counts toward total prescriptions."""
    return col(CHANNEL).isin(*rules.total_members)


def map_sales_to_regions(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Assign each sale in full to every region of its prescriber, dropping rows with a null key."""
    return map_to_regions(sales.filter(all_not_null(*SALES_DETAIL)), lookup)


def sum_regional_sales(
    sales: DataFrame,
    lookup: DataFrame,
    by: Sequence[str] = (),
    measures: Measures = SALES_SUMS,
) -> DataFrame:
    """Map sales to regions and aggregate by the sales keys and the extra columns in ``by``."""
    return combine(
        map_sales_to_regions(sales, lookup).select(*by, *SALES_KEYS, *measures),
        measures,
    )


def sum_weekly_volume(sales: DataFrame, rules: Rules, *by: str) -> DataFrame:
    """Sum regional sales volume by region, product, the extra columns in ``by``, and week."""
    week = week_start(DATE, rules.week_anchor).alias("week")
    return rename_for_report(sum_by(sales, [GEO, PRODUCT, *by, week], "volume"))


def sum_sales_with_unmatched(
    feeds: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate labeled sales feeds by region, retaining totals for unmatched rows.

    Matched rows are summed by region and unmatched rows by prescriber and channel, so a single
    pass over the largest tables serves both the facts and the coverage reports.
    """
    detail_cols = *SALES_DETAIL, *by
    sales = feeds.select("feed", PRESCRIBER, *detail_cols, *SALES_MEASURES)
    is_matched = col(GEO).isNotNull()
    grain = {
        name: when(is_matched, col(name)) for name in detail_cols if name != CHANNEL
    }
    grain[PRESCRIBER] = when(~is_matched, col(PRESCRIBER))
    joined = attach_regions(sales, lookup, key_counts).withColumns(
        {**grain, "pairs": lit(1)}
    )
    return combine(joined, {**SALES_SUMS, "pairs": F.sum})


def drop_unmatched_sales(aggregated: DataFrame, *label_cols: str) -> DataFrame:
    """Keep the regional sales from `sum_sales_with_unmatched`. Keys can repeat across feeds."""
    keys = *SALES_KEYS, *(
        name for name in aggregated.columns if name not in RESERVED_COLUMNS
    )
    return aggregated.filter(all_not_null(*keys)).select(
        *label_cols, *keys, *SALES_MEASURES
    )


def round_new_prescriptions(sales: DataFrame, rules: Rules) -> DataFrame:
    """Round both measures of the new-to-brand channels to whole numbers."""
    is_new = is_new_channel(rules)
    return sales.withColumns(
        {m: when(is_new, round_half_even(m)).otherwise(col(m)) for m in SALES_MEASURES}
    )


def total_channel(sales: DataFrame, rules: Rules) -> DataFrame:
    """Sum the member channels into total prescriptions, aggregating over any extra dimensions."""
    sales = sales.drop(*rules.dimensions)
    member_sales = sales.filter(is_total_member(rules)).drop(CHANNEL)
    totals = combine(member_sales, SALES_SUMS).withColumn(
        CHANNEL, lit(rules.total_channel)
    )
    return totals.select(*sales.columns)


def finalize_sales(regional_sales: DataFrame, rules: Rules) -> DataFrame:
    """Round, then append the total channel, so that totals equal the sum of the published rows."""
    rounded = round_new_prescriptions(regional_sales, rules)
    return rounded.unionByName(total_channel(rounded, rules), allowMissingColumns=True)
