"""Spend analytics: efficiency ratios, subtotals, budget pacing, reconciliation and rounding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    floor,
    grouping_id,
    row_number,
    try_divide,
    when,
    year,
)

from mixfacts.columns import CHANNEL, DATE, GEO, PRODUCT, SEMESTER_KEYS, TOUCHPOINT
from mixfacts.functions.numbers import total
from mixfacts.functions.periods import semester_label, week_start
from mixfacts.operators.feeds import is_spend, with_market
from mixfacts.operators.frames import all_not_null, rename_for_report, union_all, sum_by
from mixfacts.operators.geography import attach_links, filter_with_region
from mixfacts.operators.hierarchy import append_parent_product, roll_up_to_top_level
from mixfacts.operators.joins import join_summary
from mixfacts.operators.units import apply_unit_rule
from mixfacts.rules import Rules

# Rounding cents to four decimals absorbs the floating-point error caused by summation order,
# so equal amounts compare equal and tie-breaking is deterministic.
_CENTS_TYPE = "decimal(23, 4)"


def compute_spend_to_sales_ratios(
    spend: DataFrame, sales: DataFrame, rules: Rules
) -> DataFrame:
    """Compute spend per new prescription and the spend-to-sales ratio for regions with spend."""
    channel = col(CHANNEL)
    ratios = {
        "spend_per_nbrx": try_divide("spend", "nbrx_volume"),
        "spend_to_sales": try_divide("spend", "trx_value"),
    }
    return rename_for_report(
        union_all(
            [filter_with_region(spend).withColumnRenamed("value", "spend"), sales]
        )
        .groupBy(GEO, PRODUCT, semester_label(DATE).alias("semester"))
        .agg(
            F.sum("spend").alias("spend"),
            total("volume", channel == rules.response_channel).alias("nbrx_volume"),
            total("value", channel == rules.total_channel).alias("trx_value"),
        )
        .filter(all_not_null("spend"))
        .withColumns(ratios)
    )


def build_spend_cube(spend: DataFrame, rules: Rules) -> DataFrame:
    """Build a spend cube over year, product family, tactic and region.

    ``level`` is the grouping id: bits 8, 4, 2 and 1 mark those dimensions as rolled up. The input
    is pre-aggregated because the cube expands each row sixteen times.
    """
    dimensions = {
        "year": year(DATE),
        "family": col(PRODUCT),
        "tactic": col(TOUCHPOINT),
        "region": col(GEO),
    }
    preaggregated = (
        roll_up_to_top_level(spend, rules)
        .groupBy(*(expr.alias(name) for name, expr in dimensions.items()))
        .agg(F.sum("value").alias("spend"), count("*").alias("spend_rows"))
    )
    sums = F.sum("spend").alias("spend"), F.sum("spend_rows").alias("spend_rows")
    cube = preaggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"), *sums
    )
    return cube.select("level", *dimensions, "spend", "spend_rows")


def compute_budget_pacing(
    feed: DataFrame, budget: DataFrame, rules: Rules
) -> DataFrame:
    """Compare a feed's weekly and cumulative billed spend with each applicable semester budget."""
    semester = semester_label(DATE).alias("semester")
    week = week_start(DATE, rules.week_anchor).alias("week")
    billed = feed.filter(is_spend(rules)).withColumnRenamed("value", "spend")
    by_product = sum_by(billed, [semester, PRODUCT, TOUCHPOINT, week], "spend")
    weekly_spend = sum_by(
        append_parent_product(by_product, rules), [*SEMESTER_KEYS, "week"], "spend"
    )
    budget_totals = sum_by(
        budget.withColumnRenamed("total_spend", "plan"), SEMESTER_KEYS, "plan"
    )
    spend_to_date = F.sum("spend").over(
        Window.partitionBy(*SEMESTER_KEYS).orderBy("week")
    )
    return rename_for_report(
        weekly_spend.join(budget_totals, list(SEMESTER_KEYS))
        .select(
            *SEMESTER_KEYS,
            "week",
            "plan",
            "spend",
            spend_to_date.alias("spend_to_date"),
        )
        .withColumn("plan_used", try_divide("spend_to_date", "plan"))
    )


def compare_allocated_to_billed(
    spend: DataFrame, feed: DataFrame, links: DataFrame, unit_rule: str, rules: Rules
) -> DataFrame:
    """Compare each region's share of allocated and billed spend for a feed's touchpoints.

    Billed spend is mapped to regions with the same links and unit rule as the feed's activity, so
    shares differ only where prices do. A measure with no spend has null shares. Billed spend for
    unmapped markets is reported in full under a null region and excluded from the shares.
    """
    key_cols = (PRODUCT, TOUCHPOINT, DATE)
    value = col("value")
    market_spend = with_market(feed.filter(is_spend(rules) & all_not_null(*key_cols)))
    joined = attach_links(
        market_spend.select("market", *key_cols, "value"),
        filter_with_region(links),
        {"value": total},
    )
    amounts = {"value": value * col("links"), "weighted_value": value * col("weight")}
    adjusted = apply_unit_rule(
        joined.withColumns({**amounts, "whole": value}), unit_rule, rules
    )
    has_region = col(GEO).isNotNull()
    billed = adjusted.withColumn(
        "billed", when(has_region, value).otherwise(col("whole"))
    )
    allocated = join_summary(
        spend, feed.select(TOUCHPOINT).distinct(), [TOUCHPOINT], "semi"
    )

    def regional_share(measure: str) -> Column:
        regional_spend = when(has_region, col(measure))
        total_spend = F.sum(regional_spend).over(Window.partitionBy(*SEMESTER_KEYS))
        return try_divide(regional_spend, total_spend)

    measures = "allocated", "billed"
    group_keys = semester_label(DATE).alias("semester"), PRODUCT, TOUCHPOINT, GEO
    totals = sum_by(
        union_all([allocated.withColumn("allocated", value), billed]),
        group_keys,
        *measures,
    )
    return rename_for_report(
        totals.withColumns(
            {f"{measure}_share": regional_share(measure) for measure in measures}
        )
    )


def round_spend_to_cents(spend: DataFrame) -> DataFrame:
    """Round regional spend to cents, preserving each semester, product and touchpoint total."""
    keys = semester_label(DATE).alias("semester"), PRODUCT, TOUCHPOINT, GEO
    regional_spend = spend.groupBy(*keys).agg(F.sum("value").alias("exact_spend"))
    return rename_for_report(_round_by_largest_remainder(regional_spend, SEMESTER_KEYS))


def _round_by_largest_remainder(amounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Round down, then give each group's residual cents to regions with the largest remainders."""
    cents = (100 * col("exact_spend")).cast(_CENTS_TYPE)
    floor_cents = floor(cents)
    window = Window.partitionBy(*keys)
    target_cents = bround((100 * F.sum("exact_spend").over(window)).cast(_CENTS_TYPE))
    remainder_rank = row_number().over(
        window.orderBy((cents - floor_cents).desc(), GEO)
    )
    extra_cent = (
        remainder_rank <= target_cents - F.sum(floor_cents).over(window)
    ).cast("int")
    return amounts.withColumn("spend_cents", (floor_cents + extra_cent).cast("long"))
