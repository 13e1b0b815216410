"""Override planned budgets with billed spend, and aggregate budgets by year.

``grain`` is the name of a budget's period column: ``"semester"`` or ``"year"``.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when, year, zeroifnull

from mixfacts.columns import DATE, PRODUCT, TOUCHPOINT, YEAR_KEYS
from mixfacts.errors import ConfigurationError
from mixfacts.functions.numbers import total
from mixfacts.functions.periods import (
    in_period,
    in_semester,
    semester_label,
    semester_year,
)
from mixfacts.operators.feeds import is_spend
from mixfacts.operators.frames import all_not_null, union_all, sum_by
from mixfacts.rules import SEMESTER_PATTERN, Rules


def sum_billed_spend(
    feed: DataFrame, rules: Rules, grain: str = "semester"
) -> DataFrame:
    """Sum a feed's billed spend and count the billed rows by period, product and touchpoint."""
    period = year(DATE) if grain == "year" else semester_label(DATE)
    return (
        feed.filter(is_spend(rules) & all_not_null(PRODUCT, TOUCHPOINT, DATE))
        .groupBy(period.alias(grain), PRODUCT, TOUCHPOINT)
        .agg(total("value").alias("billed"), count("*").alias("billed_rows"))
    )


def sum_closing_spend(feed: DataFrame, rules: Rules) -> DataFrame:
    """Sum billed spend for the semester whose plan is being refreshed."""
    return sum_billed_spend(
        feed.filter(in_semester(col(DATE), rules.refreshed_semester)), rules
    )


def override_budget(
    plan: DataFrame, billed_spend: DataFrame, rules: Rules, grain: str = "semester"
) -> DataFrame:
    """Replace each plan row's amount with the billed spend for its key, if any.

    Rows with duplicate keys each get the full amount, and spend with no plan row is not inserted.
    The original amount is kept as ``planned_spend``.
    """
    join_keys = [grain, PRODUCT, TOUCHPOINT]
    is_billed = col("billed").isNotNull()
    plan_source = col("source") if "source" in plan.columns else None
    return plan.join(billed_spend, join_keys, "left").select(
        *join_keys,
        coalesce("billed", "total_spend").alias("total_spend"),
        when(is_billed, rules.refreshed_source).otherwise(plan_source).alias("source"),
        col("total_spend").alias("planned_spend"),
        zeroifnull("billed_rows").alias("billed_rows"),
    )


def close_periods(
    plan: DataFrame,
    feed: DataFrame,
    rules: Rules,
    grain: str,
    periods: Iterable[str | int],
) -> DataFrame:
    """Apply `override_budget` with the billed spend for the ``periods`` that match ``grain``."""
    is_closed = lit(False)
    for period in map(str, periods):
        if not re.fullmatch(f"{SEMESTER_PATTERN}|[0-9]{{4}}", period):
            raise ConfigurationError(f"{period!r} is neither a year nor a semester")
        if period.isdecimal() == (grain == "year"):
            is_closed |= in_period(col(DATE), period)
    return override_budget(
        plan, sum_billed_spend(feed.filter(is_closed), rules, grain), rules, grain
    )


def with_empty_billing(plan: DataFrame) -> DataFrame:
    """Add the columns that `override_budget` would add if nothing had been billed."""
    defaults = {"planned_spend": col("total_spend"), "billed_rows": lit(0).cast("long")}
    return plan.withColumns(defaults)


def refresh_budget(plan: DataFrame, feed: DataFrame, rules: Rules) -> DataFrame:
    """Update the semester plan with the feed's billed spend for the closing semester."""
    return override_budget(plan, sum_closing_spend(feed, rules), rules).select(
        *plan.columns
    )


def sum_budget_by_year(
    semester_budget: DataFrame, annual_budget: DataFrame
) -> DataFrame:
    """Sum the semester and annual budgets together by year, touchpoint and product."""
    budget_with_year = semester_budget.withColumn("year", semester_year("semester"))
    return sum_by(
        union_all([budget_with_year, annual_budget]), YEAR_KEYS, "total_spend"
    )
