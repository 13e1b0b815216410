"""Allocate budgets to activity in proportion to its value.

A row's spend is its value times its budget's unit cost. The facts are aggregated into a small
rate table, which is joined back to them. A window over the facts would put all of a budget's
rows in one task, and could not handle a row funded by two budgets.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, try_divide, year

from mixfacts.columns import DATE, PRODUCT, SEMESTER_KEYS, TOUCHPOINT
from mixfacts.functions.numbers import total
from mixfacts.functions.periods import semester_label, semesters_of
from mixfacts.operators.frames import all_not_null, sum_by
from mixfacts.operators.hierarchy import map_to_budget_codes, expand_to_fact_codes
from mixfacts.operators.joins import join_summary
from mixfacts.rules import Rules


def execution_totals(facts: DataFrame) -> DataFrame:
    """Sum execution by year, semester, product and touchpoint, across regions and units."""
    periods = year(DATE).alias("year"), semester_label(DATE).alias("semester")
    return (
        facts.filter(all_not_null(PRODUCT, TOUCHPOINT, DATE))
        .groupBy(*periods, PRODUCT, TOUCHPOINT)
        .agg(
            total("value").alias("total_execution"), count("value").alias("valued_rows")
        )
    )


def aggregate_to_budget_grain(totals: DataFrame, rules: Rules) -> DataFrame:
    """Roll up execution totals to the codes used by semester budgets."""
    return sum_by(map_to_budget_codes(totals, rules), SEMESTER_KEYS, "total_execution")


def compute_unit_costs(
    totals: DataFrame, budget: DataFrame, period_col: str
) -> DataFrame:
    """Compute ``cost_per_exec`` for each budget row whose period and codes have non-zero execution.

    Duplicate budget rows each keep their own rate, so all of them are allocated.
    """
    join_keys = [period_col, PRODUCT, TOUCHPOINT]
    nonzero_totals = sum_by(totals, join_keys, "total_execution").filter(
        col("total_execution") != 0
    )
    rate = try_divide("total_spend", "total_execution")
    return budget.join(nonzero_totals, join_keys).select(
        *join_keys, rate.alias("cost_per_exec")
    )


def semester_rates(totals: DataFrame, budget: DataFrame, rules: Rules) -> DataFrame:
    """Compute unit costs for the semester budgets, with both budget-level and fact-level codes."""
    rates = compute_unit_costs(
        map_to_budget_codes(totals, rules), budget, "semester"
    ).select(
        "semester",
        col(PRODUCT).alias("budget_product"),
        col(TOUCHPOINT).alias("budget_touchpoint"),
        PRODUCT,
        TOUCHPOINT,
        "cost_per_exec",
    )
    return expand_to_fact_codes(rates, rules)


def annual_rates(totals: DataFrame, budget: DataFrame) -> DataFrame:
    """Compute unit costs for the annual budgets, which do not use the code hierarchy.

    Each rate is exploded to both semesters of its year, so a single join can price both grains.
    """
    semester = explode(semesters_of(col("year"))).alias("semester")
    return compute_unit_costs(totals, budget, "year").select(
        semester, PRODUCT, TOUCHPOINT, "cost_per_exec"
    )


def price(facts: DataFrame, rates: DataFrame, rules: Rules) -> DataFrame:
    """Return one spend row per fact and matching rate, dropping facts with no value or no rate."""
    non_null_facts = facts.filter(col("value").isNotNull()).withColumn(
        "semester", semester_label(DATE)
    )
    joined = join_summary(
        non_null_facts, rates.select(*SEMESTER_KEYS, "cost_per_exec"), SEMESTER_KEYS
    )
    spend = {
        "value": col("value") * col("cost_per_exec"),
        "metric": lit(rules.spend_metric),
    }
    return joined.withColumns(spend).select(*facts.columns)
