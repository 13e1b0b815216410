"""Reconcile allocated spend in the fact tables against the budgets."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from mixfacts.columns import DATE, YEAR_KEYS
from mixfacts.errors import ReconciliationError
from mixfacts.functions.numbers import round_half_even
from mixfacts.operators.frames import union_all
from mixfacts.operators.hierarchy import roll_up_to_top_level
from mixfacts.reporting import format_fields
from mixfacts.rules import Rules

OK = "ok"
MISMATCH = "mismatch"
UNALLOCATED = "unallocated"
UNBUDGETED = "unbudgeted"
_MAX_ERROR_EXAMPLES = 10
_SUM_TOLERANCE = 0.001


def compare_totals(yearly_budget: DataFrame, spend: DataFrame) -> DataFrame:
    """Compare budgeted and allocated spend by year, touchpoint and product, adding a ``status``.

    Totals match if they round to the same integer or differ only by floating-point error. Without
    that tolerance, a budget of exactly 100.50 could fail nondeterministically.
    """
    budgeted = yearly_budget.withColumn("budgeted", col("total_spend"))
    allocated = spend.withColumns({"year": year(DATE), "allocated": col("value")})
    status = (
        when(col("allocated").isNull(), UNALLOCATED)
        .when(col("budgeted").isNull(), UNBUDGETED)
        .when(round_half_even("budgeted") == round_half_even("allocated"), OK)
        .when(F.abs(col("budgeted") - col("allocated")) < _SUM_TOLERANCE, OK)
        .otherwise(MISMATCH)
    )
    return (
        union_all([budgeted, allocated])
        .groupBy(*YEAR_KEYS)
        .agg(F.sum("budgeted").alias("budgeted"), F.sum("allocated").alias("allocated"))
        .withColumn("status", status)
    )


def reconcile(yearly_budget: DataFrame, spend: DataFrame, rules: Rules) -> DataFrame:
    """Compare totals by family and tactic, since allocation moves spend between their members."""
    return compare_totals(
        roll_up_to_top_level(yearly_budget, rules), roll_up_to_top_level(spend, rules)
    )


def require_balanced(report: DataFrame, years: Collection[int]) -> None:
    """Raise `ReconciliationError` if the report has a mismatch in any of the given years."""
    mismatches = report.filter((col("status") == MISMATCH) & col("year").isin(*years))
    if examples := mismatches.drop("status").take(_MAX_ERROR_EXAMPLES):
        details = "\n".join(format_fields(example.asDict()) for example in examples)
        raise ReconciliationError(
            f"allocated spend differs from the budget, such as in:\n{details}"
        )
