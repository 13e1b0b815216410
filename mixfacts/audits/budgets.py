"""Audits for underallocated budgets, overlapping budgets, unpriced activity and unit cost jumps.

The reports are built from `mixfacts.operators.allocation.execution_totals`. Pricing is linear, so
they do not need to rescan the fact rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lit,
    substr,
    try_divide,
    when,
    zeroifnull,
)

from mixfacts.columns import PRODUCT, SEMESTER_KEYS, TOUCHPOINT
from mixfacts.functions.codes import parent_or_self
from mixfacts.functions.periods import semester_year, semesters_of
from mixfacts.operators.allocation import compute_unit_costs
from mixfacts.operators.frames import (
    rename_for_report,
    union_all,
    union_with_labels,
    sum_by,
)
from mixfacts.operators.hierarchy import map_to_budget_codes, has_unreachable_rate
from mixfacts.operators.sheets import parse_budget
from mixfacts.rules import Rules


def find_unspent_budgets(
    totals: DataFrame, budget: DataFrame, rules: Rules
) -> DataFrame:
    """Return the unallocated amount of each semester budget, with the ``reason``."""
    executed = col("total_execution")
    unpriced = col("unpriced_execution")
    with_unpriced = totals.withColumn(
        "unpriced_execution", when(has_unreachable_rate(rules), executed)
    )
    execution_by_budget = sum_by(
        map_to_budget_codes(with_unpriced, rules),
        SEMESTER_KEYS,
        "total_execution",
        "unpriced_execution",
    )
    unpriced_share = coalesce(try_divide(unpriced, executed), lit(1.0))
    reason = (
        when(executed.isNull(), "no_execution")
        .when(executed == 0, "zero_execution")
        .when(unpriced != 0, "unpriced_rows")
        .otherwise("none")
    )
    return rename_for_report(
        sum_by(
            budget.withColumnRenamed("total_spend", "budget"), SEMESTER_KEYS, "budget"
        )
        .join(execution_by_budget, list(SEMESTER_KEYS), "left")
        .withColumn("unpriced_execution", zeroifnull(unpriced))
        .withColumns(
            {"stranded": col("budget") * unpriced_share + 0.0, "reason": reason}
        )
    )


def find_budget_overlaps(
    totals: DataFrame, semester_rates: DataFrame, annual_rates: DataFrame
) -> DataFrame:
    """Return activity priced by two or more budget rows, with its total allocated spend."""
    overlapping_rates = (
        union_with_labels({"semester": semester_rates, "year": annual_rates}, "grain")
        .groupBy(*SEMESTER_KEYS)
        .agg(
            count_if(col("grain") == "semester").alias("semester_budgets"),
            count_if(col("grain") == "year").alias("annual_budgets"),
            F.sum("cost_per_exec").alias("cost_per_exec"),
        )
        .filter("semester_budgets + annual_budgets > 1")
    )
    return rename_for_report(
        overlapping_rates.join(
            totals.filter("valued_rows > 0"), list(SEMESTER_KEYS)
        ).select(
            *SEMESTER_KEYS,
            "semester_budgets",
            "annual_budgets",
            col("total_execution").alias("execution"),
            (col("total_execution") * col("cost_per_exec")).alias("spend"),
        )
    )


def find_unpriced_activity(
    totals: DataFrame, rates: DataFrame, sheets: Mapping[str, DataFrame], rules: Rules
) -> DataFrame:
    """Return activity that has no allocated spend although its tactic is in a budget sheet.

    ``sheets`` is keyed by grain. Only tactics that are never budgeted, such as competitor
    advertising, are excluded. The ``reason`` is ``no_rate`` in a period with valid budget rows,
    ``missing_period`` between such periods, and ``outside_budgets`` before the first or after
    the last.
    """
    tactic = parent_or_self(TOUCHPOINT, rules.subtactics).alias("tactic")
    paid_tactics = union_all(sheet.select(tactic) for sheet in sheets.values())
    semesters = explode(semesters_of(col("year"))).alias("semester")
    periods = parse_budget(sheets["semester"], "semester").select("semester")
    periods = periods.union(
        parse_budget(sheets["year"], "year").select(semesters)
    ).distinct()

    # There is one row per semester, so the unpartitioned window stays small.
    calendar = union_all(
        [periods.withColumn("budgeted", lit(True)), totals.select("semester")]
    )
    calendar = calendar.groupBy("semester").agg(F.max("budgeted").alias("budgeted"))
    window = Window.orderBy(substr("semester", lit(3)).try_cast("int"), "semester")
    has_earlier = F.max("budgeted").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    has_later = F.max("budgeted").over(window.rowsBetween(0, Window.unboundedFollowing))
    reason = when(col("budgeted"), "no_rate").when(
        has_earlier & has_later, "missing_period"
    )
    return rename_for_report(
        totals.filter("total_execution <> 0")
        .select("*", tactic)
        .join(paid_tactics, "tactic", "semi")
        .join(rates, list(SEMESTER_KEYS), "anti")
        .join(
            calendar.withColumn("reason", reason.otherwise("outside_budgets")),
            "semester",
        )
        .select(*SEMESTER_KEYS, "total_execution", "valued_rows", "reason")
        .withColumnRenamed("total_execution", "execution")
    )


def find_cost_jumps(
    totals: DataFrame, budget: DataFrame, rules: Rules, ratio: float
) -> DataFrame:
    """Return budgets whose unit cost rose or fell by more than a factor of ``ratio``.

    Each semester is compared with the latest earlier one that has a rate. A change of sign, or
    from or to zero, is always reported.
    """
    rates = compute_unit_costs(map_to_budget_codes(totals, rules), budget, "semester")
    window = Window.partitionBy(PRODUCT, TOUCHPOINT).orderBy(
        semester_year("semester"), "semester"
    )
    lag_columns = {
        "previous_semester": lag("semester").over(window),
        "previous_cost": lag("cost_per_exec").over(window),
    }
    is_within_bounds = zeroifnull("change").between(1 / ratio, ratio)
    return rename_for_report(
        sum_by(rates, SEMESTER_KEYS, "cost_per_exec")
        .withColumns(lag_columns)
        .withColumn("change", try_divide("cost_per_exec", "previous_cost"))
        .filter((col("cost_per_exec") != col("previous_cost")) & ~is_within_bounds)
    )
