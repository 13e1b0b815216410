"""Field contact effects, estimated against uncontacted prescribers matched on prior volume.

A *subject* is a prescriber, product and region. Subjects are never joined pairwise. They are
aggregated by prior volume, and the nearest controls are found with window functions over those
aggregates, so the many subjects with zero volume collapse into a single row.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    col,
    collect_list,
    desc,
    explode,
    last,
    lit,
    map_from_entries,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from mixfacts.analytics.field_force import filter_contacts
from mixfacts.columns import DATE, GEO, PRESCRIBER_KEYS, PRODUCT, TOUCHPOINT
from mixfacts.operators.frames import all_not_null, rename_for_report, sum_by
from mixfacts.operators.sales import is_new_channel
from mixfacts.rules import Rules
from mixfacts.sources.scratch import stage

_MATCH_KEYS = [PRODUCT, GEO, "quarter"]


def estimate_matched_effects(
    sales: DataFrame,
    field_activity: DataFrame,
    lookup: DataFrame,
    rules: Rules,
    years: Sequence[int],
) -> DataFrame:
    """Estimate treated subjects' growth over their controls by product, touchpoint and quarter.

    Growth is new prescriptions in the next quarter minus those in the previous one. A subject's
    controls are all subjects in its region that were not contacted via the touchpoint in that
    quarter and have the nearest prior volume.
    """
    quarters = [
        date(year, month, 1) for year in sorted(set(years)) for month in (1, 4, 7, 10)
    ]
    subjects = _build_subjects(sales, lookup, rules, quarters)
    contacts = filter_contacts(field_activity).withColumn(
        "quarter", trunc(DATE, "quarter")
    )
    treated = subjects.join(
        contacts.drop(DATE).distinct(), [*PRESCRIBER_KEYS, "quarter"]
    )

    def aggregate_by_prior_volume(
        df: DataFrame, name: str, *extra_keys: str
    ) -> DataFrame:
        aggregates = F.count("*").alias(name), F.sum("change").alias(f"{name}_change")
        return df.groupBy(*_MATCH_KEYS, *extra_keys, "before").agg(*aggregates)

    treated = stage(aggregate_by_prior_volume(treated, "treated", TOUCHPOINT))
    strata = (
        aggregate_by_prior_volume(subjects, "all")
        .join(treated.select(*_MATCH_KEYS, TOUCHPOINT).distinct(), _MATCH_KEYS)
        .join(treated, [*_MATCH_KEYS, TOUCHPOINT, "before"], "left")
        .withColumn("expected", _nearest_controls_change())
    )
    has_controls = col("expected").isNotNull()
    treated_count = col("treated")
    matched_count = F.sum(when(has_controls, treated_count))
    change = F.sum(when(has_controls, col("treated_change")))
    return rename_for_report(
        strata.filter(treated_count > 0)
        .groupBy(PRODUCT, TOUCHPOINT, "quarter")
        .agg(
            F.sum(treated_count).alias("treated"),
            zeroifnull(matched_count).alias("matched"),
            (change / matched_count).alias("treated_change"),
            ((change - F.sum(treated_count * col("expected"))) / matched_count).alias(
                "effect"
            ),
        )
    )


def _build_subjects(
    sales: DataFrame, lookup: DataFrame, rules: Rules, quarters: list[date]
) -> DataFrame:
    """Build one row per subject and quarter, with prior volume (``before``) and ``change``."""
    new_sales = sales.filter(
        is_new_channel(rules) & all_not_null(*PRESCRIBER_KEYS, DATE)
    )
    totals = sum_by(
        new_sales, [*PRESCRIBER_KEYS, trunc(DATE, "quarter").alias("quarter")], "volume"
    )
    by_quarter = map_from_entries(collect_list(struct("quarter", "volume")))
    volumes = totals.groupBy(*PRESCRIBER_KEYS).agg(by_quarter.alias("volumes"))
    subjects = stage(lookup.dropna().join(volumes, list(PRESCRIBER_KEYS), "left"))

    def volume_at(month_offset: int) -> Column:
        return zeroifnull(
            try_element_at("volumes", add_months("quarter", month_offset))
        )

    quarterly = subjects.withColumn(
        "quarter", explode(lit(quarters).cast("array<date>"))
    )
    return quarterly.withColumns(
        {"before": volume_at(-3), "change": volume_at(3) - volume_at(-3)}
    )


def _nearest_controls_change() -> Column:
    """Return the mean change of controls at the nearest prior volume, using both sides on a tie."""
    count = col("all") - zeroifnull("treated")
    change = col("all_change") - zeroifnull("treated_change")
    controls = when(
        count > 0, struct("before", count.alias("n"), change.alias("change"))
    )
    window = Window.partitionBy(*_MATCH_KEYS, TOUCHPOINT)
    below, above = (
        last(controls, ignorenulls=True).over(window.orderBy(order))
        for order in (asc("before"), desc("before"))
    )
    gap_below = col("before") - below["before"]
    gap_above = above["before"] - col("before")

    def sum_nearest(field: str) -> Column:
        from_below = when(gap_below > gap_above, 0).otherwise(zeroifnull(below[field]))
        return from_below + when(gap_above > gap_below, 0).otherwise(
            zeroifnull(above[field])
        )

    return try_divide(sum_nearest("change"), sum_nearest("n"))
