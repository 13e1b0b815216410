"""Field force reach, cost and prescription attribution.

Instead of joining contacts to sales, both are aggregated into a daily timeline per prescriber and
product and evaluated with window functions. This limits skew: even for a pooled account with a
third of all rows, the window partition grows with the number of days rather than input rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc_nulls_first,
    last,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from mixfacts.columns import (
    ACTIVITY_DETAIL,
    DATE,
    GEO,
    PRESCRIBER_KEYS,
    PRODUCT,
    SEMESTER_KEYS,
    TOUCHPOINT,
)
from mixfacts.functions.numbers import is_positive, total
from mixfacts.functions.periods import (
    count_days_in_semester,
    semester_label,
    week_start,
)
from mixfacts.operators.frames import all_not_null, rename_for_report, union_all, sum_by
from mixfacts.operators.geography import attach_regions, filter_with_region
from mixfacts.operators.joins import join_summary
from mixfacts.operators.sales import is_new_channel
from mixfacts.rules import Rules


def filter_contacts(field_activity: DataFrame) -> DataFrame:
    """Return contacts with known prescribers, excluding corrections (non-positive values)."""
    contact_cols = *PRESCRIBER_KEYS, TOUCHPOINT, DATE
    return field_activity.filter(
        all_not_null(*contact_cols) & is_positive("value")
    ).select(*contact_cols)


def compute_reach_and_frequency(
    field_activity: DataFrame, lookup: DataFrame, rules: Rules
) -> DataFrame:
    """Compute prescriber reach and contact frequency by region, product, tactic and semester.

    Contacts are deduplicated to one per prescriber, tactic and day.
    """
    semester = semester_label(week_start(DATE, rules.week_anchor)).alias("semester")
    contact_days = (
        filter_contacts(field_activity)
        .groupBy(*PRESCRIBER_KEYS, TOUCHPOINT, semester)
        .agg(count_days_in_semester(DATE).alias("days"))
    )
    valid_lookup = lookup.filter(all_not_null(*PRESCRIBER_KEYS, GEO))
    audience_sizes = valid_lookup.groupBy(GEO, PRODUCT).agg(
        count("*").alias("audience")
    )
    ratios = {
        "reach": col("reached") / col("audience"),
        "frequency": col("contacts") / col("reached"),
    }
    return rename_for_report(
        contact_days.join(valid_lookup, list(PRESCRIBER_KEYS))
        .groupBy(GEO, PRODUCT, TOUCHPOINT, "semester")
        .agg(F.sum("days").alias("contacts"), count("*").alias("reached"))
        .join(audience_sizes, [GEO, PRODUCT])
        .withColumns(ratios)
    )


def compute_cost_by_prescriber(
    records: DataFrame, lookup: DataFrame | None, rates: DataFrame
) -> DataFrame:
    """Compute the cost of consolidated field records at ``rates``, by prescriber and semester.

    A record is charged once for each of its prescriber's regions, as in the regional facts.
    Pass ``lookup=None`` if `attach_regions` has already been applied.
    """
    with_regions = records if lookup is None else attach_regions(records, lookup)
    valid_records = filter_with_region(with_regions).filter(
        all_not_null(*ACTIVITY_DETAIL, "value")
    )
    with_semester = valid_records.withColumn("semester", semester_label(DATE))
    regional_costs = (
        join_summary(
            with_semester, sum_by(rates, SEMESTER_KEYS, "cost_per_exec"), SEMESTER_KEYS
        )
        .groupBy(*PRESCRIBER_KEYS, "semester", GEO)
        .agg(
            count("*").alias("records"),
            F.sum(col("value") * col("cost_per_exec")).alias("cost"),
        )
    )
    # Records fan out to all of a prescriber's regions, so take the max to avoid double counting.
    prescriber_costs = regional_costs.groupBy(*PRESCRIBER_KEYS, "semester").agg(
        F.max("records").alias("records"), F.sum("cost").alias("spend")
    )
    return rename_for_report(prescriber_costs)


def attribute_last_touch(
    sales: DataFrame, field_activity: DataFrame, rules: Rules, lookback_days: int
) -> DataFrame:
    """Attribute new prescriptions to the touchpoint of the latest contact in the lookback window.

    Same-day contacts are excluded, and ties on contact date go to the smallest touchpoint.
    Unattributed sales get a null touchpoint, so total volume is preserved.
    """
    new_rx = sales.filter(is_new_channel(rules) & all_not_null(PRODUCT, DATE))
    timeline = _build_timeline(new_rx, filter_contacts(field_activity))
    contact = when(all_not_null(TOUCHPOINT), struct(DATE, TOUCHPOINT))
    # Within a day, sales sort before contacts and the smallest touchpoint sorts last.
    ordered_window = Window.partitionBy(*PRESCRIBER_KEYS).orderBy(
        DATE, desc_nulls_first(TOUCHPOINT)
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest = col("latest")
    last_touch = when(datediff(DATE, latest[DATE]) <= lookback_days, latest[TOUCHPOINT])
    return rename_for_report(
        timeline.withColumn(
            "latest", last(contact, ignorenulls=True).over(running_window)
        )
        .filter(col(TOUCHPOINT).isNull())
        .groupBy(
            PRODUCT,
            semester_label(DATE).alias("semester"),
            last_touch.alias(TOUCHPOINT),
        )
        .agg(F.sum("rows").alias("sales_rows"), F.sum("volume").alias("volume"))
    )


def compute_event_lift(
    sales: DataFrame,
    field_activity: DataFrame,
    rules: Rules,
    events: Sequence[str],
    days: int,
) -> DataFrame:
    """Compare attendees' new prescriptions in the ``days`` before and after events, by quarter.

    ``events`` lists touchpoints. A sale counts toward every attendance whose window contains it.
    """
    new_rx = sales.filter(is_new_channel(rules) & all_not_null(*PRESCRIBER_KEYS, DATE))
    timeline = _build_timeline(
        new_rx, filter_contacts(field_activity).filter(col(TOUCHPOINT).isin(*events))
    )
    window = Window.partitionBy(*PRESCRIBER_KEYS).orderBy(unix_date(DATE))
    volume_cols = {
        "volume_before": F.sum("volume").over(window.rangeBetween(-days, -1)),
        "volume_after": F.sum("volume").over(window.rangeBetween(1, days)),
    }
    return rename_for_report(
        timeline.withColumns(volume_cols)
        .filter(all_not_null(TOUCHPOINT))
        .groupBy(PRODUCT, TOUCHPOINT, trunc(DATE, "quarter").alias("quarter"))
        .agg(
            count("*").alias("attendances"),
            *(total(name).alias(name) for name in volume_cols)
        )
        .withColumn("lift", try_divide("volume_after", "volume_before"))
    )


def _build_timeline(sales: DataFrame, contacts: DataFrame) -> DataFrame:
    """Aggregate by prescriber, product, day and touchpoint; sales rows have a null touchpoint."""
    grouped = union_all([sales, contacts]).groupBy(*PRESCRIBER_KEYS, DATE, TOUCHPOINT)
    return grouped.agg(count("*").alias("rows"), total("volume").alias("volume"))
