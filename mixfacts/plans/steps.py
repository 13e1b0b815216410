"""Intermediate results of the data model, for tracing a published figure to its source rows.

A full run fuses these steps and never materializes most of them. Each function stops after one
step, uses the same operators, and accepts a Parquet input directory or a configured `DataModel`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from mixfacts.columns import (
    ACTIVITY_DETAIL,
    DATE,
    FEED_KEYS,
    GEO,
    PRODUCT,
    SEMESTER_KEYS,
    TOUCHPOINT,
)
from mixfacts.functions.numbers import nan_to_null, total
from mixfacts.functions.periods import semester_label, semester_year
from mixfacts.operators import (
    activity,
    allocation,
    calibration,
    feeds,
    geography,
    hierarchy,
    sales,
)
from mixfacts.operators.budgets import sum_closing_spend, override_budget
from mixfacts.operators.frames import union_with_labels, sum_by
from mixfacts.operators.reconciliation import compare_totals
from mixfacts.operators.units import HALVE, NONE, WEIGHT
from mixfacts.plans.model import DataModel, Source, open_model
from mixfacts.sources.schemas import PRESCRIBER_TABLES, SALES_TABLES


def loaded_input(
    spark: SparkSession, source: Source, table: str = "sell_out"
) -> DataFrame:
    """Load an input by name and validate that it has its declared columns."""
    return _replace_nan_with_null(open_model(spark, source).inputs[table])


def distinct_field_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deduplicated field-force records, before dates are truncated to the week."""
    return feeds.deduplicate_records(open_model(spark, source).inputs["field_activity"])


def field_records_with_weeks(spark: SparkSession, source: Source) -> DataFrame:
    """Truncate field-force record dates to the week, keeping the original date in ``day``."""
    model = open_model(spark, source)
    records = distinct_field_records(spark, model).withColumn("day", col(DATE))
    return feeds.truncate_to_week(records, model.rules)


def rekeyed_map_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the prescriber map with the region as its geo code, before deduplication."""
    return geography.rekey_to_regions(open_model(spark, source).inputs["hcp_map"])


def tv_rating_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the TV rows that hold rating points, with their raw market codes."""
    model = open_model(spark, source)
    return _replace_nan_with_null(
        model.inputs["tv_ratings"].filter(feeds.is_rating(model.rules))
    )


def tv_rows_by_market(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid TV rating rows, with the market code parsed as a number."""
    airings = open_model(spark, source).execution_feeds("tv_ratings")
    return _replace_nan_with_null(airings.drop(*FEED_KEYS))


def digital_rows_by_kind(spark: SparkSession, source: Source) -> DataFrame:
    """Label each digital row as billed spend or execution."""
    model = open_model(spark, source)
    kind = when(feeds.is_spend(model.rules), "spend").otherwise("execution")
    return _replace_nan_with_null(model.inputs["digital_media"]).withColumn(
        "kind", kind
    )


def calibration_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lines of both sales feeds used to compute the calibration factor."""
    model = open_model(spark, source)
    lines = union_with_labels(model.inputs.named(*SALES_TABLES), "feed")
    return _replace_nan_with_null(
        calibration.filter_calibration_rows(lines, model.rules)
    )


def calibrated_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the funnel lines divided by the calibration factor, with their arrival times."""
    model = open_model(spark, source)
    return calibration.rescale(
        _replace_nan_with_null(model.inputs["rx_funnel"]), model.factor
    )


def sales_lines_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Join each sell-out line to its prescriber's regions, without aggregating."""
    model = open_model(spark, source)
    return geography.map_to_regions(
        _replace_nan_with_null(model.inputs["sell_out"]), model.lookup
    )


def unplaced_sales_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sell-out lines with no matching region, as counted in the coverage reports."""
    model = open_model(spark, source)
    joined_df = geography.attach_regions(
        _replace_nan_with_null(model.inputs["sell_out"]), model.lookup
    )
    return joined_df.filter(col(GEO).isNull()).drop(GEO)


def total_channel_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sell-out lines whose channel counts toward total prescriptions."""
    model = open_model(spark, source)
    return _replace_nan_with_null(
        model.inputs["sell_out"].filter(sales.is_total_member(model.rules))
    )


def digital_by_market_and_region(spark: SparkSession, source: Source) -> DataFrame:
    """Left-join each market's digital execution to its regions (null if unmatched)."""
    model = open_model(spark, source)
    df = model.execution_feeds("digital_media").select(
        "market", *ACTIVITY_DETAIL, "value"
    )
    return geography.attach_links(
        df, geography.filter_with_region(model.links), {"value": total}
    )


def unadjusted_prescriber_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the prescriber feeds by region, without calibration or unit rules."""
    return _harmonize_with_rule(open_model(spark, source), NONE, *PRESCRIBER_TABLES)


def halved_delivery_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Halve digital and mail delivery counts, even if other units would normally prevent it."""
    model = open_model(spark, source)
    halved = _harmonize_with_rule(model, HALVE, "digital_media", "consumer_mail")
    return halved.filter(col("unit").isin(*model.rules.split_units))


def weighted_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Sum audience-weighted TV rating points by region, without writing a quarantine table."""
    return _harmonize_with_rule(open_model(spark, source), WEIGHT, "tv_ratings")


def regional_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return regional activity with calibration and unit rules applied, keeping the feed label."""
    return open_model(spark, source).regional_activity.drop("table_name")


def stacked_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Union regional activity with the competitor feed, keeping the source metrics."""
    return open_model(spark, source).stacked_activity


def stamped_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the execution facts before prescriptions are rounded."""
    model = open_model(spark, source)
    return activity.to_touchpoint_facts(stacked_activity(spark, model), model.rules)


def rounded_prescriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Round regional prescription counts, keeping the original value in ``unrounded``."""
    model = open_model(spark, source)
    activity_df = stacked_activity(spark, model).withColumn("unrounded", col("value"))
    counts = activity_df.filter(col(TOUCHPOINT) == model.rules.rounded_touchpoint)
    return activity.round_prescriptions(counts, model.rules)


def calibrated_regional_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return unrounded sales by feed and region, with the funnel calibrated."""
    return sales.drop_unmatched_sales(open_model(spark, source).sales_sums, "feed")


def rounded_regional_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return both feeds' regional sales with new prescriptions rounded, before deriving totals."""
    model = open_model(spark, source)
    return sales.round_new_prescriptions(
        sales.drop_unmatched_sales(model.sales_sums), model.rules
    )


def regional_total_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return only the derived rows of the sales facts: total prescriptions by region."""
    model = open_model(spark, source)
    return sales.total_channel(rounded_regional_sales(spark, model), model.rules)


def field_records_by_semester(spark: SparkSession, source: Source) -> DataFrame:
    """Label each weekly field-force record with its budget semester."""
    model = open_model(spark, source)
    records = feeds.consolidate_field_activity(
        model.inputs["field_activity"], model.rules
    )
    return records.withColumn("semester", semester_label(DATE))


def execution_by_semester(spark: SparkSession, source: Source) -> DataFrame:
    """Sum execution by semester across regions and units, before any hierarchy rollup."""
    return open_model(spark, source).execution_totals.select(
        *SEMESTER_KEYS, "total_execution"
    )


def execution_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Sum execution by calendar year, giving the allocation base for the annual budgets."""
    totals = open_model(spark, source).execution_totals
    return sum_by(totals, ["year", PRODUCT, TOUCHPOINT], "total_execution")


def execution_by_tactic(spark: SparkSession, source: Source) -> DataFrame:
    """Sum execution by semester, with subtactics rolled up to their tactic."""
    model = open_model(spark, source)
    rolled_up_df = hierarchy.roll_up_subtactics(model.execution_totals, model.rules)
    return sum_by(rolled_up_df, SEMESTER_KEYS, "total_execution")


def execution_with_families(spark: SparkSession, source: Source) -> DataFrame:
    """Sum execution by semester, with a subtotal for each product family."""
    model = open_model(spark, source)
    with_families_df = hierarchy.append_parent_product(
        model.execution_totals, model.rules
    )
    return sum_by(with_families_df, SEMESTER_KEYS, "total_execution")


def plan_against_billed(spark: SparkSession, source: Source) -> DataFrame:
    """Return each semester budget row with its planned amount and any billed overrides."""
    model = open_model(spark, source)
    billed = sum_closing_spend(model.inputs["digital_media"], model.rules)
    return override_budget(model.planned_budget, billed, model.rules)


def budget_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Select the keys and amounts that allocation reads from the refreshed semester budget."""
    return open_model(spark, source).semester_budget.select(
        *SEMESTER_KEYS, "total_spend"
    )


def budget_with_years(spark: SparkSession, source: Source) -> DataFrame:
    """Add the reconciliation year to each refreshed semester budget row."""
    return open_model(spark, source).semester_budget.withColumn(
        "year", semester_year("semester")
    )


def budget_by_family(spark: SparkSession, source: Source) -> DataFrame:
    """Map each yearly control total to the product family and tactic used for reconciliation."""
    model = open_model(spark, source)
    return hierarchy.roll_up_to_top_level(model.yearly_budget, model.rules)


def budget_level_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the unit cost of each semester budget row, keyed by budget codes."""
    model = open_model(spark, source)
    totals = hierarchy.map_to_budget_codes(model.execution_totals, model.rules)
    return allocation.compute_unit_costs(totals, model.semester_budget, "semester")


def product_level_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the semester unit costs, with each family's rate expanded to its products."""
    model = open_model(spark, source)
    return hierarchy.expand_parent_product(
        budget_level_rates(spark, model), model.rules
    )


def subtactic_level_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return semester unit costs by product, with each tactic's rate expanded to its subtactics."""
    model = open_model(spark, source)
    return hierarchy.expand_subtactics(product_level_rates(spark, model), model.rules)


def spend_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the execution facts priced at the semester and annual unit costs."""
    return open_model(spark, source).spend


def annual_spend_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare annual budgets with allocated spend by code, to locate a mismatch within a family."""
    model = open_model(spark, source)
    return compare_totals(model.annual_budget, model.price(model.annual_rates))


def unpublished_touchpoint_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the marketing fact table, even if spend reconciliation would block publishing it."""
    return open_model(spark, source).touchpoint_facts


def _harmonize_with_rule(model: DataModel, unit_rule: str, *tables: str) -> DataFrame:
    sums = model.sum_activity(*tables)
    return activity.harmonize(sums, model.rules, unit_rule).drop("table_name")


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    double_columns = (name for name, dtype in df.dtypes if dtype == "double")
    return df.withColumns({name: nan_to_null(name) for name in double_columns})
