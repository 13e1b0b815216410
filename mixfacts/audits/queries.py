"""Audit job entry points. Each runs on a folder of Parquet inputs or a configured `DataModel`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from mixfacts.audits import accounting, budgets, deliveries, maps, published
from mixfacts.columns import (
    CHANNEL,
    DATE,
    GEO,
    LOADED_AT,
    MAP_REGION,
    PRESCRIBER_KEYS,
    PRODUCT,
)
from mixfacts.concurrency import concurrently
from mixfacts.functions.numbers import total
from mixfacts.operators.calibration import rescale
from mixfacts.operators.coverage import sum_unmatched_volume, compute_unmatched_share
from mixfacts.operators.frames import union_all, union_with_labels
from mixfacts.operators.joins import join_preaggregated
from mixfacts.operators.sales import map_sales_to_regions, sum_weekly_volume
from mixfacts.operators.sheets import count_validation_errors
from mixfacts.operators.units import classify_units, report_unadjusted, unadjusted_units
from mixfacts.plans.model import DataModel, Source, open_model
from mixfacts.plans.publish import PUBLISHED_TABLES, publish, read_published
from mixfacts.sources.schemas import (
    BUDGET_TABLES,
    FACT_TABLES,
    MARKET_TABLES,
    PRESCRIBER_TABLES,
    SALES_TABLES,
    SCHEMAS,
)
from mixfacts.sources.scratch import stage_small_table
from mixfacts.sources.tables import StoredTable, overwrite_table


def validate_budgets(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing and malformed values in each validated column of the two budget sheets."""
    inputs = open_model(spark, source).inputs
    errors = {
        t: count_validation_errors(inputs[t], grain)
        for grain, t in BUDGET_TABLES.items()
    }
    return union_with_labels(errors, "table_name")


def classify_feed_units(spark: SparkSession, source: Source) -> DataFrame:
    """Report which unit rule applies when each activity feed is mapped to regions, and why."""
    model = open_model(spark, source)
    unit_rules, unadjusted = _resolve_unit_rules(model)
    report_unadjusted(unadjusted, f"{model.output}/reports/deciding_units")
    return unit_rules.drop("table_name")


def unadjusted_feed_units(spark: SparkSession, source: Source) -> DataFrame:
    """Report each unit of the unadjusted feeds, with its first occurrence and regional impact."""
    model = open_model(spark, source)
    (_, unadjusted), regional_activity = concurrently(
        spark, lambda: _resolve_unit_rules(model), lambda: model.regional_activity
    )
    report = accounting.with_unit_impact(unadjusted, regional_activity, model.rules)
    return report_unadjusted(report, f"{model.output}/reports/unadjusted_feed_units")


def validate_published_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the published fact tables, write the failing rows and count them per check.

    Existing tables are read as stored. Any table missing from the output folder is published first.
    """
    model = open_model(spark, source)
    missing = [
        t
        for t in PUBLISHED_TABLES
        if not StoredTable(spark, f"{model.output}/{t}").exists
    ]
    publish(model, missing)
    facts = [read_published(spark, model.output, table) for table in PUBLISHED_TABLES]
    geo_maps = model.inputs.named("hcp_map", "market_bridge").values()
    regions = stage_small_table(
        union_all(m.select(col(MAP_REGION).alias(GEO)) for m in geo_maps).distinct()
    )

    def validate_table(table: str, df: DataFrame, other: DataFrame) -> DataFrame:
        failing_rows = published.find_failing_rows(df, other, regions, model.rules)
        findings = overwrite_table(failing_rows, f"{model.output}/findings/{table}")
        return published.summarize_findings(findings, df.count())

    checks = (
        partial(validate_table, *args)
        for args in zip(PUBLISHED_TABLES, facts, reversed(facts))
    )
    return union_with_labels(
        dict(zip(PUBLISHED_TABLES, concurrently(spark, *checks))), "table_name"
    )


def unmatched_row_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the percentage of each prescriber-level feed dropped for having no region."""
    model = open_model(spark, source)
    sales = model.raw_feeds(SALES_TABLES, *PRESCRIBER_KEYS)
    feeds = union_all([sales, model.execution_feeds(*PRESCRIBER_TABLES)])
    row_counts = feeds.select("feed", *PRESCRIBER_KEYS, lit(1).alias("pairs"))
    return compute_unmatched_share(
        join_preaggregated(row_counts, model.lookup, PRESCRIBER_KEYS, {"pairs": F.sum})
    )


def lost_volume_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Report prescribers with no region, and the continuing and new volume dropped as a result."""
    model = open_model(spark, source)
    sales = model.raw_feeds(SALES_TABLES, *PRESCRIBER_KEYS, CHANNEL, "volume")
    joined = join_preaggregated(sales, model.lookup, PRESCRIBER_KEYS, {"volume": total})
    unmatched_volume = sum_unmatched_volume(joined, model.rules)
    is_funnel = col("feed") == "rx_funnel"
    return rescale(
        unmatched_volume,
        model.factor,
        is_funnel,
        measures=["lost_volume", "total_volume"],
    )


def feed_row_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count raw activity rows by outcome: used, or dropped with a reason."""
    model = open_model(spark, source)
    tables = model.inputs.named(*PRESCRIBER_TABLES, *MARKET_TABLES)
    return accounting.count_rows_by_outcome(
        tables, model.lookup, model.links, model.rules
    )


def field_duplicate_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate field-force records within each feed and across each pair of feeds."""
    return deliveries.count_duplicates_by_feed_pair(
        open_model(spark, source).inputs["field_activity"]
    )


def code_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find codes that fail to join to maps and budgets because of case or surrounding spaces."""
    inputs = open_model(spark, source).inputs
    variants = deliveries.find_code_variants(inputs.named(*SCHEMAS))
    prescriber_tables = inputs.named(*SALES_TABLES, *PRESCRIBER_TABLES)
    return union_all(
        [
            variants,
            deliveries.find_prescriber_id_variants(
                prescriber_tables, inputs["hcp_map"]
            ),
        ]
    )


def missing_feed_weeks(spark: SparkSession, source: Source) -> DataFrame:
    """Find feed outages: weeks with no rows, which shift the feed's budget to other weeks."""
    model = open_model(spark, source)
    return deliveries.find_outages(
        model.raw_feeds(FACT_TABLES, PRODUCT, DATE), model.rules
    )


def late_delivery_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile delivery lag per source and month, to help decide when a period can be closed."""
    model = open_model(spark, source)
    return deliveries.compute_delivery_lags(
        model.raw_feeds(FACT_TABLES, DATE, LOADED_AT)
    )


def week_snap_period_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Find field-force activity that week-start alignment moves into the previous semester."""
    model = open_model(spark, source)
    return deliveries.find_semester_shifted_records(
        model.inputs["field_activity"], model.rules
    )


def weekly_volume_outliers(
    spark: SparkSession, source: Source, threshold: float = 6
) -> DataFrame:
    """Find outliers in weekly regional sales that suggest duplicate or incomplete loads."""
    model = open_model(spark, source)
    sales = map_sales_to_regions(model.inputs["sell_out"], model.lookup)
    return deliveries.find_outlier_weeks(
        sum_weekly_volume(sales, model.rules, CHANNEL), threshold
    )


def hcp_map_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find prescribers mapped to multiple regions, with the overcounted sales volume."""
    model = open_model(spark, source)
    return maps.find_prescriber_conflicts(model.lookup, model.inputs["sell_out"])


def bridge_weight_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check that audience weights sum to 1 for each region and product."""
    return maps.check_weight_sums(open_model(spark, source).inputs["market_bridge"])


def market_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much digital and mail activity the market-to-region mapping adds or drops."""
    model = open_model(spark, source)
    feeds = model.execution_feeds("digital_media", "consumer_mail")
    return maps.compute_market_fanout(feeds, model.links, model.rules)


def stranded_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Report the unallocated amount of each semester budget, with the reason."""
    model = open_model(spark, source)
    totals, budget = concurrently(
        spark, lambda: model.execution_totals, lambda: model.semester_budget
    )
    return budgets.find_unspent_budgets(totals, budget, model.rules)


def overlapping_budgets(spark: SparkSession, source: Source) -> DataFrame:
    """Find activity priced by multiple budgets: duplicate, parent/child or semester/annual."""
    model = open_model(spark, source)
    rates = concurrently(
        spark, lambda: model.semester_rates, lambda: model.annual_rates
    )
    return budgets.find_budget_overlaps(model.execution_totals, *rates)


def unbudgeted_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Find paid-tactic activity with no budget rate, which a response model would treat as free."""
    model = open_model(spark, source)
    rates = model.rates
    sheets = {grain: model.inputs[table] for grain, table in BUDGET_TABLES.items()}
    return budgets.find_unpriced_activity(
        model.execution_totals, rates, sheets, model.rules
    )


def unit_cost_jumps(spark: SparkSession, source: Source, ratio: float = 2) -> DataFrame:
    """Find unit cost jumps between semesters, which can indicate a typo or an incomplete load."""
    model = open_model(spark, source)
    totals, budget = concurrently(
        spark, lambda: model.execution_totals, lambda: model.semester_budget
    )
    return budgets.find_cost_jumps(totals, budget, model.rules, ratio)


def _resolve_unit_rules(model: DataModel) -> tuple[DataFrame, DataFrame]:
    """Return each feed's unit rule, and the units of the feeds that have no rule."""
    tables = model.inputs.named(*PRESCRIBER_TABLES, *MARKET_TABLES)
    units = stage_small_table(
        accounting.summarize_feed_units(tables, model.lookup, model.rules)
    )
    unit_rules = stage_small_table(classify_units(units, model.rules))
    return unit_rules, unadjusted_units(units, unit_rules)
