"""Job entry points. Each runs on a directory of Parquet inputs or on a configured `DataModel`."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, format_string, lit, to_date

from mixfacts.columns import (
    CAMPAIGN,
    CHANNEL,
    DATE,
    FEED_KEYS,
    GEO,
    LOADED_AT,
    PRESCRIBER,
    PRODUCT,
    RESPONSE_GEO,
    SALES_DETAIL,
    SALES_MEASURES,
    TOUCHPOINT,
)
from mixfacts.concurrency import concurrently
from mixfacts.functions.numbers import nan_to_null, total
from mixfacts.operators import (
    activity,
    allocation,
    budgets,
    calibration,
    feeds,
    sales,
    sheets,
)
from mixfacts.operators.coverage import sum_unmatched_volume, compute_unmatched_share
from mixfacts.operators.frames import (
    all_not_null,
    rename_for_report,
    union_all,
    union_with_labels,
)
from mixfacts.operators.merge import filter_new_arrivals
from mixfacts.operators.reconciliation import require_balanced
from mixfacts.operators.units import (
    NONE,
    WEIGHT,
    classify_units,
    report_unadjusted,
    unadjusted_units,
)
from mixfacts.plans import incremental
from mixfacts.plans.model import DataModel, Source, open_model
from mixfacts.plans.publish import (
    PUBLISHED_TABLES,
    SALES_FACTS,
    TOUCHPOINT_FACTS,
    publish,
    read_published,
)
from mixfacts.reporting import log_report
from mixfacts.sources.batches import BatchTable
from mixfacts.sources.profile import profile_columns
from mixfacts.sources.schemas import BUDGET_TABLES, MARKET_TABLES, SCHEMAS
from mixfacts.sources.scratch import materialize, stage_small_table
from mixfacts.sources.tables import StoredTable, overwrite_table

PUBLICATION_CUTOFF = date(2023, 1, 1)


def build_data_model(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the inputs, reconcile spend, publish both fact tables and return their union."""
    model = open_model(spark, source)
    publish(model)
    shared_keys = GEO, PRODUCT, DATE, RESPONSE_GEO
    touchpoint_keys = TOUCHPOINT, "metric", "unit", CAMPAIGN
    sales_keys = CHANNEL, "frequency", "currency", "sale_type"
    keys = *shared_keys, *touchpoint_keys, *sales_keys, *model.rules.dimensions
    return _union_published_tables(model).select("table_name", *keys, *SALES_MEASURES)


def build_sales_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Publish regional sales: both feeds calibrated, mapped, rounded and with a total channel."""
    model = open_model(spark, source)
    publish(model, [SALES_FACTS])
    return read_published(spark, model.output, SALES_FACTS)


def build_touchpoint_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Publish regional marketing facts: all execution plus allocated spend."""
    model = open_model(spark, source)
    publish(model, [TOUCHPOINT_FACTS])
    return read_published(spark, model.output, TOUCHPOINT_FACTS)


def resume_data_model(spark: SparkSession, source: Source) -> DataFrame:
    """Simulate recovery: stop a run between its two writes, resume it and summarize the output.

    A third run finds both tables complete and is a no-op.
    """
    model = open_model(spark, source)
    for stop_after in (1, None, None):
        restarted = DataModel(model.inputs.reopened(), model.rules, model.output)
        publish(restarted, resume=True, stop_after=stop_after)
    return rename_for_report(
        _union_published_tables(model)
        .groupBy("table_name", PRODUCT, coalesce(CHANNEL, "metric").alias("series"))
        .agg(count("*").alias("row_count"), total("value").alias("total_value"))
    )


def profile_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows, missing and distinct values per input column, to compare with upstream counts."""
    return profile_columns(open_model(spark, source).inputs.named(*SCHEMAS))


def load_budgets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid, typed rows of both budget sheets and quarantine the invalid rows."""
    model = open_model(spark, source)
    raw = {grain: model.inputs[table] for grain, table in BUDGET_TABLES.items()}
    valid = {}
    for grain, table in BUDGET_TABLES.items():
        overwrite_table(
            sheets.filter_invalid_rows(raw[grain], grain),
            f"{model.output}/quarantine/{table}",
        )
        valid[grain] = sheets.filter_valid_rows(raw[grain], grain).withColumnRenamed(
            grain, "period"
        )
    return union_with_labels(valid, "grain")


def consolidate_field_feeds(spark: SparkSession, source: Source) -> DataFrame:
    """Consolidate the field-force feeds, deduplicating records and truncating dates to the week."""
    model = open_model(spark, source)
    return feeds.consolidate_field_activity(
        model.inputs.with_extras("field_activity"), model.rules
    )


def prepare_hcp_map(spark: SparkSession, source: Source) -> DataFrame:
    """Return the region lookup used by all prescriber-level feeds."""
    return open_model(spark, source).lookup


def calibration_factor(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of sell-out new-prescription volume covered by the funnel feed."""
    model = open_model(spark, source)
    sell_out = model.inputs["sell_out"]
    funnel = model.inputs["rx_funnel"]
    return calibration.measure_coverage(sell_out, funnel, model.rules)


def calibrate_feeds(spark: SparkSession, source: Source) -> DataFrame:
    """Scale every funnel and prescription row up to the level of sell-out sales."""
    model = open_model(spark, source)
    funnel = feeds.with_feed_labels(model.inputs["rx_funnel"], "rx_funnel")
    prescriptions = model.execution_feeds("hcp_activity").filter(
        model.is_calibrated_activity
    )
    sales_keys = CHANNEL, "frequency", RESPONSE_GEO, "currency", "sale_type"
    measures = (nan_to_null(measure).alias(measure) for measure in SALES_MEASURES)
    df = union_all([funnel, prescriptions]).select(
        "feed",
        PRESCRIBER,
        PRODUCT,
        DATE,
        *sales_keys,
        TOUCHPOINT,
        "metric",
        "unit",
        *measures,
    )
    return calibration.rescale(df, model.factor)


def harmonize_field_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate raw daily field-force contacts by week and region."""
    return _harmonize(open_model(spark, source), "field_activity").drop(*FEED_KEYS)


def harmonize_hcp_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each weekly prescriber feed by region and calibrate prescriptions."""
    model = open_model(spark, source)
    regional, factor = concurrently(
        spark, lambda: _harmonize(model, "hcp_activity"), lambda: model.factor
    )
    return calibration.rescale(regional, factor, model.is_calibrated_activity).drop(
        "table_name"
    )


def harmonize_tv(spark: SparkSession, source: Source) -> DataFrame:
    """Sum audience-weighted rating points by region; quarantine rows with invalid market codes."""
    model = open_model(spark, source)
    invalid_df = feeds.filter_invalid_airings(model.inputs["tv_ratings"], model.rules)
    overwrite_table(invalid_df, f"{model.output}/quarantine/tv_ratings")
    sums = model.sum_activity("tv_ratings")
    return activity.harmonize(sums, model.rules, WEIGHT).drop(*FEED_KEYS)


def harmonize_digital(spark: SparkSession, source: Source) -> DataFrame:
    """Map digital impressions and clicks from media markets to regions."""
    return _harmonize(open_model(spark, source), "digital_media").drop(*FEED_KEYS)


def harmonize_consumer_mail(spark: SparkSession, source: Source) -> DataFrame:
    """Map consumer mail from media markets to regions."""
    return _harmonize(open_model(spark, source), "consumer_mail").drop(*FEED_KEYS)


def harmonize_sell_out(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sell-out lines by region and log the unmatched rows and volume."""
    model = open_model(spark, source)
    lines = feeds.with_feed_labels(model.inputs["sell_out"], "sell_out")
    sums = materialize(sales.sum_sales_with_unmatched(lines, model.lookup))
    concurrently(
        spark,
        lambda: log_report(
            "unmatched rows", compute_unmatched_share(sums), logging.WARNING
        ),
        lambda: log_report(
            "lost volume", sum_unmatched_volume(sums, model.rules), logging.WARNING
        ),
    )
    return sales.drop_unmatched_sales(sums)


def prescriber_total_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Sum continuing and new prescriptions by prescriber and date."""
    model = open_model(spark, source)
    keys = [name for name in (PRESCRIBER, *SALES_DETAIL) if name != CHANNEL]
    lines = model.inputs["sell_out"].filter(all_not_null(*keys))
    return sales.total_channel(
        lines.select(*keys, CHANNEL, *SALES_MEASURES), model.rules
    )


def build_execution_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return all marketing activity by region as touchpoint facts, with prescriptions rounded."""
    return open_model(spark, source).execution_facts


def actual_spend_by_semester(spark: SparkSession, source: Source) -> DataFrame:
    """Return billed digital spend by semester, in the budget sheet schema."""
    model = open_model(spark, source)
    return budgets.sum_billed_spend(model.inputs["digital_media"], model.rules).select(
        "semester",
        TOUCHPOINT,
        PRODUCT,
        col("billed").alias("total_spend"),
        lit(model.rules.refreshed_source).alias("source"),
    )


def refresh_budget_from_actuals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the semester budget, overriding the closing semester with billed digital spend."""
    return open_model(spark, source).semester_budget


def close_budget_periods(
    spark: SparkSession,
    source: Source,
    periods: Sequence[str | int] = ("2020", "H22022"),
) -> DataFrame:
    """Return both budgets, overriding planned spend with billed digital spend in closed periods."""
    model = open_model(spark, source)
    digital = model.inputs["digital_media"]
    refreshed = {}
    for grain, table in BUDGET_TABLES.items():
        planned = sheets.parse_budget(model.inputs[table], grain)
        label = format_string("%04d" if grain == "year" else "%s", grain).alias(
            "period"
        )
        refreshed[grain] = budgets.close_periods(
            planned, digital, model.rules, grain, periods
        ).select(label, PRODUCT, TOUCHPOINT, "planned_spend", "total_spend", "source")
    return union_with_labels(refreshed, "grain")


def yearly_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the refreshed semester budget and the annual budget into yearly control totals."""
    return open_model(spark, source).yearly_budget


def execution_at_budget_grain(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate activity by semester, rolling up subtactics and adding product family subtotals."""
    model = open_model(spark, source)
    totals = allocation.execution_totals(model.execution_facts)
    return allocation.aggregate_to_budget_grain(totals, model.rules)


def semester_unit_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each semester budget's unit cost, keyed by the activity codes it applies to."""
    return open_model(spark, source).semester_rates


def allocate_semester_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Each semester budget spread over regional weekly activity, across both hierarchies."""
    model = open_model(spark, source)
    return model.price(model.semester_rates)


def allocate_annual_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each annual budget to that year's regional weekly activity."""
    model = open_model(spark, source)
    return model.price(model.annual_rates)


def reconcile_spend(
    spark: SparkSession, source: Source, gate_years: Sequence[int] = ()
) -> DataFrame:
    """Reconcile allocated spend against the budgets by year, tactic and product family.

    A mismatch in one of ``gate_years`` fails the job; other mismatches are only reported.
    """
    report = open_model(spark, source).reconciliation
    require_balanced(report, gate_years)
    return report


def upsert_sales_deliveries(
    spark: SparkSession, source: Source, cutoff: date = PUBLICATION_CUTOFF
) -> DataFrame:
    """Load regional sales as of the cutoff, then upsert later arrivals in quarterly batches.

    The last batch is replayed, as after a lost acknowledgement, and is applied only once. A later
    run on the same output merges only what has changed since, regardless of arrival time.
    """
    model = open_model(spark, source)
    table = incremental.RegionalSales(spark, f"{model.output}/regional_sales")
    pending = table.pending(model.inputs["sell_out"], model.lookup, cutoff)
    for batch in pending + pending[-1:]:
        table.apply(batch)
    return table.read().withColumn("last_loaded_on", to_date(LOADED_AT)).drop(LOADED_AT)


def append_new_field_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Append field-force records to the ledger by arrival year, skipping those already stored.

    The last batch is replayed to exercise idempotency and adds no rows the second time.
    """
    model = open_model(spark, source)
    ledger = BatchTable(spark, f"{model.output}/field_ledger")
    batches = incremental.split_new_records_by_year(
        ledger, model.inputs["field_activity"]
    )
    for batch in batches:
        ledger.add(batch.sortWithinPartitions(DATE))
    ledger.add(filter_new_arrivals(ledger, batches[-1]))
    return ledger.read()


def reprice_semester(spark: SparkSession, source: Source) -> DataFrame:
    """Write planned spend, overwrite only the closing semester with actuals and return the diff."""
    model = open_model(spark, source)
    table = StoredTable(spark, f"{model.output}/semester_spend")

    def write_planned_spend() -> DataFrame:
        rates = allocation.semester_rates(
            model.execution_totals, model.planned_budget, model.rules
        )
        incremental.write_by_semester(table, model.price(rates))
        return incremental.read_stored_spend(table)

    planned, billed = concurrently(
        spark, write_planned_spend, lambda: model.price(model.semester_rates)
    )
    incremental.overwrite_semester(table, billed, model.rules.refreshed_semester)
    return incremental.compare_spend(planned, incremental.read_stored_spend(table))


def sales_restatement(
    spark: SparkSession, source: Source, cutoff: date = PUBLICATION_CUTOFF
) -> DataFrame:
    """Compute how late-arriving data restates the sales figures published at the cutoff."""
    model = open_model(spark, source)
    sell_out = model.inputs["sell_out"]
    funnel = model.inputs["rx_funnel"]
    return incremental.compute_sales_restatement(
        sell_out, funnel, model.lookup, cutoff, model.rules
    )


def _union_published_tables(model: DataModel) -> DataFrame:
    tables = {
        table: read_published(model.spark, model.output, table)
        for table in PUBLISHED_TABLES
    }
    return union_with_labels(tables, "table_name")


def _harmonize(model: DataModel, table: str) -> DataFrame:
    """Aggregate a table's activity by region, warning of unmatched rows and unadjusted fan-out."""
    sums = materialize(model.sum_activity(table))
    units = activity.get_feed_units(sums)
    unit_rules = stage_small_table(classify_units(units, model.rules))

    def report_unadjusted_units() -> None:
        if unit_rules.filter(col("rule") == NONE).take(1):
            path = f"{model.output}/reports/unadjusted_units_of_{table}"
            report_unadjusted(unadjusted_units(units, unit_rules), path)

    def log_unmatched_rows() -> None:
        if table not in MARKET_TABLES:
            log_report("unmatched rows", compute_unmatched_share(sums), logging.WARNING)

    concurrently(model.spark, report_unadjusted_units, log_unmatched_rows)
    return activity.harmonize(sums, model.rules, unit_rules)
