"""Analytics report jobs. Each takes a directory of Parquet inputs or a configured `DataModel`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mixfacts.analytics import audiences, field_force, media, prescribers, sales, spend
from mixfacts.columns import CHANNEL
from mixfacts.concurrency import concurrently
from mixfacts.operators.activity import harmonize
from mixfacts.operators.sales import sum_weekly_volume
from mixfacts.operators.units import WEIGHT, apply_unit_rule, get_unit_rule
from mixfacts.plans.model import DataModel, Source, open_model
from mixfacts.sources.tables import overwrite_table


def spend_per_new_prescription(spark: SparkSession, source: Source) -> DataFrame:
    """Compare spend with new prescriptions and sales by region, product and semester."""
    model = open_model(spark, source)
    spend_facts, sales_facts = concurrently(
        spark, lambda: model.spend, lambda: model.sales_facts
    )
    return spend.compute_spend_to_sales_ratios(spend_facts, sales_facts, model.rules)


def spend_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute all subtotals of allocated spend over year, product family, tactic and region."""
    model = open_model(spark, source)
    return spend.build_spend_cube(model.spend, model.rules)


def digital_budget_pacing(spark: SparkSession, source: Source) -> DataFrame:
    """Track weekly billed digital spend against the original semester budget."""
    model = open_model(spark, source)
    return spend.compute_budget_pacing(
        model.inputs["digital_media"], model.planned_budget, model.rules
    )


def billed_against_allocated(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile allocated digital budgets with billed spend by region."""
    model = open_model(spark, source)
    digital = model.inputs["digital_media"]
    unit_rule = get_unit_rule(model.unit_rules, "digital_media")
    return spend.compare_allocated_to_billed(
        model.spend, digital, model.links, unit_rule, model.rules
    )


def regional_spend_in_cents(spark: SparkSession, source: Source) -> DataFrame:
    """Round regional semester spend to whole cents that sum exactly to each total."""
    model = open_model(spark, source)
    return spend.round_spend_to_cents(model.price(model.semester_rates))


def share_of_voice(spark: SparkSession, source: Source) -> DataFrame:
    """Compute own share of total TV rating points by region, product and quarter."""
    model = open_model(spark, source)
    own_ratings = harmonize(model.sum_activity("tv_ratings"), model.rules, WEIGHT)
    return media.compute_share_of_voice(
        own_ratings, model.inputs["competitor_tv"], model.rules
    )


def split_digital_by_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate digital impressions and clicks to regions by audience size, preserving totals."""
    model = open_model(spark, source)
    counts = model.inputs["digital_media"].filter(
        col("unit").isin(*model.rules.split_units)
    )
    return media.allocate_by_audience(counts, model.inputs["market_bridge"])


def rebuild_market_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute market-to-region audiences from the prescriber mapping and write the result."""
    model = open_model(spark, source)
    return overwrite_table(
        media.build_market_bridge(model.inputs["hcp_map"]),
        f"{model.output}/rebuilt_bridge",
    )


def linked_region_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group regions connected by shared media markets into cells for regional media tests."""
    return media.group_linked_regions(open_model(spark, source).inputs["market_bridge"])


def regional_sales_growth(
    spark: SparkSession, source: Source, weeks: int = 13
) -> DataFrame:
    """Compare rolling total prescriptions year over year, by region and product."""
    model = open_model(spark, source)
    trx_sales = model.sales_facts.filter(col(CHANNEL) == model.rules.total_channel)
    return sales.compute_rolling_growth(
        sum_weekly_volume(trx_sales, model.rules), weeks
    )


def rake_funnel_to_sell_out(
    spark: SparkSession, source: Source, sweeps: int = 20
) -> DataFrame:
    """Calibrate the funnel feed to both regional and monthly sell-out totals by raking."""
    model = open_model(spark, source)
    sell_out = model.inputs["sell_out"]
    funnel = model.inputs["rx_funnel"]
    return sales.rake(
        sales.compute_monthly_coverage(sell_out, funnel, model.lookup, model.rules),
        sweeps,
    )


def field_reach_and_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute prescriber reach and contact frequency for each field tactic and region."""
    model = open_model(spark, source)
    field_activity = model.inputs["field_activity"]
    return field_force.compute_reach_and_frequency(
        field_activity, model.lookup, model.rules
    )


def field_spend_by_prescriber(spark: SparkSession, source: Source) -> DataFrame:
    """Compute field activity cost per prescriber, using unit costs from the semester budgets."""
    model = open_model(spark, source)
    # Stage the field pairs first, because the rates are also derived from them.
    field_pairs = model.stage_field_pairs()
    rates = model.semester_rates
    adjusted = apply_unit_rule(
        field_pairs, get_unit_rule(model.unit_rules, "field_activity"), model.rules
    )
    return field_force.compute_cost_by_prescriber(adjusted, lookup=None, rates=rates)


def last_touch_attribution(
    spark: SparkSession, source: Source, lookback_days: int = 90
) -> DataFrame:
    """Attribute new prescriptions to the prescriber's latest field contact for the product."""
    model = open_model(spark, source)
    sell_out = model.inputs["sell_out"]
    field_activity = model.inputs["field_activity"]
    return field_force.attribute_last_touch(
        sell_out, field_activity, model.rules, lookback_days
    )


def speaker_event_lift(
    spark: SparkSession,
    source: Source,
    events: Sequence[str] = ("speaker", "lunch"),
    days: int = 84,
) -> DataFrame:
    """Compare attendees' new prescriptions before and after speaker programs and lunches."""
    model = open_model(spark, source)
    sell_out = model.inputs["sell_out"]
    field_activity = model.inputs["field_activity"]
    return field_force.compute_event_lift(
        sell_out, field_activity, model.rules, events, days
    )


def prescriber_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Rank prescribers into equal-volume deciles per product, the standard measure of potential."""
    model = open_model(spark, source)
    volumes = prescribers.active_prescribers(model.inputs["sell_out"], model.rules)
    return prescribers.rank_into_deciles(volumes)


def approx_volume_quantiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate prescriber volume percentiles for setting cluster thresholds."""
    model = open_model(spark, source)
    return prescribers.estimate_volume_quantiles(
        model.inputs["sell_out"], model.rules, percents
    )


def approx_heavy_prescribers(
    spark: SparkSession, source: Source, share: float = 0.005
) -> DataFrame:
    """Find pooled accounts with enough of a product's sales rows to skew regional results."""
    return prescribers.find_heavy_prescribers(
        open_model(spark, source).inputs["sell_out"], share
    )


def approx_prescriber_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Write prescriber sketches per tactic and semester, then estimate reach from that table."""
    model = open_model(spark, source)
    sketches = overwrite_table(
        audiences.build_reach_sketches(_load_exposures(model)),
        f"{model.output}/reach_sketches",
    )
    return audiences.estimate_reach(sketches)


def approx_touchpoint_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate prescriber overlap (Jaccard similarity, 0 to 1) for each pair of tactics."""
    return audiences.estimate_overlap(_load_exposures(open_model(spark, source)))


def _load_exposures(model: DataModel) -> DataFrame:
    field_activity = model.inputs["field_activity"]
    hcp_activity = model.inputs["hcp_activity"]
    return audiences.get_marketing_exposures(field_activity, hcp_activity, model.rules)
