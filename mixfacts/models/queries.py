"""Model job entry points. Each runs on a directory of Parquet inputs or a configured `DataModel`.

Fitted models are written as tables under ``models/`` in the output directory, and their evaluation
metrics under ``reports/``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from mixfacts.analytics.media import group_linked_regions
from mixfacts.analytics.prescribers import active_prescribers
from mixfacts.columns import PRESCRIBER
from mixfacts.concurrency import concurrently
from mixfacts.functions.periods import week_start
from mixfacts.models import (
    budget_mix,
    collinearity,
    curves,
    forecast,
    matching,
    potential,
    propensity,
    response,
    synthetic_control,
)
from mixfacts.models.panel import compute_adstock, build_weekly_panel
from mixfacts.operators.sales import (
    is_total_member,
    map_sales_to_regions,
    sum_weekly_volume,
)
from mixfacts.plans.model import DataModel, Source, open_model
from mixfacts.plans.publish import publish_report
from mixfacts.sources.scratch import materialize, stage
from mixfacts.sources.tables import overwrite_table


def response_model_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Write the gap-filled region, product and week panel used by the response models."""
    model = open_model(spark, source)
    sales, spend = concurrently(spark, lambda: model.sales_facts, lambda: model.spend)
    panel = build_weekly_panel(sales, model.execution_facts, spend, model.rules)
    return overwrite_table(panel, f"{model.output}/response_panel")


def adstock_execution(
    spark: SparkSession, source: Source, retention: float = 0.5
) -> DataFrame:
    """Apply geometric adstock to weekly marketing activity."""
    model = open_model(spark, source)
    return compute_adstock(model.execution_facts, model.rules, retention)


def fit_response_model(
    spark: SparkSession, source: Source, penalty: float = 1.0
) -> DataFrame:
    """Regress new prescriptions on detailing, TV, digital and competitor activity per product."""
    model = open_model(spark, source)
    fitted = response.fit_ridge(_activity_panel(model), penalty)
    return response.summarize_model(
        overwrite_table(fitted, f"{model.output}/models/response")
    )


def fit_response_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each tactic's adstock retention, saturation, regional effect and contribution."""
    return _stored_curves(open_model(spark, source)).drop("saturation")


def optimize_budget_mix(
    spark: SparkSession, source: Source, lowest: float = 0.5, highest: float = 2.0
) -> DataFrame:
    """Reallocate the same total spend across tactics, products and regions to maximize response."""
    return budget_mix.reallocate_spend(
        _stored_curves(open_model(spark, source)), lowest, highest
    )


def forecast_regional_volume(
    spark: SparkSession,
    source: Source,
    last_known: date = date(2022, 12, 31),
    horizon: int = 13,
) -> DataFrame:
    """Forecast weekly total prescriptions per region and product after the ``last_known`` week."""
    model = open_model(spark, source)
    sales = map_sales_to_regions(
        model.inputs["sell_out"].filter(is_total_member(model.rules)), model.lookup
    )
    origin = week_start(lit(last_known), model.rules.week_anchor)
    weekly = materialize(sum_weekly_volume(sales, model.rules))
    forecasts = materialize(forecast.forecast_weeks(weekly, origin, horizon))
    publish_report(
        model.output, "forecast_spikes", forecast.find_isolated_spikes(weekly, origin)
    )
    publish_report(
        model.output, "forecast_errors", forecast.compute_forecast_errors(forecasts)
    )
    return forecasts.drop("baseline")


def cluster_prescriber_potential(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster each product's prescribers into high and low potential, and write the cutoffs."""
    model = open_model(spark, source)
    volumes = stage(active_prescribers(model.inputs["sell_out"], model.rules))
    cutoffs = overwrite_table(
        potential.fit_cutoffs(volumes), f"{model.output}/models/potential_cutoffs"
    )
    return potential.assign_clusters(volumes, cutoffs)


def score_prescriber_propensity(
    spark: SparkSession, source: Source, as_of: date = date(2023, 1, 1)
) -> DataFrame:
    """Score active prescribers' propensity to start a new patient in the quarter from ``as_of``."""
    model = open_model(spark, source)
    sell_out = model.inputs["sell_out"]
    field_activity = model.inputs["field_activity"]
    training, scoring = propensity.build_feature_snapshots(
        sell_out, field_activity, model.rules, as_of
    )
    weights = overwrite_table(
        propensity.fit_weights(training), f"{model.output}/models/propensity"
    )
    scored = propensity.score(scoring, weights)
    publish_report(
        model.output, "propensity_quality", propensity.evaluate_model(scored)
    )
    return scored.select(PRESCRIBER, "product", "wrote_new", "score")


def tactic_collinearity(spark: SparkSession, source: Source) -> DataFrame:
    """Identify tactics whose weekly regional activity is too collinear to model separately."""
    model = open_model(spark, source)
    panel, execution = concurrently(
        spark, lambda: materialize(_sales_panel(model)), lambda: model.execution_facts
    )
    return collinearity.compute_driver_collinearity(execution, panel, model.rules)


def synthetic_control_regions(
    spark: SparkSession,
    source: Source,
    test_start: date = date(2022, 10, 8),
    penalty: float = 1.0,
) -> DataFrame:
    """Compare each region's prescriptions to a synthetic control of donors outside its markets."""
    model = open_model(spark, source)
    series, groups = concurrently(
        spark,
        lambda: materialize(
            synthetic_control.build_centred_series(_sales_panel(model), test_start)
        ),
        lambda: group_linked_regions(model.inputs["market_bridge"]),
    )
    weights = synthetic_control.fit_donor_weights(series, groups, penalty)
    weights = overwrite_table(weights, f"{model.output}/models/donor_weights")
    comparison = materialize(synthetic_control.with_synthetic_controls(series, weights))
    publish_report(
        model.output, "regional_tests", synthetic_control.summarize_gaps(comparison)
    )
    return comparison


def matched_control_effect(
    spark: SparkSession, source: Source, years: Sequence[int] = (2021, 2022)
) -> DataFrame:
    """Estimate field tactic effects against uncontacted prescribers matched on prior volume."""
    model = open_model(spark, source)
    sell_out = model.inputs["sell_out"]
    field_activity = model.inputs["field_activity"]
    return matching.estimate_matched_effects(
        sell_out, field_activity, model.lookup, model.rules, years
    )


def _stored_curves(model: DataModel) -> DataFrame:
    panel, spend = concurrently(
        model.spark,
        lambda: materialize(_activity_panel(model)),
        lambda: curves.aggregate_weekly_spend(model.spend, model.rules),
    )
    fitted = overwrite_table(
        curves.fit_curves(panel, spend), f"{model.output}/models/response_curves"
    )
    errors = (avg(name).alias(name) for name in ("held_out_error", "base_only_error"))
    publish_report(model.output, "curve_errors", fitted.groupBy("product").agg(*errors))
    return fitted


def _sales_panel(model: DataModel) -> DataFrame:
    return build_weekly_panel(model.sales_facts, None, None, model.rules)


def _activity_panel(model: DataModel) -> DataFrame:
    """Build the panel without the spend column, so no budget inputs are required."""
    sales, execution = concurrently(
        model.spark, lambda: model.sales_facts, lambda: model.execution_facts
    )
    return build_weekly_panel(sales, execution, None, model.rules)
