"""Tests for the reports, using datasets small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from mixfacts import DataModel, Inputs
from mixfacts.analytics import queries
from mixfacts.analytics.field_force import compute_cost_by_prescriber
from mixfacts.models.queries import response_model_panel
from mixfacts.plans.queries import prescriber_total_channel
from tests.compare import collect_sorted_rows
from tests.tables import SATURDAY, write_inputs

NEXT_WEEK = SATURDAY + timedelta(weeks=1)


@pytest.fixture(scope="module")
def brand(spark, tmp_path_factory):
    """Build a model with one market, two unequal regions and 100 each budgeted for samples and video."""
    spend_row = {"unit": "spend", "value": 20}
    tables = {
        "hcp_map": [
            {},
            {"geo": 2},
            {"id": "b", "region": "R2"},
            {"id": "c", "geo": None},
        ],
        "market_bridge": [
            {"in_both": 90, "in_region": 90},
            {"in_both": 10, "in_region": 20, "region": "R2"},
        ],
        "sell_out": [
            {"volume": 5, "value": 50},
            {"channel": "cbrx", "volume": 3, "value": 200},
            {"channel": "other"},
            {"channel": "cbrx", "volume": 2, "day": SATURDAY - timedelta(weeks=64)},
            {"channel": "cbrx", "volume": 7, "day": SATURDAY - timedelta(weeks=65)},
        ],
        "rx_funnel": [{"channel": "nbrx_funnel", "volume": 5}],
        "field_activity": [{}, {}, {"day": NEXT_WEEK, "value": 2}, {"id": "b"}],
        "digital_media": [
            {"value": 1000},
            {"value": 6, "geo": 99},
            spend_row,
            {**spend_row, "day": NEXT_WEEK},
            {**spend_row, "touchpoint": "digital_audio"},
        ],
        "tv_ratings": [{"value": 6}],
        "competitor_tv": [{"value": 18}, {"unit": "spots"}],
        "budget_semester": [{}, {"touchpoint": "digital_video"}],
    }
    return DataModel(
        Inputs.from_folder(spark, write_inputs(tmp_path_factory.mktemp("b"), tables))
    )


def run_report(job, model):
    return job(model.spark, model).drop("product", "semester")


def test_spend_is_divided_by_new_prescriptions_and_total_sales(brand):
    assert collect_sorted_rows(
        run_report(queries.spend_per_new_prescription, brand)
    ) == [
        ("R1", 125, 5, 250, 25, 0.5),
        ("R2", 75, 0, 0, None, None),
    ]


def test_every_subtotal_level_sums_to_grand_total(brand):
    level_totals_df = (
        run_report(queries.spend_subtotals, brand)
        .groupBy("level")
        .sum("spend", "spend_rows")
    )
    assert collect_sorted_rows(level_totals_df) == [
        (level, 200, 5) for level in range(16)
    ]


def test_pacing_accumulates_billed_spend_for_budgeted_tactics(brand):
    assert collect_sorted_rows(run_report(queries.digital_budget_pacing, brand)) == [
        ("digital_video", SATURDAY, 100, 20, 20, 0.2),
        ("digital_video", NEXT_WEEK, 100, 20, 40, 0.4),
    ]


def test_uniform_price_gives_equal_shares_and_unallocated_spend_is_reported(brand):
    assert collect_sorted_rows(run_report(queries.billed_against_allocated, brand)) == [
        ("digital_audio", "R1", 0, 10, None, 0.5),
        ("digital_audio", "R2", 0, 10, None, 0.5),
        ("digital_video", "R1", 50, 20, 0.5, 0.5),
        ("digital_video", "R2", 50, 20, 0.5, 0.5),
    ]


def test_share_of_voice_compares_weighted_ratings(brand):
    shares_df = run_report(queries.share_of_voice, brand).drop("quarter")
    assert collect_sorted_rows(shares_df) == [("R1", 6, 18, 0.25), ("R2", 3, 0, 1)]


def test_split_by_audience_preserves_total(brand):
    split_df = run_report(queries.split_digital_by_audience, brand)
    assert collect_sorted_rows(split_df, "region", "value") == [
        (None, 6),
        ("R1", 900),
        ("R2", 100),
    ]


def test_prescriber_in_two_markets_counts_once_per_region(brand):
    assert collect_sorted_rows(run_report(queries.rebuild_market_bridge, brand)) == [
        (1, "P3", "R1", 1, 2),
        (2, "P3", "R1", 1, 2),
        (1, "P3", "R2", 1, 1),
    ]


def test_growth_compares_thirteen_calendar_weeks(brand):
    latest_row = collect_sorted_rows(run_report(queries.regional_sales_growth, brand))[
        -1
    ]
    assert latest_row == ("R1", SATURDAY, 8, 8, 2, 4)


def test_reach_denominator_includes_all_mapped_prescribers(brand):
    assert collect_sorted_rows(
        run_report(queries.field_reach_and_frequency, brand)
    ) == [
        ("R1", "samples", 2, 1, 2, 0.5, 2),
        ("R2", "samples", 1, 1, 1, 1, 1),
    ]


def test_field_budget_is_allocated_to_prescribers_pro_rata(brand):
    assert collect_sorted_rows(
        run_report(queries.field_spend_by_prescriber, brand)
    ) == [("a", 2, 75), ("b", 1, 25)]


def test_field_record_counts_once_but_incurs_cost_in_each_region(spark, model_of):
    priced_rows = [{}, {"feed": "resent"}, {"value": 2}, {"id": None, "value": 4}]
    unpriced_rows = [
        {"value": None},
        {"day": None},
        {"touchpoint": "lunch"},
        {"id": "b"},
        {"id": "c"},
    ]
    prescriber_a_mappings = [{}, {}, {"region": "R2"}, {"region": None}]
    model = model_of(
        hcp_map=[*prescriber_a_mappings, {"id": None}, {"id": "b", "region": None}],
        field_activity=priced_rows + unpriced_rows,
        sell_out=[{}],
        rx_funnel=[{}],
        budget_semester=[{}],
    )
    expected = [(None, "P3", "H22021", 1, 40), ("a", "P3", "H22021", 2, 60)]
    assert (
        collect_sorted_rows(queries.field_spend_by_prescriber(spark, model)) == expected
    )
    activity_df = model.execution_feeds("field_activity")
    assert (
        collect_sorted_rows(
            compute_cost_by_prescriber(activity_df, model.lookup, model.semester_rates)
        )
        == expected
    )


def test_prescriber_spend_is_empty_without_field_records(spark, model_of):
    model = model_of(hcp_map=[{}], sell_out=[{}], rx_funnel=[{}], budget_semester=[{}])
    assert queries.field_spend_by_prescriber(spark, model).isEmpty()


def test_prescriber_total_sums_continuing_and_new_prescriptions(brand):
    totals_df = run_report(prescriber_total_channel, brand)
    assert collect_sorted_rows(totals_df, "period_start", "value", "volume")[-1] == (
        SATURDAY,
        250,
        8,
    )


def test_panel_includes_every_week_for_each_region_with_sales(brand):
    panel_rows = collect_sorted_rows(run_report(response_model_panel, brand))
    assert len(panel_rows) == 157
    assert ("R1", SATURDAY, 5, 8, 0, 6, 0, 19, 75) in panel_rows
    assert ("R1", date(2022, 12, 31), 0, 0, 0, 0, 0, 0, 0) in panel_rows
