"""Tests for mapping activity and sales to regions, using small hand-verifiable datasets."""

import logging
import math
from datetime import date

import pytest

from mixfacts import Rules, read_published
from mixfacts.columns import CHANNEL, DATE, GEO, TOUCHPOINT
from mixfacts.errors import CalibrationError, ConfigurationError
from mixfacts.operators.activity import harmonize
from mixfacts.plans import queries
from tests.compare import collect_sorted_rows
from tests.tables import SATURDAY

# Sales feeds with equal volumes, giving a calibration factor of 1.
CALIBRATION_INPUTS = {"sell_out": [{}], "rx_funnel": [{}]}
THREE_MARKETS = [
    {"geo": market, "region": f"R{market}{link}"}
    for market in (1, 2, 3)
    for link in range(market)
]


def test_deduplicates_before_truncating_dates_to_weeks(spark, model_of):
    monday = date(2021, 7, 5)
    tuesday = date(2021, 7, 6)
    contact_rows = [
        {"day": monday},
        {"day": monday, "feed": "samples"},
        {"day": tuesday},
    ]
    model = model_of(field_activity=contact_rows, hcp_map=[{}])
    assert collect_sorted_rows(
        queries.harmonize_field_activity(spark, model), DATE, "value"
    ) == [(SATURDAY, 2)]


def test_deduplication_treats_nan_as_null_and_signed_zeros_as_equal(spark, model_of):
    model = model_of(field_activity=[{"value": v} for v in (math.nan, None, 0.0, -0.0)])
    assert collect_sorted_rows(
        queries.consolidate_field_feeds(spark, model), "value"
    ) == [(None,), (0,)]


def test_prescriber_join_is_null_safe_and_null_codes_are_dropped(spark, model_of):
    model = model_of(
        field_activity=[
            {"id": None, "value": 5},
            {"touchpoint": None},
            {"id": "unknown"},
        ],
        hcp_map=[{"id": None, "region": "R9"}, {}],
    )
    assert collect_sorted_rows(
        queries.harmonize_field_activity(spark, model), GEO, "value"
    ) == [("R9", 5)]


def test_sales_are_counted_once_per_distinct_mapped_region(spark, model_of):
    model = model_of(
        sell_out=[{"volume": 3}, {"volume": 3}, {"volume": math.nan}],
        hcp_map=[{}, {"geo": 2}, {"region": "R2"}, {"region": None}],
    )
    regional_df = queries.harmonize_sell_out(spark, model)
    assert collect_sorted_rows(regional_df, GEO, "volume") == [("R1", 6), ("R2", 6)]


def test_ratings_are_audience_weighted_and_unparseable_markets_quarantined(
    spark, model_of
):
    ratings_by_market = {" 01 ": 100, "2.0": 50, "3": 9, "n/a": 7}
    model = model_of(
        tv_ratings=[{"geo": geo, "value": v} for geo, v in ratings_by_market.items()]
        + [{"unit": "spots"}],
        market_bridge=[
            {"geo": 1, "in_both": 30, "in_region": 100},
            {"geo": 2, "in_both": 70, "in_region": 100},
            {"geo": 3, "in_region": 0},
            {"geo": None},
        ],
    )
    assert collect_sorted_rows(queries.harmonize_tv(spark, model), GEO, "value") == [
        ("R1", 65)
    ]
    assert collect_sorted_rows(
        read_published(spark, model.output, "quarantine/tv_ratings"), GEO
    ) == [("n/a",)]


def test_clicks_are_halved_regardless_of_region_count(spark, model_of):
    click_rows = [{"geo": market, "value": 100} for market in (1, 2, 3)]
    model = model_of(
        digital_media=[*click_rows, {"unit": "spend"}], market_bridge=THREE_MARKETS
    )
    assert (
        collect_sorted_rows(queries.harmonize_digital(spark, model), "value")
        == [(50,)] * 6
    )


@pytest.mark.parametrize("other", ["letters", None])
def test_market_feed_with_mixed_units_is_not_halved(spark, model_of, caplog, other):
    mail_rows = [{"geo": 2, "unit": "clicks", "value": 100}, {"geo": 99, "unit": other}]
    model = model_of(consumer_mail=mail_rows, market_bridge=THREE_MARKETS)
    with caplog.at_level(logging.WARNING, "mixfacts"):
        assert (
            collect_sorted_rows(queries.harmonize_consumer_mail(spark, model), "value")
            == [(100,)] * 2
        )
    assert "no adjustment applies" in caplog.text and repr(other) in caplog.text


def test_ratings_only_market_feed_is_weighted(spark, model_of):
    model = model_of(
        consumer_mail=[{"geo": math.nan, "unit": "GRP", "value": 40}],
        market_bridge=[{"geo": None, "in_region": 8}] * 2,
    )
    assert collect_sorted_rows(
        queries.harmonize_consumer_mail(spark, model), "value"
    ) == [(10,)]


def test_unit_rule_is_selected_per_prescriber_feed_from_matched_rows(spark, model_of):
    activity_rows = [
        {"feed": "hcp_mail", "unit": "clicks", "value": 10},
        {"feed": "hcp_mail", "unit": "bounces", "id": "unknown"},
        {"feed": "frm", "unit": "clicks", "value": 10},
        {"feed": "frm", "unit": None},
        {"feed": "rated", "unit": "GRP", "value": 10},
    ]
    model = model_of(hcp_activity=activity_rows, hcp_map=[{}], **CALIBRATION_INPUTS)
    regional_df = queries.harmonize_hcp_activity(spark, model)
    assert collect_sorted_rows(regional_df, "feed", "value") == [
        ("frm", 10),
        ("hcp_mail", 5),
        ("rated", 10),
    ]


def test_rejects_unknown_unit_rule(model_of):
    model = model_of()
    with pytest.raises(ConfigurationError, match="third"):
        harmonize(model.sum_activity("digital_media"), model.rules, "third")


def test_calibration_factor_is_computed_within_window_and_applied_to_all_dates(
    spark, model_of
):
    model = model_of(
        sell_out=[{"day": date(2021, 7, 1), "volume": 200}, {"channel": "cbrx"}],
        rx_funnel=[
            {"day": date(2022, 12, 31), "volume": 50, "channel": "starter_nbrx"},
            {"day": date(2023, 1, 1), "volume": 10},
        ],
        hcp_activity=[{"feed": "prescriptions", "value": 3}, {"feed": "frm"}],
    )
    assert collect_sorted_rows(queries.calibration_factor(spark, model)) == [
        (50, 200, 0.25)
    ]
    assert collect_sorted_rows(
        queries.calibrate_feeds(spark, model), "feed", "value", "volume"
    ) == [
        ("prescriptions", 12, None),
        ("rx_funnel", 4, 40),
        ("rx_funnel", 4, 200),
    ]


@pytest.mark.parametrize("delivered", ["sell_out", "rx_funnel"])
def test_zero_or_undefined_calibration_factor_raises(spark, model_of, delivered):
    with pytest.raises(CalibrationError):
        queries.calibrate_feeds(spark, model_of(**{delivered: [{}]}))


def test_total_channel_sums_continuing_and_rounded_new_prescriptions(model_of):
    model = model_of(
        sell_out=[{"channel": "cbrx", "volume": 10.25}, {"volume": 2.5}],
        rx_funnel=[{"channel": "nbrx_funnel", "volume": 1.5}, {"volume": 1}],
        hcp_map=[{}],
    )
    assert collect_sorted_rows(model.sales_facts, CHANNEL, "volume") == [
        ("cbrx", 10.25),
        ("nbrx_funnel", 2),
        ("nbrx_old", 1),
        ("nbrx_old", 2),
        ("trx", 13.25),
    ]


def test_execution_facts_are_unioned_labeled_and_rounded(model_of):
    rx_row = {"feed": "prescriptions", "touchpoint": "prescriptions", "unit": "scripts"}
    model = model_of(
        rules=Rules(campaign="launch"),
        hcp_activity=[
            {**rx_row, "value": 2.5},
            {**rx_row, "value": 1.5, "metric": "estimate"},
        ],
        competitor_tv=[{"geo": "501", "value": 2.5}, {"geo": None, "value": math.nan}],
        hcp_map=[{}],
        **CALIBRATION_INPUTS,
    )
    assert collect_sorted_rows(
        model.execution_facts, TOUCHPOINT, GEO, "metric", "campaign_code", "value"
    ) == [
        ("competitor_tv", None, "GRP", "launch", None),
        ("competitor_tv", "501", "GRP", "launch", 2.5),
        ("prescriptions", "R1", "scripts", "launch", 2),
        ("prescriptions", "R1", "scripts", "launch", 2),
    ]
