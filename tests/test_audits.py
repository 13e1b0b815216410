"""Tests for the data quality audits, using small hand-verifiable datasets."""

import math
from datetime import date, datetime, time, timedelta

import pytest

from mixfacts.audits import queries
from mixfacts.plans import queries as plans
from tests.compare import collect_sorted_rows
from tests.tables import SATURDAY

CALIBRATION_INPUTS = {"sell_out": [{}], "rx_funnel": [{}]}


def week(offset):
    return SATURDAY + timedelta(weeks=offset)


def test_coverage_is_measured_before_unmatched_rows_are_dropped(spark, model_of):
    volumes = {"unknown": 10, "a": 20, "b": 70}
    model = model_of(
        sell_out=[
            {"id": hcp_id, "volume": volume} for hcp_id, volume in volumes.items()
        ],
        rx_funnel=[{"id": None, "volume": 50}],
        hcp_map=[{}, {"id": "b"}],
    )
    shares_df = queries.unmatched_row_share(spark, model)
    assert collect_sorted_rows(shares_df) == [
        ("rx_funnel", 1, 1, 100),
        ("sell_out", 3, 1, 33.333),
    ]
    assert collect_sorted_rows(queries.lost_volume_by_channel(spark, model)) == [
        ("rx_funnel", "cbrx", 1, 0, 0, None),
        ("rx_funnel", "nbrx", 1, 100, 100, 1),
        ("sell_out", "cbrx", 1, 0, 0, None),
        ("sell_out", "nbrx", 1, 10, 100, 0.1),
    ]


def test_row_accounting_assigns_first_matching_status(spark, model_of):
    unmatched_row = {"id": "unknown", "unit": None, "value": math.nan}
    model = model_of(
        field_activity=[
            {},
            {"unit": None},
            unmatched_row,
            unmatched_row,
            unmatched_row,
        ],
        tv_ratings=[{"geo": None}, {"geo": "x"}, {"geo": "x", "unit": None}],
        hcp_map=[{}, {"region": "R2"}],
        market_bridge=[{"geo": math.nan}],
    )
    assert collect_sorted_rows(queries.feed_row_accounting(spark, model)) == [
        ("field_activity", "duplicate", 2, 2),
        ("field_activity", "no_region", 1, 1),
        ("field_activity", "null_key", 1, 0),
        ("field_activity", "used", 1, 0),
        ("tv_ratings", "no_region", 1, 0),
        ("tv_ratings", "not_execution", 1, 0),
        ("tv_ratings", "used", 1, 0),
    ]


def test_unit_audit_matches_unit_rules_from_full_run(model):
    audit_df = queries.classify_feed_units(model.spark, model)
    assert collect_sorted_rows(audit_df) == collect_sorted_rows(
        model.unit_rules.drop("table_name")
    )


def test_duplicate_record_is_counted_once_per_feed_pair(spark, model_of):
    rows = [{"feed": feed} for feed in "aaabc"] + [{"feed": "b", "value": 2}]
    assert collect_sorted_rows(
        queries.field_duplicate_sources(spark, model_of(field_activity=rows))
    ) == [
        ("a", "a", 1),
        ("a", "b", 1),
        ("a", "c", 1),
        ("b", "c", 1),
    ]


def test_detects_gaps_between_delivered_weeks(spark, model_of):
    days = week(0), week(1) + timedelta(6), week(4), None
    model = model_of(field_activity=[{"day": day} for day in days])
    gaps_df = queries.missing_feed_weeks(spark, model)
    assert collect_sorted_rows(gaps_df) == [("calls", "P3", week(2), week(3), 2)]


def test_lag_percentiles_are_not_interpolated(spark, model_of):
    load_times = (
        datetime.combine(SATURDAY + timedelta(lag), time(23))
        for lag in (-1, 2, 10, 400)
    )
    model = model_of(sell_out=[{"loaded_at": loaded_at} for loaded_at in load_times])
    profile_df = queries.late_delivery_profile(spark, model)
    assert collect_sorted_rows(profile_df) == [
        ("sell_out", date(2021, 7, 1), 4, 2, 400, 400)
    ]


def test_outlier_threshold_is_exclusive(spark, model_of):
    volumes = (9, 10, 10, 10, 11, 16, 17)
    sales_rows = [
        {"day": week(offset), "volume": volume} for offset, volume in enumerate(volumes)
    ]
    outliers_df = queries.weekly_volume_outliers(
        spark, model_of(sell_out=sales_rows, hcp_map=[{}])
    )
    assert collect_sorted_rows(
        outliers_df, "volume", "median_volume", "median_deviation"
    ) == [(17, 10, 1)]


def test_hcp_map_conflict_requires_multiple_distinct_regions(spark, model_of):
    hcp_map = [{}, {"geo": 2}, {"region": None}]
    hcp_map += [
        {"id": hcp_id, "region": region} for hcp_id in (None, "b") for region in "rRQ"
    ]
    model = model_of(hcp_map=hcp_map, sell_out=[{}, {"id": None, "volume": 5}])
    assert collect_sorted_rows(queries.hcp_map_conflicts(spark, model)) == [
        (None, "P3", 3, "Q,R,r", 5, 10),
        ("b", "P3", 3, "Q,R,r", 0, 0),
    ]


def test_canonical_spelling_is_most_frequent_across_tables(spark, model_of):
    model = model_of(
        sell_out=[{"product": "p3 "}] * 2, rx_funnel=[{}], tv_ratings=[{}] * 2
    )
    variants_df = queries.code_variants(spark, model)
    assert collect_sorted_rows(variants_df.drop("column_name")) == [
        ("sell_out", "p3 ", "P3", 2)
    ]


@pytest.fixture
def budgeted(model_of):
    def make_tv_row(product, year, month, value=10):
        return {
            "product": product,
            "touchpoint": "tv",
            "day": date(year, month, 1),
            "value": value,
        }

    def make_budget_row(product, semester, amount):
        return {
            "product": product,
            "touchpoint": "tv",
            "semester": semester,
            "total_spend": amount,
        }

    return model_of(
        competitor_tv=[
            make_tv_row("AM", 2021, 7, 30),
            make_tv_row("Resp", 2021, 7),
            make_tv_row("AM", 2022, 1),
            make_tv_row("P3", 2021, 7, 0),
            make_tv_row("P4", 2021, 7),
            make_tv_row("P4", 2023, 1),
        ],
        budget_semester=[
            make_budget_row("Resp", "H22021", "80"),
            make_budget_row("AM", "H22021", "30"),
            make_budget_row("AM", "H12022", "100"),
            make_budget_row("P3", "H22021", "7"),
            make_budget_row("NP", "H22021", "5"),
        ],
        **CALIBRATION_INPUTS,
    )


def test_budget_audits_report_unallocated_overlapping_and_missing_budgets_and_cost_jumps(
    spark, budgeted
):
    assert collect_sorted_rows(
        queries.stranded_budget(spark, budgeted), "product", "reason", "stranded"
    ) == [
        ("AM", "none", 0),
        ("AM", "none", 0),
        ("NP", "no_execution", 5),
        ("P3", "zero_execution", 7),
        ("Resp", "unpriced_rows", 20),
    ]
    overlaps_df = queries.overlapping_budgets(spark, budgeted)
    assert collect_sorted_rows(overlaps_df) == [("H22021", "AM", "tv", 2, 0, 30, 90)]
    unbudgeted_df = queries.unbudgeted_activity(spark, budgeted)
    assert collect_sorted_rows(unbudgeted_df) == [
        ("H12023", "P4", "tv", 10, 1, "outside_budgets"),
        ("H22021", "P4", "tv", 10, 1, "no_rate"),
        ("H22021", "Resp", "tv", 10, 1, "no_rate"),
    ]
    cost_jumps_df = queries.unit_cost_jumps(spark, budgeted)
    assert collect_sorted_rows(cost_jumps_df) == [
        ("H12022", "AM", "tv", 10, "H22021", 1, 10)
    ]


def test_semester_with_only_malformed_budget_is_reported_missing(spark, model_of):
    budget_rows = [{"semester": label} for label in ("H12021", "2021-H2", "H12022")]
    activity_rows = [{"value": 500}, {"touchpoint": "never paid"}]
    model = model_of(
        field_activity=activity_rows,
        hcp_map=[{}],
        budget_semester=budget_rows,
        **CALIBRATION_INPUTS,
    )
    unbudgeted_df = queries.unbudgeted_activity(spark, model)
    assert collect_sorted_rows(unbudgeted_df) == [
        ("H22021", "P3", "samples", 500, 1, "missing_period")
    ]


def test_code_variants_include_unmatched_ids_and_budget_codes(spark, model_of):
    model = model_of(
        sell_out=[{"id": hcp_id} for hcp_id in ("a", "A", "A", " a ", "unknown", None)],
        hcp_map=[{}],
        budget_semester=[{"product": "p3"}],
    )
    assert collect_sorted_rows(
        queries.code_variants(spark, model).drop("column_name")
    ) == [
        ("budget_semester", "p3", "P3", 1),
        ("sell_out", " a ", "a", 1),
        ("sell_out", "A", "a", 2),
    ]


def test_unadjusted_feed_units_are_reported_without_truncation(spark, model_of, caplog):
    junk_rows = [{"feed": "junk", "unit": f"unit {i}"} for i in range(600)]
    feed_rows = [
        {"feed": f"{unit} {n}", "unit": unit}
        for unit in ("clicks", "x")
        for n in range(250)
    ]
    late_row = {"unit": None, "loaded_at": datetime(2022, 1, 1)}
    mail_rows = [{"unit": "clicks", "value": 4}] * 2 + [late_row]
    lookups = {"hcp_map": [{}], "market_bridge": [{}]}
    model = model_of(
        hcp_activity=junk_rows + feed_rows,
        consumer_mail=mail_rows,
        **lookups,
        **CALIBRATION_INPUTS,
    )
    report_df = queries.unadjusted_feed_units(spark, model)
    assert (
        report_df.count() == 852 and caplog.text.count("no adjustment applies") == 252
    )
    assert all(f"'unit {i}'" in caplog.text for i in range(600))
    assert collect_sorted_rows(
        report_df.filter("feed = 'consumer_mail'").drop("feed")
    ) == [
        (None, 1, date(2022, 1, 1), True, 0),
        ("clicks", 2, date(2021, 7, 12), False, 8),
    ]
    regional_df = plans.harmonize_hcp_activity(spark, model)
    assert (
        collect_sorted_rows(regional_df.filter("unit = 'clicks'"), "value")
        == [(0.5,)] * 250
    )
    assert caplog.text.count("unmatched rows") == 501


def test_budget_validation_errors_are_counted_per_column(spark, model_of):
    budget_rows = [
        {"semester": " H12021 "},
        {"semester": "h12021", "total_spend": "12,500"},
    ]
    budget_rows += [{"product": "", "total_spend": " "}]
    errors_df = queries.validate_budgets(spark, model_of(budget_semester=budget_rows))
    assert collect_sorted_rows(
        errors_df.filter("table_name = 'budget_semester'").drop("table_name")
    ) == [
        ("internal_product_code", 3, 1, 0),
        ("internal_touchpoint_code", 3, 0, 0),
        ("semester", 3, 0, 1),
        ("total_spend", 3, 1, 1),
    ]


def test_new_years_day_shifts_to_previous_semester_and_is_deduplicated(spark, model_of):
    friday_row = {"day": date(2021, 1, 1), "value": 3}
    saturday_row = {"day": date(2021, 1, 2)}
    model = model_of(field_activity=[friday_row, friday_row, saturday_row])
    shifted_df = queries.week_snap_period_shift(spark, model)
    assert collect_sorted_rows(shifted_df) == [
        ("H12021", "P3", "samples", "packs", "H22020", 1, 3)
    ]


def test_bridge_weight_sum_includes_duplicates_and_excludes_invalid_links(
    spark, model_of
):
    half_weight = {"in_region": 2}
    bridge_rows = [
        half_weight,
        {**half_weight, "geo": 2},
        {"in_region": 0},
        {**half_weight, "region": "R2"},
    ]
    model = model_of(market_bridge=bridge_rows + [{"region": "R3", "geo": None}] * 2)
    assert collect_sorted_rows(
        queries.bridge_weight_audit(spark, model).drop("product")
    ) == [
        ("R1", 3, 2, 1, 1, "ok"),
        ("R2", 1, 1, 0, 0.5, "under"),
        ("R3", 2, 0, 0, 2, "over"),
    ]


def test_fanout_to_three_regions_inflates_halved_activity(spark, model_of):
    model = model_of(
        digital_media=[{"value": 10}, {"geo": 2, "value": 8}],
        market_bridge=[{"region": region} for region in "abc"],
    )
    fanout_df = queries.market_fanout_audit(spark, model)
    assert collect_sorted_rows(fanout_df, "links", "input_value", "regional_value") == [
        (0, 8, 0),
        (3, 10, 15),
    ]
