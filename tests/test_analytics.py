"""Tests for report edge cases and for the accuracy of approximations against exact results."""

import math
import random
from datetime import date, timedelta
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mixfacts import Rules
from mixfacts.analytics import (
    audiences,
    field_force,
    media,
    prescribers,
    queries,
    sales,
    spend,
)
from mixfacts.columns import DATE, PRESCRIBER, PRODUCT, TOUCHPOINT
from tests.compare import collect_sorted_rows, run_sql
from tests.tables import SATURDAY, make_df, make_input_df

RULES = Rules()
SEMESTER = "'H' || if(month(period_start) <= 6, 1, 2) || year(period_start)"
EXPOSURES = f"""
    SELECT DISTINCT hcp_id, {PRODUCT} AS product, {TOUCHPOINT} AS touchpoint, {SEMESTER} AS semester
    FROM (FROM field_activity UNION ALL FROM hcp_activity WHERE feed <> 'prescriptions')
    WHERE hcp_id IS NOT NULL AND product IS NOT NULL AND touchpoint IS NOT NULL
"""


def days_after(days):
    return SATURDAY + timedelta(days)


def test_sale_is_attributed_to_latest_contact_1_to_90_days_earlier(spark):
    sales_rows = [{"day": days_after(days), "volume": days} for days in (0, 1, 90, 91)]
    contacts = [
        {"touchpoint": "speaker"},
        {"touchpoint": "lunch"},
        {"day": days_after(5), "value": math.nan},
        {"day": days_after(5), "id": None},
    ]
    attributed = field_force.attribute_last_touch(
        make_input_df(
            spark, "sell_out", *sales_rows, {"id": None, "day": days_after(6)}
        ),
        make_input_df(spark, "field_activity", *contacts),
        RULES,
        lookback_days=90,
    )
    assert collect_sorted_rows(attributed, "touchpoint", "sales_rows", "volume") == [
        (None, 3, 92),
        ("lunch", 2, 91),
    ]


def test_lift_excludes_event_day(spark):
    volumes = {-85: 100, -84: 1, -1: 1, 0: 100, 1: 3, 84: 3, 85: 100}
    sales_rows = [
        {"day": days_after(days), "volume": volume} for days, volume in volumes.items()
    ]
    lunches = [{"touchpoint": "lunch"}, {"touchpoint": "lunch", "value": 2}]
    lift = field_force.compute_event_lift(
        make_input_df(spark, "sell_out", *sales_rows),
        make_input_df(spark, "field_activity", *lunches),
        RULES,
        events=["lunch", "speaker"],
        days=84,
    )
    assert collect_sorted_rows(lift) == [("P3", "lunch", date(2021, 7, 1), 1, 2, 6, 3)]


def test_equal_volumes_share_a_decile(spark):
    rows = [
        ("AM", hcp_id, volume)
        for hcp_id, volume in zip("abcd", (50.0, 20.0, 20.0, 10.0))
    ]
    volumes = make_df(spark, "product string, hcp_id string, volume double", rows)
    assert collect_sorted_rows(
        prescribers.rank_into_deciles(volumes), "hcp_id", "volume_above", "decile"
    ) == [
        ("a", 0, 10),
        ("b", 50, 5),
        ("c", 50, 5),
        ("d", 90, 1),
    ]


def test_transitively_linked_regions_form_one_component(spark):
    chain = [f"R{number:03d}" for number in range(150)]
    random.Random(3).shuffle(chain)
    edges = [
        {"geo": n, "region": chain[n + offset]} for n in range(149) for offset in (0, 1)
    ]
    edges += [{"geo": math.nan, "region": region} for region in ("R000", "alone")]
    components = media.group_linked_regions(
        make_input_df(spark, "market_bridge", *edges)
    )
    expected = [(region, "R000", 150, 149) for region in sorted(chain)]
    assert collect_sorted_rows(components) == [*expected, ("alone", "alone", 1, 0)]


def test_raking_converges_to_monthly_totals_in_20_iterations(usual):
    sell_out = usual.inputs["sell_out"]
    funnel = usual.inputs["rx_funnel"]
    coverage = sales.compute_monthly_coverage(sell_out, funnel, usual.lookup, RULES)
    raked = sales.rake(coverage, sweeps=20).toArrow()
    monthly_totals = (
        raked.to_pandas().groupby(["product", "month"])["raked_volume"].sum()
    )
    targets = coverage.toPandas().groupby(["product", "month"])["sell_out_volume"].sum()
    targets = targets[monthly_totals.index].loc[lambda target: target > 0]
    assert monthly_totals[targets.index].to_numpy() == pytest.approx(targets.to_numpy())


def test_cent_rounding_uses_largest_remainder_with_region_tiebreak(spark):
    amounts = {"R3": 1 / 3, "R2": 1 / 3 + 1e-15, "R1": 1 / 3, "R0": 0.0, None: -0.019}
    rows = [{"geo": region, "value": amount} for region, amount in amounts.items()]
    rounded = spend.round_spend_to_cents(make_input_df(spark, "competitor_tv", *rows))
    expected = [(None, -2), ("R0", 0), ("R1", 34), ("R2", 33), ("R3", 33)]
    assert collect_sorted_rows(rounded, "region", "spend_cents") == expected


def test_cent_rounding_preserves_group_totals(model):
    rounded = queries.regional_spend_in_cents(model.spark, model).toArrow().to_pandas()
    rounded["gap"] = rounded["spend_cents"] - 100 * rounded["exact_spend"]
    assert rounded["gap"].abs().max() < 1
    assert (
        rounded.groupby(["semester", "product", "touchpoint"])["gap"].sum().abs().max()
        < 0.501
    )
    allocated_total = model.price(model.semester_rates).agg(F.sum("value")).first()[0]
    assert rounded["exact_spend"].sum() == pytest.approx(allocated_total)


def test_approx_reach_is_close_to_exact_count_at_every_level(model, folder):
    exact_sql = f"""
        SELECT product, touchpoint, semester, count(DISTINCT hcp_id) FROM ({EXPOSURES})
        WHERE semester IS NOT NULL GROUP BY product, CUBE (touchpoint, semester)
    """
    expected = {
        row[:3]: row[3] for row in collect_sorted_rows(run_sql(exact_sql, folder))
    }
    estimates = collect_sorted_rows(queries.approx_prescriber_reach(model.spark, model))
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        expected, rel=0.03, abs=1
    )


def test_approx_overlap_is_close_to_exact_jaccard_for_every_pair(model, folder):
    exposures = run_sql(EXPOSURES, folder).to_pandas()
    expected = {}
    for product, rows in exposures.groupby("product"):
        prescriber_sets = rows.groupby("touchpoint")[PRESCRIBER].agg(set)
        for (a, ids_a), (b, ids_b) in combinations(prescriber_sets.items(), 2):
            expected[product, a, b] = len(ids_a & ids_b) / len(ids_a | ids_b)
    estimates = collect_sorted_rows(
        queries.approx_touchpoint_overlap(model.spark, model)
    )
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(expected, abs=0.02)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    def make_audience(touchpoint, start, end):
        labels = {
            "product": lit("AM"),
            "touchpoint": lit(touchpoint),
            DATE: lit(SATURDAY),
        }
        return spark.range(start, end).withColumns({**labels, PRESCRIBER: F.hex("id")})

    exposures = make_audience("a", 0, 200_000).union(
        make_audience("b", 100_000, 400_000)
    )
    reach = audiences.estimate_reach(audiences.build_reach_sketches(exposures)).where(
        "semester IS NULL"
    )
    expected = {None: 400_000, "a": 200_000, "b": 300_000}
    assert dict(collect_sorted_rows(reach, "touchpoint", "reach")) == pytest.approx(
        expected, rel=0.03
    )
    assert audiences.estimate_overlap(exposures).first().overlap == pytest.approx(
        0.25, abs=0.02
    )


def test_approx_quantiles_are_observed_totals_within_half_percent_rank_error(
    model, folder
):
    exact_sql = f"""
        SELECT {PRODUCT} AS product, {SEMESTER} AS semester, hcp_id,
               coalesce(sum(volume) FILTER (NOT isnan(volume)), 0) AS total
        FROM sell_out WHERE channel_code IN ('cbrx', 'nbrx_old') GROUP BY ALL
    """
    groups = (
        run_sql(exact_sql, folder)
        .to_pandas()
        .dropna()
        .groupby(["product", "semester"])["total"]
    )
    estimates = collect_sorted_rows(queries.approx_volume_quantiles(model.spark, model))
    assert len(estimates) == 5 * groups.ngroups
    for product, semester, percentile, count, volume in estimates:
        totals = groups.get_group((product, semester))
        assert count == len(totals) and volume in totals.values
        assert 100 * (totals <= volume).mean() >= percentile - 0.5
        assert 100 * (totals < volume).mean() <= percentile + 0.5


def test_heavy_hitter_bucket_filter_has_no_false_negatives(model, folder):
    sell_out = pd.read_parquet(
        f"{folder}/sell_out.parquet", columns=[PRODUCT, PRESCRIBER]
    ).dropna()
    product_counts = sell_out[PRODUCT].value_counts()
    expected = sorted(
        (product, prescriber, product_counts[product], count)
        for (product, prescriber), count in sell_out.value_counts().items()
        if 200 * count >= product_counts[product]
    )
    assert (
        collect_sorted_rows(queries.approx_heavy_prescribers(model.spark, model))
        == expected
    )
