"""Example-based and property-based tests for budget parsing, allocation and reconciliation."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mixfacts import Rules, read_published
from mixfacts.audits.budgets import find_unspent_budgets
from mixfacts.columns import PRODUCT, TOUCHPOINT
from mixfacts.errors import ConfigurationError, ReconciliationError
from mixfacts.operators import allocation
from mixfacts.operators.budgets import sum_budget_by_year, refresh_budget
from mixfacts.operators.reconciliation import (
    compare_totals,
    reconcile,
    require_balanced,
)
from mixfacts.operators.sheets import parse_budget
from mixfacts.plans import queries
from tests.compare import assert_same_table, collect_sorted_rows
from tests.tables import make_input_df

RULES = Rules()
PULM = "detailing_pulm_sf"
OTHER = "detailing_excl_pulm_sf"


def make_facts(spark, *rows, **overrides):
    records = (
        {"product": p, "touchpoint": t, "value": value, **overrides}
        for p, t, value in rows
    )
    return make_input_df(spark, "competitor_tv", *records)


def make_budget(spark, *rows, grain="semester"):
    records = (
        {"product": p, "touchpoint": t, "total_spend": str(amount)}
        for p, t, amount in rows
    )
    return parse_budget(make_input_df(spark, f"budget_{grain}", *records), grain)


def allocate(facts, budget, rules=RULES):
    rates = allocation.semester_rates(allocation.execution_totals(facts), budget, rules)
    return allocation.price(facts, rates, rules)


CASES = {
    "pro rata": (
        [
            ("P3", "samples", 10),
            ("P3", "samples", 30),
            ("P3", "samples", None),
            ("P4", "tv", 5),
        ],
        [("P3", "samples", 1000)],
        [("P3", "samples", 250), ("P3", "samples", 750)],
    ),
    "both hierarchies": (
        [("AM", PULM, 10), ("AM", OTHER, 20), ("NP", "detailing", 30)],
        [("Resp", "detailing", 600)],
        [("AM", OTHER, 200), ("AM", PULM, 100), ("NP", "detailing", 300)],
    ),
    "parent and child budgets both apply": (
        [("AM", "tv", 10), ("NP", "tv", 30)],
        [("Resp", "tv", 400), ("AM", "tv", 50)],
        [("AM", "tv", 50), ("AM", "tv", 100), ("NP", "tv", 300)],
    ),
    "repeated and negative budgets each apply": (
        [("P3", "tv", 4), ("P3", "tv", 0)],
        [("P3", "tv", 8), ("P3", "tv", 8), ("P3", "tv", -2)],
        [("P3", "tv", amount) for amount in (-2, 0, 0, 0, 8, 8)],
    ),
    "activity on the wrong level dilutes the rate": (
        [("AM", "detailing", 10), ("AM", PULM, 30), ("Resp", "tv", 1), ("NP", "tv", 3)],
        [("AM", "detailing", 400), ("Resp", "tv", 8)],
        [("AM", PULM, 300), ("NP", "tv", 6)],
    ),
    "activity that adds up to zero gets no rate": (
        [("P3", "tv", 0), ("P4", "tv", 5), ("P4", "tv", -5)],
        [("P3", "tv", 100), ("P4", "tv", 100)],
        [],
    ),
}


@pytest.mark.parametrize(("facts", "budget", "expected"), CASES.values(), ids=CASES)
def test_semester_allocation(spark, facts, budget, expected):
    spend = allocate(make_facts(spark, *facts), make_budget(spark, *budget))
    assert collect_sorted_rows(spend, PRODUCT, TOUCHPOINT, "value") == expected


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (Rules(product_families={"All": ("P3", "P4")}), [("P3", 2), ("P4", 6)]),
        (Rules(product_families={}, subtactics={}, subtactic_products=()), []),
    ],
)
def test_hierarchies_are_configurable(spark, rules, expected):
    facts = make_facts(spark, ("P3", "tv", 1), ("P4", "tv", 3))
    spend = allocate(facts, make_budget(spark, ("All", "tv", 8)), rules)
    assert collect_sorted_rows(spend, PRODUCT, "value") == expected


def test_annual_budgets_ignore_hierarchies_and_pass_reconciliation_when_unallocated(
    spark,
):
    facts = make_facts(spark, ("AM", "tv", 10), ("AM", PULM, 5), day=date(2020, 3, 7))
    budget = make_budget(spark, ("Resp", "tv", 100), ("AM", PULM, 7), grain="year")
    rates = allocation.annual_rates(allocation.execution_totals(facts), budget)
    report = reconcile(budget, allocation.price(facts, rates, RULES), RULES)
    assert collect_sorted_rows(report, TOUCHPOINT, "status") == [
        ("detailing", "ok"),
        ("tv", "unallocated"),
    ]
    require_balanced(report, [2020])


def test_shortfall_raises_only_in_enforced_years(spark):
    facts = make_facts(spark, ("AM", "detailing", 10), ("AM", PULM, 30))
    budget = make_budget(spark, ("AM", "detailing", 400))
    yearly_budget = sum_budget_by_year(budget, make_budget(spark, grain="year"))
    report = reconcile(yearly_budget, allocate(facts, budget), RULES)
    assert collect_sorted_rows(report) == [
        (2021, "detailing", "Resp", 400, 300, "mismatch")
    ]
    require_balanced(report, [2020])
    require_balanced(report, [])
    with pytest.raises(ReconciliationError, match="detailing"):
        require_balanced(report, [2020, 2021])


def test_compare_totals_uses_rounding_instead_of_tolerance(spark):
    budget = make_budget(spark, ("P3", "tv", 100.4), ("P4", "tv", 100.49), grain="year")
    amounts = ("P3", "tv", 99.6), ("P4", "tv", 100.51), ("P5", "tv", 1)
    report = compare_totals(budget, make_facts(spark, *amounts, day=date(2020, 3, 7)))
    assert collect_sorted_rows(report, PRODUCT, "status") == [
        ("P3", "ok"),
        ("P4", "mismatch"),
        ("P5", "unbudgeted"),
    ]


def test_budget_on_rounding_boundary_reconciles_despite_float_error(spark):
    products = [f"P{number}" for number in range(20)]
    activity = (
        (product, "tv", value / 7) for product in products for value in range(1, 30)
    )
    facts = make_facts(spark, *activity)
    budget = make_budget(
        spark, *((name, "tv", 1000.5 + n) for n, name in enumerate(products))
    )
    yearly_budget = sum_budget_by_year(budget, make_budget(spark, grain="year"))
    require_balanced(reconcile(yearly_budget, allocate(facts, budget), RULES), [2021])


def test_billed_spend_replaces_planned_spend_only_in_refreshed_semesters(spark):
    def make_plan_row(semester, product):
        return {"semester": semester, "product": product, "touchpoint": "digital_video"}

    def make_billed_row(month, product, value):
        return {
            "unit": "spend",
            "day": date(2022, month, 1),
            "product": product,
            "value": value,
        }

    keys = [("H12022", "AM"), ("H22022", "AM"), ("H22022", "P3"), ("H22022", "Resp")]
    sheet = make_input_df(
        spark, "budget_semester", *(make_plan_row(*key) for key in keys)
    )
    bills = [(6, "AM", 70), (7, "AM", 80), (7, "P3", math.nan), (7, "P4", 5)]
    feed = make_input_df(
        spark, "digital_media", *(make_billed_row(*bill) for bill in bills)
    )
    refreshed = refresh_budget(parse_budget(sheet, "semester"), feed, RULES)
    assert collect_sorted_rows(
        refreshed, "semester", PRODUCT, "total_spend", "source"
    ) == [
        ("H12022", "AM", 100, "plan"),
        ("H22022", "AM", 80, "Cleaned data"),
        ("H22022", "P3", 0, "Cleaned data"),
        ("H22022", "Resp", 100, "plan"),
    ]
    assert_same_table(refresh_budget(refreshed, feed, RULES), refreshed)


def test_invalid_budget_rows_are_quarantined_unchanged(spark, model_of):
    model = model_of(
        budget_semester=[
            {"semester": " H12022 ", "total_spend": " -5.50"},
            {"semester": "h12022", "total_spend": " 12,500"},
            {"product": ""},
        ],
        budget_year=[{}, {"year": "FY20"}],
    )
    valid = queries.load_budgets(spark, model)
    assert collect_sorted_rows(valid, "period", "total_spend") == [
        ("2020", 100),
        ("H12022", -5.5),
    ]
    quarantined = read_published(spark, model.output, "quarantine/budget_semester")
    assert collect_sorted_rows(quarantined, "total_spend", "failing_columns") == [
        (" 12,500", ["semester", "total_spend"]),
        ("100", [PRODUCT]),
    ]


_AMOUNTS = st.lists(
    st.tuples(
        st.sampled_from(["AM", "NP", "Resp"]),
        st.sampled_from(["detailing", PULM, "tv"]),
        st.integers(-3, 40),
    ),
    min_size=6,
    max_size=14,
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(activity=_AMOUNTS, plan=_AMOUNTS)
def test_allocation_conserves_budget_and_is_scale_invariant(spark, activity, plan):
    facts = make_facts(spark, *activity)
    budget = make_budget(spark, *plan)
    spend = allocate(facts, budget).toArrow()
    unspent = find_unspent_budgets(
        allocation.execution_totals(facts), budget, RULES
    ).toArrow()
    accounted_total = sum(spend["value"].to_pylist()) + sum(
        unspent["stranded"].to_pylist()
    )
    assert accounted_total == pytest.approx(
        sum(amount for *_, amount in plan), abs=1e-9
    )

    scaled_facts = make_facts(spark, *((p, t, 12 * value) for p, t, value in activity))
    assert_same_table(allocate(scaled_facts.repartition(3), budget), spend)


def test_closing_a_year_leaves_semester_budgets_unchanged(spark, model_of):
    video = {"touchpoint": "digital_video"}
    model = model_of(
        Rules(refreshed_years=[2020]),
        digital_media=[
            {"unit": "spend", "day": date(2020, m, 1), "value": 7} for m in (1, 12)
        ],
        budget_year=[video, {**video, "year": "2021"}],
        budget_semester=[{**video, "semester": "H22020"}],
    )
    closed = queries.close_budget_periods(spark, model, [2020])
    assert collect_sorted_rows(
        closed, "period", "source", "planned_spend", "total_spend"
    ) == [
        ("2020", "Cleaned data", 100, 14),
        ("2021", None, 100, 100),
        ("H22020", "plan", 100, 100),
    ]
    assert collect_sorted_rows(model.annual_budget, "year", "total_spend") == [
        (2020, 14),
        (2021, 100),
    ]
    with pytest.raises(ConfigurationError, match="FY20"):
        queries.close_budget_periods(spark, model, ["FY20"])
