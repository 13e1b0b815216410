import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from mixfacts.functions.linear import ridge_coefficients
from mixfacts.functions.numbers import (
    is_positive,
    parse_decimal,
    round_half_even,
    total,
)
from mixfacts.functions.periods import (
    count_days_in_semester,
    in_semester,
    semester_label,
    semester_year,
    week_start,
)
from tests.tables import make_df


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_week_start_returns_anchor_day_on_or_before_date(spark):
    days = [date(2022, 7, 1), date(2022, 7, 2), date(2021, 1, 1), None]
    saturdays = [date(2022, 6, 25), date(2022, 7, 2), date(2020, 12, 26), None]
    assert evaluate(spark, "date", days, week_start("x", "Sat")) == saturdays
    assert evaluate(spark, "date", days[:1], week_start("x", "Mon")) == [
        date(2022, 6, 27)
    ]


def test_semester_boundary_is_between_june_and_july(spark):
    days = [
        date(2022, 6, 30),
        date(2022, 7, 1),
        date(2022, 12, 31),
        date(2023, 1, 1),
        None,
    ]
    labels = ["H12022", "H22022", "H22022", "H12023", None]
    assert evaluate(spark, "date", days, semester_label("x")) == labels
    assert evaluate(spark, "string", labels, semester_year("x")) == [
        2022,
        2022,
        2022,
        2023,
        None,
    ]
    for label in ("H12022", "H22022"):
        actual = evaluate(spark, "date", days[:4], in_semester(col("x"), label))
        assert actual == [day_label == label for day_label in labels[:4]]


def test_rounds_half_to_even_without_negative_zero(spark):
    rounded = evaluate(
        spark, "double", [0.5, 1.5, 2.5, -2.5, None, -0.4], round_half_even("x")
    )
    assert rounded == [0, 2, 2, -2, None, 0]
    assert math.copysign(1, rounded[-1]) == 1


def test_total_treats_null_and_nan_as_zero(spark):
    assert evaluate(spark, "double", [1.0, math.nan, None], total("x")) == [1]
    assert evaluate(spark, "double", [None, math.nan], total("x")) == [0]
    assert evaluate(spark, "double", [], total("x")) == [0]


def test_nan_is_not_positive(spark):
    assert evaluate(spark, "double", [1.0, 0.0, math.nan], is_positive("x")) == [
        True,
        False,
        False,
    ]


def test_parse_decimal_accepts_only_plain_decimals(spark):
    valid_cases = {"1001": 1001, " 01001 ": 1001, "1001.0": 1001, "-2.50": -2.5}
    invalid_inputs = [
        "",
        "1e5",
        "12,500",
        "NaN",
        "+1",
        ".5",
        "5.",
        "1\n",
        "\t1",
        "1d",
        "١",
        None,
    ]
    actual = evaluate(
        spark, "string", [*valid_cases, *invalid_inputs], parse_decimal("x")
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


@pytest.mark.parametrize("first", [date(2022, 7, 2), date(1969, 7, 5)])
def test_counts_distinct_days_in_longest_semester(spark, first):
    days = [first + timedelta(offset) for offset in range(27 * 7)]
    assert evaluate(spark, "date", days + days[::3], count_days_in_semester("x")) == [
        len(days)
    ]


def test_ridge_coefficients_solve_the_penalized_normal_equations(spark):
    data = np.random.default_rng(1).normal(size=(30, 4))
    gram_matrix = data.T @ data
    penalties = [0.0, 1.0, 5.0]
    expected = np.linalg.solve(
        gram_matrix[:3, :3] + np.diag(penalties), gram_matrix[:3, 3]
    )
    coefficients_col = ridge_coefficients(col("x"), penalties)
    (actual,) = evaluate(
        spark, "array<array<double>>", [gram_matrix.tolist()], coefficients_col
    )
    assert actual == pytest.approx(expected)
