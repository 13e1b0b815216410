"""Tests that the table comparison helper used by the other tests detects differences."""

import math

import pyarrow as pa
import pytest

from tests.compare import assert_same_table

CODES = ["a", "a", "b", None]
AMOUNTS = [1.0, 1.0, None, 0.3]


def table(codes=CODES, amounts=AMOUNTS, name="amount"):
    return pa.table({"code": codes, name: amounts})


def test_ignores_row_order_and_floating_point_error():
    assert_same_table(table(), table(CODES[::-1], [0.1 + 0.2, None, 1.0, 1.0]))


@pytest.mark.parametrize(
    "other",
    [
        table(codes=["a", "b", "b", None]),
        table(codes=["a", "a", "b", ""]),
        table(amounts=[1.0, 1.0, math.nan, 0.3]),
        table(amounts=[1.0, 1.0, 0.0, 0.3]),
        table(amounts=[1.0, 1.000001, None, 0.3]),
        table(amounts=pa.array(AMOUNTS, pa.float32())),
        table(name="value"),
        table().slice(1),
    ],
)
def test_detects_value_schema_and_row_count_differences(other):
    with pytest.raises(AssertionError):
        assert_same_table(table(), other)
