"""Helpers for comparing results regardless of row order, with a tolerance for float summation."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mixfacts.sources.schemas import SCHEMAS


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    """Run a statement in DuckDB over the input tables in a folder."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return conn.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorting by float columns last to tolerate rounding error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(list(columns)) if columns else table
    column_order = _column_sort_order(table)

    def row_sort_key(row: tuple) -> list[tuple]:
        return [_sort_key(row[index]) for index in column_order]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=row_sort_key
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sort_keys = [
        (actual.column_names[index], "ascending")
        for index in _column_sort_order(actual)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    matches = np.logical_and.reduce(
        [_equality_mask(*pair) for pair in zip(actual.columns, expected.columns)]
    )
    actual_row, expected_row = (
        t.take(np.flatnonzero(~matches)[:1]).to_pylist() for t in (actual, expected)
    )
    assert matches.all(), f"first difference: {actual_row} != {expected_row}"


def _column_sort_order(table: pa.Table) -> list[int]:
    return sorted(range(table.num_columns), key=lambda i: table[i].type == pa.float64())


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)


def _equality_mask(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if actual.type == pa.float64():
        arrays = actual.to_numpy(), expected.to_numpy()
        return nulls_match & np.isclose(*arrays, rtol=1e-9, atol=1e-9, equal_nan=True)
    return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()
