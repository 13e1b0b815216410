"""Validate and parse the manually maintained budget sheets.

``grain`` is ``"semester"`` or ``"year"`` and names the sheet's period column. Leading and trailing
spaces are trimmed from periods and amounts; codes are used exactly as written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    trim,
    when,
)

from mixfacts.columns import PRODUCT, TOUCHPOINT
from mixfacts.functions.numbers import DECIMAL_PATTERN, matches_pattern, parse_decimal
from mixfacts.rules import SEMESTER_PATTERN

_COLUMN_PATTERNS = {
    "semester": SEMESTER_PATTERN,
    "year": "[0-9]{4}",
    "total_spend": DECIMAL_PATTERN,
}
MISSING, MALFORMED = "missing", "malformed"


def filter_valid_rows(sheet: DataFrame, grain: str) -> DataFrame:
    """Return the rows that pass validation, with the period trimmed and the amount parsed."""
    valid = sheet.filter(coalesce(*_validation_errors(grain).values()).isNull())
    return valid.withColumns(
        {grain: trim(grain), "total_spend": parse_decimal("total_spend")}
    )


def parse_budget(sheet: DataFrame, grain: str) -> DataFrame:
    """Return the valid budget rows, casting a yearly period to an integer for joins to facts."""
    budget = filter_valid_rows(sheet, grain)
    return (
        budget.withColumn("year", col("year").try_cast("int"))
        if grain == "year"
        else budget
    )


def filter_invalid_rows(sheet: DataFrame, grain: str) -> DataFrame:
    """Return the rows that fail validation, unchanged except for an added ``failing_columns``."""
    failing_cols = (
        when(error.isNotNull(), name)
        for name, error in _validation_errors(grain).items()
    )
    validated = sheet.withColumn("failing_columns", array_compact(array(*failing_cols)))
    return validated.filter(size("failing_columns") > 0)


def count_validation_errors(sheet: DataFrame, grain: str) -> DataFrame:
    """Count the missing and malformed values in each validated column."""
    counts = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(error == MISSING).alias("missing_count"),
            count_if(error == MALFORMED).alias("malformed_count"),
        )
        for name, error in _validation_errors(grain).items()
    )
    return sheet.agg(array(*counts).alias("counts")).select(inline("counts"))


def _validation_errors(grain: str) -> dict[str, Column]:
    return {
        name: _validation_error(name)
        for name in (grain, PRODUCT, TOUCHPOINT, "total_spend")
    }


def _validation_error(name: str) -> Column:
    """Return an expression for the column's validation error, which is null for valid values."""
    pattern = _COLUMN_PATTERNS.get(name)
    value = trim(name) if pattern else col(name)
    error = when(value.isNull() | (value == ""), MISSING)
    return error.when(~matches_pattern(value, pattern), MALFORMED) if pattern else error
