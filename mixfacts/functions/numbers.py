"""Arithmetic on measures, treating both null and NaN as missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnan,
    lit,
    nanvl,
    raise_error,
    rint,
    trim,
    when,
    zeroifnull,
)

DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def nan_to_null(measure: Column | str) -> Column:
    """Replace NaN with null so that sums skip it and comparisons never match it."""
    return nanvl(measure, lit(None))


def sanitize_model_input(measure: str) -> Column:
    """Replace missing values with 0, and fail the job on values too large to square safely."""
    value = zeroifnull(nan_to_null(measure))
    message = concat(
        lit(f"no model can be fitted to a {measure} of "), value.cast("string")
    )
    return when(F.abs(value) < 1e100, value).otherwise(raise_error(message))


def total(measure: Column | str, where: Column | None = None) -> Column:
    """Sum the non-missing values in rows matching ``where``, returning 0 if there are none."""
    value = nan_to_null(measure)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0.0))


def is_positive(measure: str) -> Column:
    """Return whether the measure is positive, excluding NaN, which Spark ranks above any number."""
    return (col(measure) > 0) & ~isnan(measure)


def round_half_even(measure: Column | str) -> Column:
    """Round to the nearest integer, ties to even. Adding zero normalizes -0.0 to 0.0."""
    return rint(measure) + 0.0


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regex. A trailing newline fails the match."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal string, ignoring surrounding spaces. Return null for any other text."""
    trimmed = trim(text)
    return when(matches_pattern(trimmed, DECIMAL_PATTERN), trimmed.try_cast("double"))
