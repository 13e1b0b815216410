"""Column functions for reporting weeks and budget semesters."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    date_add,
    date_sub,
    datediff,
    expr,
    lit,
    month,
    next_day,
    sequence,
    substring,
    transform,
    when,
)

# The weeks that start in one semester span at most 189 days, which fit in three 64-bit words.
_BITMAP_WORDS_PER_SEMESTER = 3


def week_start(day: Column | str, anchor: str) -> Column:
    """Return the latest ``anchor`` weekday on or before ``day``."""
    return next_day(date_sub(day, 7), anchor)


def weeks_between(start_date: Column, end_date: Column) -> Column:
    """Return an array of dates from ``start_date`` through ``end_date`` in seven-day steps."""
    day_offsets = sequence(lit(0), datediff(end_date, start_date), lit(7))
    return transform(day_offsets, lambda offset: date_add(start_date, offset))


def semester_label(day: Column | str) -> Column:
    """Return ``H1`` (January to June) or ``H2``, followed by the year.

    Labels do not sort chronologically.
    """
    half = when(month(day) <= 6, "H1").otherwise("H2")
    return concat(half, F.year(day).cast("string"))


def semester_year(label: Column | str) -> Column:
    """Extract the year from a well-formed semester label as an integer."""
    return substring(label, -4, 4).cast("int")


def semesters_of(year: Column) -> Column:
    """Return an array of the year's two semester labels."""
    return array(*(concat(lit(half), year.cast("string")) for half in ("H1", "H2")))


def in_semester(day: Column, label: str) -> Column:
    """Check whether ``day`` is in the semester, using a date range to allow predicate pushdown."""
    year = int(label[2:])
    if label.startswith("H1"):
        return day.between(date(year, 1, 1), date(year, 6, 30))
    return day.between(date(year, 7, 1), date(year, 12, 31))


def in_period(day: Column, label: str) -> Column:
    """Like `in_semester`, but also accept a year as the label."""
    if label.isdecimal():
        return day.between(date(int(label), 1, 1), date(int(label), 12, 31))
    return in_semester(day, label)


def count_days_in_semester(date_col: str) -> Column:
    """Return the exact distinct day count for a group whose weeks all start in one semester.

    Each day sets one bit in a bitmap, which allows partial aggregation before the shuffle;
    ``count_distinct`` would need an extra shuffle.
    """
    bit_index = f"pmod(unix_date(`{date_col}`), {64 * _BITMAP_WORDS_PER_SEMESTER})"
    bit_counts = (
        f"bit_count(bit_or(if({bit_index} div 64 = {word}, shiftleft(1L, {bit_index} % 64), 0L)))"
        for word in range(_BITMAP_WORDS_PER_SEMESTER)
    )
    return expr(" + ".join(bit_counts))
