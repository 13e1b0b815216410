"""Helpers for logging report DataFrames."""

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger("mixfacts")


def log_report(title: str, report: DataFrame, level: int = logging.INFO) -> None:
    """Log one line per report row, fetching one partition at a time."""
    if logger.isEnabledFor(level):
        for row in report.toLocalIterator():
            logger.log(level, "%s: %s", title, format_fields(row.asDict()))


def format_fields(fields: dict[str, object]) -> str:
    """Format fields as comma-separated ``name=value`` pairs."""
    return ", ".join(f"{name}={value!r}" for name, value in fields.items())
