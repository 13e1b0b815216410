"""Scale feeds with partial market coverage up to the level of the trusted sales feed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide, when

from mixfacts.columns import DATE, PRESCRIBER_KEYS, SALES_MEASURES
from mixfacts.errors import CalibrationError
from mixfacts.operators.frames import union_all, sum_by
from mixfacts.operators.joins import sample_key_counts
from mixfacts.operators.sales import is_new_channel
from mixfacts.reporting import format_fields, logger
from mixfacts.rules import Rules

_VOLUME_COLUMNS = ("funnel_volume", "sell_out_volume")


def filter_calibration_rows(sales: DataFrame, rules: Rules) -> DataFrame:
    """Filter sales to new prescriptions within the calibration window."""
    return sales.filter(_is_calibration_row(rules))


def union_feed_volumes(sell_out: DataFrame, funnel: DataFrame) -> DataFrame:
    """Union both feeds, keeping each feed's volume in a column named after it.

    This uses a union rather than a join, so it also works on two streaming DataFrames.
    """
    feeds = zip(_VOLUME_COLUMNS, (funnel, sell_out))
    return union_all(df.withColumnRenamed("volume", name) for name, df in feeds)


def compare_volumes(
    sell_out: DataFrame, funnel: DataFrame, *keys: Column | str
) -> DataFrame:
    """Return both feeds' volumes and their ratio per key, or a single row if no keys are given."""
    return compute_volume_ratio(union_feed_volumes(sell_out, funnel), *keys)


def compute_volume_ratio(volumes: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum both volume columns by key and add the funnel-to-sell-out ratio as ``factor``."""
    return sum_by(volumes, keys, *_VOLUME_COLUMNS).withColumn(
        "factor", try_divide(*_VOLUME_COLUMNS)
    )


def sample_key_counts_with_volumes(
    sell_out: DataFrame, funnel: DataFrame, rules: Rules
) -> DataFrame:
    """Sample prescriber key counts across both feeds, along with their calibration volumes.

    Applying `compute_volume_ratio` to the result is equivalent to `measure_coverage`.
    """
    masked_volumes = {
        name: when(_is_calibration_row(rules), col(name)) for name in _VOLUME_COLUMNS
    }
    sales = union_feed_volumes(sell_out, funnel).withColumns(masked_volumes)
    return sample_key_counts(
        sales.select(*PRESCRIBER_KEYS, *_VOLUME_COLUMNS),
        PRESCRIBER_KEYS,
        *_VOLUME_COLUMNS,
    )


def measure_coverage(sell_out: DataFrame, funnel: DataFrame, rules: Rules) -> DataFrame:
    """Return one row whose ``factor`` is the funnel's coverage of trusted new prescriptions."""
    return compare_volumes(
        filter_calibration_rows(sell_out, rules), filter_calibration_rows(funnel, rules)
    )


def require_valid_factor(coverage: DataFrame) -> float:
    """Log and return the calibration factor.

    Raise `CalibrationError` if it is null, zero or non-finite, since dividing by it would corrupt
    the feeds.
    """
    row = coverage.first()
    if not row.factor or not math.isfinite(row.factor):
        raise CalibrationError(f"cannot calibrate: {format_fields(row.asDict())}")
    logger.info("calibration: %s", format_fields(row.asDict()))
    return row.factor


def rescale(
    df: DataFrame,
    factor: float,
    where: Column | None = None,
    measures: Sequence[str] = SALES_MEASURES,
) -> DataFrame:
    """Divide ``measures`` by ``factor`` in rows matching ``where``, skipping missing columns."""
    divisor = lit(factor) if where is None else when(where, factor).otherwise(1.0)
    return df.withColumns({m: col(m) / divisor for m in measures if m in df.columns})


def _is_calibration_row(rules: Rules) -> Column:
    in_window = col(DATE).between(rules.calibration_start, rules.calibration_end)
    return is_new_channel(rules) & in_window
