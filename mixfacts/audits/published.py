"""Data quality checks on the two published fact tables, run before a response model reads them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from mixfacts.columns import DATE, GEO, PRODUCT, SALES_MEASURES
from mixfacts.functions.numbers import nan_to_null
from mixfacts.functions.periods import week_start
from mixfacts.operators.frames import all_not_null
from mixfacts.operators.joins import join_lookup
from mixfacts.rules import Rules
from mixfacts.sources.scratch import stage

CHECKS = (
    "null_key",
    "missing_value",
    "repeated_key",
    "unknown_region",
    "off_week",
    "no_counterpart",
)

_CELL_KEYS = (GEO, PRODUCT, "week")


def find_failing_rows(
    facts: DataFrame, other: DataFrame, regions: DataFrame, rules: Rules
) -> DataFrame:
    """Return the fact rows that fail any check, with the check names in ``failed_checks``.

    ``other`` is the other fact table, which should have rows for the same region, product and week.
    ``regions`` holds the known geo codes. Extra dimensions may be null, as they are in total rows.
    """
    keys = [name for name in facts.columns if name not in SALES_MEASURES]
    week = week_start(DATE, rules.week_anchor)
    with_week = facts.withColumn("week", week)

    def flag_matches(
        df: DataFrame, flag: str, reference: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        lookup = stage(
            reference.select(*join_keys).distinct().withColumn(flag, lit(True))
        )
        return join_lookup(df, lookup, join_keys, census=with_week)

    flagged = flag_matches(
        with_week, "repeated", facts.groupBy(*keys).count().filter("count > 1"), keys
    )
    flagged = flag_matches(flagged, "known", regions, [GEO])
    flagged = flag_matches(
        flagged,
        "paired",
        other.withColumn("week", week).dropna(subset=_CELL_KEYS),
        _CELL_KEYS,
    )
    failure_conditions = (
        ~all_not_null(*(key for key in keys if key not in rules.dimensions)),
        nan_to_null("value").isNull(),
        col("repeated"),
        col(GEO).isNotNull() & col("known").isNull(),
        col(DATE) != col("week"),
        col("paired").isNull(),
    )
    check_names = array(
        *(
            when(failed, name)
            for name, failed in zip(CHECKS, failure_conditions, strict=True)
        )
    )
    checked = flagged.select(
        *facts.columns, array_compact(check_names).alias("failed_checks")
    )
    return checked.filter(size("failed_checks") > 0)


def summarize_findings(findings: DataFrame, row_count: int) -> DataFrame:
    """Return one summary row per check, passed or failed, for a table of ``row_count`` rows."""

    def summarize_check(check: str) -> Column:
        failed = array_contains("failed_checks", check)
        return struct(
            lit(check).alias("check_name"),
            lit(row_count).cast("long").alias("row_count"),
            count_if(failed).alias("failed_rows"),
            F.min(when(failed, col(DATE))).alias("first_period"),
            F.max(when(failed, col(DATE))).alias("last_period"),
        )

    return findings.agg(array(*map(summarize_check, CHECKS)).alias("checks")).select(
        inline("checks")
    )
