"""Row-count reconciliation between the raw activity feeds and the regional facts.

Each row is assigned the first matching outcome (the ``fate`` column), in the order listed below.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from mixfacts.columns import (
    ACTIVITY_DETAIL,
    FEED_KEYS,
    FIELD_RECORD,
    LOADED_AT,
    MARKET_KEYS,
    PRESCRIBER_KEYS,
)
from mixfacts.functions.numbers import nan_to_null
from mixfacts.operators import feeds
from mixfacts.operators.frames import all_not_null, combine, union_all, sum_by
from mixfacts.operators.geography import with_region_flag
from mixfacts.rules import Rules
from mixfacts.sources.schemas import MARKET_TABLES, PRESCRIBER_TABLES

DUPLICATE = "duplicate"
NOT_EXECUTION = "not_execution"
NO_REGION = "no_region"
NULL_KEY = "null_key"
USED = "used"


def count_rows_by_outcome(
    tables: Mapping[str, DataFrame], lookup: DataFrame, links: DataFrame, rules: Rules
) -> DataFrame:
    """Count rows and missing values by feed and outcome; row counts sum to the feed's raw total."""

    def select_audit_columns(table: str, keys: tuple[str, ...]) -> DataFrame:
        df = feeds.with_feed_labels(
            _with_pre_mapping_outcome(tables[table], table, rules), table
        )
        return (feeds.with_market(df) if table in MARKET_TABLES else df).select(
            "feed",
            *keys,
            "early_fate",
            all_not_null(*ACTIVITY_DETAIL).alias("complete"),
            nan_to_null("value").isNull().alias("missing"),
            "row_count",
        )

    def flag_mapped_rows(
        table_names: tuple[str, ...], region_map: DataFrame, keys: tuple[str, ...]
    ) -> DataFrame:
        df = union_all(select_audit_columns(name, keys) for name in table_names)
        return with_region_flag(df, region_map, keys, {"row_count": F.sum})

    prescriber_rows = flag_mapped_rows(PRESCRIBER_TABLES, lookup, PRESCRIBER_KEYS)
    market_rows = flag_mapped_rows(MARKET_TABLES, links, MARKET_KEYS)
    post_mapping_outcome = when(expr("has_region IS NOT TRUE"), NO_REGION).when(
        col("complete"), USED
    )
    return (
        union_all([prescriber_rows, market_rows])
        .groupBy(
            "feed",
            coalesce("early_fate", post_mapping_outcome.otherwise(NULL_KEY)).alias(
                "fate"
            ),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(col("row_count") * col("missing").cast("int")).alias(
                "missing_values"
            ),
        )
    )


def summarize_feed_units(
    tables: Mapping[str, DataFrame], lookup: DataFrame, rules: Rules
) -> DataFrame:
    """List the units that determine each feed's unit rule, with raw row count and first load date.

    Scans only keys, units and load timestamps, so the rules can be validated before a full run.
    """
    measures = {"row_count": F.sum, "first_loaded_on": F.min}
    measure_cols = lit(1).alias("row_count"), to_date(LOADED_AT).alias(
        "first_loaded_on"
    )
    rule_inputs = {
        **tables,
        "field_activity": tables["field_activity"].drop("feed"),
        "tv_ratings": tables["tv_ratings"].filter(feeds.is_rating(rules)),
        "digital_media": tables["digital_media"].filter(~feeds.is_spend(rules)),
    }

    def select_units(table_names: tuple[str, ...], *keys: str) -> DataFrame:
        labelled = (
            feeds.with_feed_labels(rule_inputs[name], name) for name in table_names
        )
        return union_all(
            df.select(*FEED_KEYS, "unit", *keys, *measure_cols) for df in labelled
        )

    prescriber_units = select_units(PRESCRIBER_TABLES, *PRESCRIBER_KEYS)
    matched = with_region_flag(
        prescriber_units, lookup, PRESCRIBER_KEYS, measures
    ).filter("has_region")
    is_market_feed = col("table_name").isin(*MARKET_TABLES).alias("by_market")
    all_units = union_all([matched, select_units(MARKET_TABLES)])
    return combine(
        all_units.select(*FEED_KEYS, is_market_feed, "unit", *measures), measures
    )


def with_unit_impact(
    units: DataFrame, regional_activity: DataFrame, rules: Rules
) -> DataFrame:
    """Flag units that prevent halving (``bars_halving``) and add their regional activity totals."""
    keys = [*FEED_KEYS, "unit"]
    impact_cols = {
        "bars_halving": coalesce(~col("unit").isin(*rules.split_units), lit(True)),
        "regional_value": zeroifnull("value"),
    }
    joined = units.join(sum_by(regional_activity, keys, "value"), keys, "left")
    return joined.withColumns(impact_cols).drop("value")


def _with_pre_mapping_outcome(df: DataFrame, table: str, rules: Rules) -> DataFrame:
    """Add ``row_count`` and any outcome that can be determined before region mapping."""
    if table == "field_activity":
        return _split_duplicates(df)
    outcome = lit(None).cast("string")
    if table == "tv_ratings":
        outcome = when(~feeds.is_rating(rules), NOT_EXECUTION)
        outcome = outcome.when(feeds.has_invalid_market(), NO_REGION)
    elif table == "digital_media":
        outcome = when(feeds.is_spend(rules), NOT_EXECUTION)
    return df.withColumns({"early_fate": outcome, "row_count": lit(1).cast("long")})


def _split_duplicates(field_activity: DataFrame) -> DataFrame:
    """Return one row per distinct record, plus one row counting its duplicates, if any."""

    def outcome_struct(outcome: str | None, count: Column) -> Column:
        return struct(lit(outcome).alias("early_fate"), count.alias("row_count"))

    outcomes = array(
        outcome_struct(None, lit(1)), outcome_struct(DUPLICATE, col("count") - 1)
    )
    record_counts = (
        feeds.normalize_records(field_activity).groupBy(*FIELD_RECORD).count()
    )
    return record_counts.select(*FIELD_RECORD, inline(outcomes)).filter("row_count > 0")
