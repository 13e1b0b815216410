"""Prepare raw activity feeds for mapping to regions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from mixfacts.columns import DATE, GEO, LOADED_AT, PRESCRIBER_KEYS
from mixfacts.functions.numbers import nan_to_null, parse_decimal
from mixfacts.functions.periods import week_start
from mixfacts.operators.joins import JOIN_KEY, deduplicate_for_join
from mixfacts.rules import Rules
from mixfacts.sources.schemas import MARKET_TABLES, SCHEMAS


def normalize_records(field_activity: DataFrame) -> DataFrame:
    """Normalize NaN to null and -0.0 to 0.0, so duplicate records are bitwise equal."""
    return field_activity.withColumn("value", nan_to_null("value") + 0.0)


def deduplicate_records(
    field_activity: DataFrame, salts: DataFrame | None = None
) -> DataFrame:
    """Deduplicate field-force records within and across feeds.

    All columns except the feed and load time are compared, including those not in the schema. If
    prescriber ``salts`` are given, the output is partitioned for the join to a large prescriber map.
    """
    records = normalize_records(field_activity).drop("feed", LOADED_AT)
    if salts is None:
        return records.distinct()
    return deduplicate_for_join(records, PRESCRIBER_KEYS, salts)


def truncate_to_week(df: DataFrame, rules: Rules) -> DataFrame:
    """Truncate each date to the first day of its reporting week."""
    return df.withColumn(DATE, week_start(DATE, rules.week_anchor))


def consolidate_field_activity(
    field_activity: DataFrame, rules: Rules, salts: DataFrame | None = None
) -> DataFrame:
    """Deduplicate field-force records and truncate their dates to the week.

    Deduplication runs first because otherwise identical contacts on different days of a week
    are separate contacts, not duplicates.
    """
    return truncate_to_week(deduplicate_records(field_activity, salts), rules)


def is_spend(rules: Rules) -> Column:
    """Return a predicate for billed spend. Its negation selects execution, including null units."""
    return col("unit").eqNullSafe(rules.spend_unit)


def is_rating(rules: Rules) -> Column:
    """Return a predicate for rating points, the only TV unit that counts as execution."""
    return col("unit").eqNullSafe(rules.rating_unit)


def has_invalid_market() -> Column:
    """Return a predicate for non-null, non-numeric market codes, which match no market."""
    return col(GEO).isNotNull() & parse_decimal(GEO).isNull()


def with_market(df: DataFrame) -> DataFrame:
    """Replace the string or numeric geo code with a numeric ``market`` that is never NaN."""
    is_string = dict(df.dtypes)[GEO] == "string"
    return df.withColumn(
        "market", parse_decimal(GEO) if is_string else nan_to_null(GEO)
    ).drop(GEO)


def filter_valid_airings(tv_ratings: DataFrame, rules: Rules) -> DataFrame:
    """Return the rating rows whose market code is numeric or null."""
    return tv_ratings.filter(is_rating(rules) & ~has_invalid_market())


def filter_invalid_airings(tv_ratings: DataFrame, rules: Rules) -> DataFrame:
    """Return the rating rows rejected for having a non-numeric market code."""
    return tv_ratings.filter(is_rating(rules) & has_invalid_market())


def with_feed_labels(df: DataFrame, table_name: str) -> DataFrame:
    """Label rows with their table name, also using it as ``feed`` if that column is missing."""
    label_cols = ["table_name"] if "feed" in df.columns else ["table_name", "feed"]
    return df.withColumns({column: lit(table_name) for column in label_cols})


def select_modelled_columns(df: DataFrame, table_name: str, rules: Rules) -> DataFrame:
    """Keep only the table's schema columns, the extra dimensions and the join key."""
    unused_cols = set(df.columns).difference(
        SCHEMAS[table_name].names, rules.dimensions, [JOIN_KEY]
    )
    return df.drop(*unused_cols) if unused_cols else df


def get_execution_rows(
    df: DataFrame, table_name: str, rules: Rules, salts: DataFrame | None = None
) -> DataFrame:
    """Return the execution rows of the given activity table, labelled with their feed."""
    if table_name == "field_activity":
        df = consolidate_field_activity(df, rules, salts)
    df = select_modelled_columns(df, table_name, rules)
    if table_name == "tv_ratings":
        df = filter_valid_airings(df, rules)
    elif table_name == "digital_media":
        df = df.filter(~is_spend(rules))
    return with_feed_labels(
        with_market(df) if table_name in MARKET_TABLES else df, table_name
    )
