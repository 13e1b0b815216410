"""Compute each streaming table's micro-batch increment and merge it with the stored data."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, when

from mixfacts.columns import (
    ACTIVITY_DETAIL,
    ACTIVITY_KEYS,
    CHANNEL,
    DATE,
    FIELD_RECORD,
    GEO,
    LOADED_AT,
    MARKET_KEYS,
    PRESCRIBER_KEYS,
    SALES_KEYS,
    SALES_MEASURES,
)
from mixfacts.functions.numbers import parse_decimal, total
from mixfacts.operators import feeds, sales
from mixfacts.operators.frames import (
    Measures,
    all_not_null,
    combine,
    rename_for_report,
    union_all,
)
from mixfacts.operators.geography import (
    attach_links,
    with_region_flag,
    map_to_regions,
    filter_with_region,
)
from mixfacts.operators.joins import join_lookup
from mixfacts.rules import Rules

FIELD_MEASURES: Measures = {"value": total, "records": F.sum}
RATING_MEASURES: Measures = {"value": total, "airings": F.sum, "last_loaded_on": F.max}
UNMATCHED_MEASURES: Measures = {
    "row_count": F.sum,
    "volume": total,
    "first_period": F.min,
    "last_period": F.max,
}
UNROUNDED_COLUMNS = {measure: f"unrounded_{measure}" for measure in SALES_MEASURES}


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate field-force records, emitting each in the first micro-batch that contains it.

    ``dropDuplicates`` shuffles every copy of a record to one task without partial aggregation, so
    each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    records_df = feeds.normalize_records(stream_df).select(*FIELD_RECORD)
    return records_df.mapInArrow(
        deduplicate_batches, records_df.schema
    ).dropDuplicates()


def sum_field_activity(
    records_df: DataFrame, lookup_df: DataFrame, rules: Rules
) -> DataFrame:
    """Sum and count deduplicated field-force records by region and week."""
    regional_df = map_to_regions(feeds.truncate_to_week(records_df, rules), lookup_df)
    measures_df = regional_df.select(*ACTIVITY_KEYS, "value", lit(1).alias("records"))
    return combine(measures_df, FIELD_MEASURES)


def sum_unrounded_sales(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Aggregate sales by region into the streaming table's unrounded columns."""
    regional_df = sales.sum_regional_sales(df, lookup_df).withColumnsRenamed(
        UNROUNDED_COLUMNS
    )
    return regional_df.withColumn("derived", lit(False))


def get_affected_sales(stored_df: DataFrame, increment_df: DataFrame) -> DataFrame:
    """Return stored rows that match the increment on every sales key except channel."""
    return stored_df.join(
        increment_df, [key for key in SALES_KEYS if key != CHANNEL], "semi"
    )


def merge_sales(df: DataFrame, rules: Rules) -> DataFrame:
    """Sum the unrounded stored and new sales, then round them and recompute the total channel.

    Rounding each batch separately would lose precision: two values of 0.5 would sum to 0.
    """
    base_df = df.filter("NOT derived").select(
        *SALES_KEYS, "derived", *UNROUNDED_COLUMNS.values()
    )
    sums_df = combine(base_df, dict.fromkeys(UNROUNDED_COLUMNS.values(), total))
    sales_df = sums_df.withColumns(
        {measure: col(name) for measure, name in UNROUNDED_COLUMNS.items()}
    )
    rounded_df = sales.round_new_prescriptions(sales_df, rules)
    totals_df = sales.total_channel(
        rounded_df.select(*SALES_KEYS, *SALES_MEASURES), rules
    )
    return union_all([rounded_df, totals_df.withColumn("derived", lit(True))])


def sum_regional_ratings(
    tv_df: DataFrame, links_df: DataFrame, rules: Rules
) -> DataFrame:
    """Aggregate audience-weighted rating points and airing counts by region."""
    airings_df = feeds.with_market(feeds.filter_valid_airings(tv_df, rules)).select(
        "market",
        *ACTIVITY_DETAIL,
        "value",
        lit(1).alias("airings"),
        to_date(LOADED_AT).alias("last_loaded_on"),
    )
    weighted_df = attach_links(airings_df, links_df, RATING_MEASURES).withColumns(
        {
            "value": col("value") * col("weight"),
            "airings": col("airings") * col("links"),
        }
    )
    valid_df = weighted_df.filter(all_not_null(*ACTIVITY_KEYS))
    return combine(valid_df.select(*ACTIVITY_KEYS, *RATING_MEASURES), RATING_MEASURES)


def get_unmatched_airings(
    tv_df: DataFrame, links_df: DataFrame, rules: Rules
) -> DataFrame:
    """Return the original rating rows that map to no region, with a ``reason`` column."""
    ratings_df = tv_df.filter(feeds.is_rating(rules)).withColumn(
        "market", parse_decimal(GEO)
    )
    lookup_df = (
        filter_with_region(links_df)
        .select(*MARKET_KEYS, lit(True).alias("linked"))
        .distinct()
    )
    reason = (
        when(feeds.has_invalid_market(), "unreadable_market")
        .when(col("linked").isNull(), "no_region")
        .when(~all_not_null(*ACTIVITY_DETAIL), "null_key")
    )
    flagged_df = join_lookup(ratings_df, lookup_df, MARKET_KEYS).withColumn(
        "reason", reason
    )
    return flagged_df.filter(all_not_null("reason")).select(*tv_df.columns, "reason")


def sum_unmatched_sales(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Aggregate sales that map to no region by prescriber and product, with a ``reason`` column."""
    measures_df = df.select(
        *PRESCRIBER_KEYS,
        lit(1).alias("row_count"),
        "volume",
        col(DATE).alias("first_period"),
        col(DATE).alias("last_period"),
    )
    reason = when(col("has_region").isNull(), "not_in_map").otherwise("null_region")
    unmatched_df = (
        with_region_flag(measures_df, lookup_df, PRESCRIBER_KEYS, UNMATCHED_MEASURES)
        .filter("has_region IS NOT TRUE")
        .select(*PRESCRIBER_KEYS, reason.alias("reason"), *UNMATCHED_MEASURES)
    )
    return combine(rename_for_report(unmatched_df), UNMATCHED_MEASURES)
