"""Map rows to regions using either the prescriber map or the market bridge table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from mixfacts.columns import (
    CROSS_AUDIENCE,
    GEO,
    MAP_REGION,
    MARKET_KEYS,
    PRESCRIBER_KEYS,
    REGION_AUDIENCE,
)
from mixfacts.operators.feeds import with_market
from mixfacts.operators.frames import Measures, combine
from mixfacts.operators.joins import (
    fits_broadcast,
    join_lookup,
    join_null_safe,
    join_preaggregated,
    get_shuffle_partitions,
)


def rekey_to_regions(hcp_map: DataFrame) -> DataFrame:
    """Return the prescriber map with the region, rather than the market, as its geo code."""
    return hcp_map.select(*PRESCRIBER_KEYS, col(MAP_REGION).alias(GEO))


def build_region_lookup(hcp_map: DataFrame) -> DataFrame:
    """Build a lookup of the distinct regions for each prescriber and product."""
    return rekey_to_regions(hcp_map).distinct()


def audience_weight() -> Column:
    """Return the share of a region's prescribers in a bridge row's market, or null if unknown."""
    return try_divide(CROSS_AUDIENCE, REGION_AUDIENCE)


def build_market_links(market_bridge: DataFrame) -> DataFrame:
    """Count the ``links`` and sum their ``weight`` for each market, product and region.

    Duplicate bridge rows are all counted. Using the count as a multiplier gives the same sums as
    joining every duplicate, without fanning out the fact rows.
    """
    return (
        with_market(market_bridge)
        .groupBy(*MARKET_KEYS, col(MAP_REGION).alias(GEO))
        .agg(count("*").alias("links"), F.sum(audience_weight()).alias("weight"))
    )


def filter_with_region(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null region."""
    return df.filter(col(GEO).isNotNull())


def with_region_flag(
    df: DataFrame, region_mapping: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Flag whether the lookup or market links map each row to a region, without join fan-out.

    ``has_region`` is false if the key is present with no region, and null if the key is absent.
    """
    region_flags = region_mapping.groupBy(*keys).agg(
        (count(GEO) > 0).alias("has_region")
    )
    return join_preaggregated(df, region_flags, keys, measures)


def attach_regions(
    df: DataFrame, lookup: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Left join the region lookup on prescriber and product; unmatched rows get a null region."""
    return join_lookup(df, lookup, PRESCRIBER_KEYS, "left", key_counts)


def map_to_regions(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Give each row once for every region of its prescriber and product; unmatched rows drop."""
    return join_lookup(df, filter_with_region(lookup), PRESCRIBER_KEYS, "inner")


def attach_links(
    df: DataFrame, links: DataFrame, measures: Measures, summed_by: Sequence[str] = ()
) -> DataFrame:
    """Left join the market links on market and product; unmatched rows get a null region.

    Rows are pre-aggregated. There are few markets, so this shrinks the join input and avoids skew:
    even the largest market has only one row per date and code.

    If the result will be summed by region and the ``summed_by`` columns, and only ``links`` is
    small enough to broadcast, the shuffle for that aggregation runs before the join fans out.
    """
    aggregated = combine(df, measures)
    if summed_by and fits_broadcast(links) and not fits_broadcast(df):
        # Set the partition count explicitly, or AQE would coalesce based on sizes before fan-out.
        aggregated = aggregated.repartition(get_shuffle_partitions(df), *summed_by)
    return join_null_safe(aggregated, links, MARKET_KEYS, "left")
