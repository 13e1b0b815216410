"""Media market analytics: audience allocation, share of voice and regional test cells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    trunc,
    try_divide,
)

from mixfacts.columns import (
    CROSS_AUDIENCE,
    DATE,
    GEO,
    MAP_REGION,
    MARKET_KEYS,
    PRESCRIBER,
    PRODUCT,
    REGION_AUDIENCE,
    TOUCHPOINT,
)
from mixfacts.functions.numbers import total
from mixfacts.operators.components import connected_components
from mixfacts.operators.feeds import is_rating, with_market
from mixfacts.operators.frames import all_not_null, rename_for_report, union_all, sum_by
from mixfacts.operators.geography import attach_links
from mixfacts.rules import Rules
from mixfacts.sources.scratch import materialize


def compute_share_of_voice(
    own_ratings: DataFrame, competitor_tv: DataFrame, rules: Rules
) -> DataFrame:
    """Compute own and competitor GRPs and own ``share`` by region, product and quarter."""
    competitor_ratings = competitor_tv.filter(
        is_rating(rules) & all_not_null(GEO, PRODUCT, DATE)
    )
    grp_sources = {"own_grp": own_ratings, "competitor_grp": competitor_ratings}
    ratings = union_all(
        df.withColumnRenamed("value", name) for name, df in grp_sources.items()
    )
    quarterly = sum_by(
        ratings, [GEO, PRODUCT, trunc(DATE, "quarter").alias("quarter")], *grp_sources
    )
    share = try_divide("own_grp", col("own_grp") + col("competitor_grp"))
    return rename_for_report(quarterly.withColumn("share", share))


def allocate_by_audience(feed: DataFrame, market_bridge: DataFrame) -> DataFrame:
    """Allocate each market's counts or spend to its regions in proportion to audience size.

    Unlike the halving rule, this preserves totals: unallocated amounts get a null region.
    """
    audience = col(CROSS_AUDIENCE).cast("double")
    share = col("audience") / F.sum("audience").over(Window.partitionBy(*MARKET_KEYS))
    shares = (
        with_market(market_bridge)
        .filter(all_not_null(MAP_REGION) & (audience > 0))
        .groupBy(*MARKET_KEYS, col(MAP_REGION).alias(GEO))
        .agg(F.sum(audience).alias("audience"))
        .withColumn("share", share)
    )
    key_cols = PRODUCT, TOUCHPOINT, DATE, "unit"
    amounts = (
        with_market(feed)
        .filter(all_not_null(*key_cols))
        .select("market", *key_cols, "value")
    )
    joined = attach_links(amounts, shares, {"value": total})
    allocated = joined.withColumn("value", col("value") * coalesce("share", lit(1.0)))
    return rename_for_report(sum_by(allocated, [GEO, *key_cols], "value"))


def build_market_bridge(hcp_map: DataFrame) -> DataFrame:
    """Build the market-to-region bridge table, with distinct prescriber counts as audiences."""
    valid_mappings = with_market(hcp_map).filter(
        all_not_null(PRESCRIBER, PRODUCT, MAP_REGION)
    )
    prescriber_count = count_distinct(PRESCRIBER)
    region_audiences = valid_mappings.groupBy(PRODUCT, MAP_REGION).agg(
        prescriber_count.alias(REGION_AUDIENCE)
    )
    return (
        valid_mappings.filter(all_not_null("market"))
        .groupBy(col("market").alias(GEO), PRODUCT, MAP_REGION)
        .agg(prescriber_count.alias(CROSS_AUDIENCE))
        .join(region_audiences, [PRODUCT, MAP_REGION])
        .select(GEO, PRODUCT, MAP_REGION, CROSS_AUDIENCE, REGION_AUDIENCE)
    )


def group_linked_regions(market_bridge: DataFrame) -> DataFrame:
    """Group regions into connected components, where regions sharing a market are connected.

    No market spans two groups, so the groups can serve as media test cells. Adding an edge from
    each region to its market's smallest region id (the hub) gives the same components as
    generating all pairs.
    """
    links = materialize(
        with_market(market_bridge)
        .filter(all_not_null(MAP_REGION))
        .select("market", col(MAP_REGION).alias("region"))
        .distinct()
    )
    hubs = (
        links.filter(all_not_null("market"))
        .groupBy("market")
        .agg(F.min("region").alias("low"))
    )
    edges = (
        links.withColumnRenamed("region", "high")
        .join(hubs, "market")
        .filter("high > low")
    )
    components = connected_components(edges).withColumnRenamed("node", "region")
    # Count each market once, at its hub region.
    regions = (
        union_all(
            [
                links.select("region"),
                hubs.withColumnRenamed("low", "region"),
                components,
            ]
        )
        .groupBy("region")
        .agg(
            coalesce(F.min("root"), "region").alias("group_id"),
            count("market").alias("hubs"),
        )
    )
    group_sizes = regions.groupBy("group_id").agg(
        count("*").alias("regions"), F.sum("hubs").alias("markets")
    )
    return regions.join(group_sizes, "group_id").select(
        "region", "group_id", "regions", "markets"
    )
