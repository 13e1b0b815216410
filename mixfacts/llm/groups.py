"""Skew-tolerant helpers for computing group aggregates and joining them back to rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count

from mixfacts.sources.scratch import stage

# Maximum number of groups to broadcast. Any other group holds at most 1 / LARGE_GROUPS of the rows.
LARGE_GROUPS = 10_000


def aggregate_groups(df: DataFrame, key: str, **aggregations: Column) -> DataFrame:
    """Compute ``group_size`` and the given aggregations per key, with map-side combining."""
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return df.groupBy(key).agg(count("*").alias("group_size"), *agg_exprs)


def join_groups(
    df: DataFrame, groups: DataFrame, key: str, total_rows: int
) -> DataFrame:
    """Inner join ``df`` to per-key aggregates, using a broadcast join for skewed keys.

    ``groups`` has one narrow row per key, with that key's row count in ``group_size``.
    ``total_rows`` must be at least the sum of those counts, so fewer than `LARGE_GROUPS` groups can
    exceed ``total_rows / LARGE_GROUPS``. Those groups are broadcast to avoid shuffling their rows;
    the rest use a shuffle join. ``df`` is scanned twice, so it should be backed by files.
    """
    groups = stage(groups)
    is_skewed = col("group_size") > total_rows / LARGE_GROUPS
    skewed = groups.filter(is_skewed)
    unskewed_df = df.join(broadcast(skewed.select(key)), key, "anti")
    return df.join(broadcast(skewed), key).unionByName(
        unskewed_df.join(groups.filter(~is_skewed), key)
    )
