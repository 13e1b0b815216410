"""Report on rows that the prescriber map does not match to a region.

Both reports take rows that have been joined to the region lookup but not yet filtered, either
at row level or pre-aggregated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from mixfacts.columns import CHANNEL, GEO, PRESCRIBER
from mixfacts.functions.numbers import total
from mixfacts.rules import Rules


def compute_unmatched_share(joined: DataFrame) -> DataFrame:
    """Compute the count and percentage of each feed's joined rows (``pairs``) with no region."""
    counts = joined.groupBy("feed").agg(
        F.sum("pairs").alias("paired_rows"),
        F.sum(when(col(GEO).isNull(), col("pairs")).otherwise(0)).alias(
            "unmatched_rows"
        ),
    )
    percent = 100.0 * col("unmatched_rows") / col("paired_rows")
    return counts.withColumn("unmatched_percent", bround(percent, 3))


def sum_unmatched_volume(joined: DataFrame, rules: Rules) -> DataFrame:
    """Count unmatched prescribers per sales feed and sum their continuing and new volumes."""
    markers = (rules.continuing_marker, rules.new_marker)
    is_unmatched = col(GEO).isNull()
    volumes = array(
        *(
            struct(
                lit(marker).alias("channel_type"),
                total("volume", col(CHANNEL).contains(marker)).alias("volume"),
            )
            for marker in markers
        )
    )
    # Each feed has one group for all matched rows and one group per unmatched prescriber.
    grouped = joined.groupBy(
        "feed", is_unmatched.alias("lost"), when(is_unmatched, col(PRESCRIBER))
    )
    return (
        grouped.agg(volumes.alias("volumes"))
        .select("feed", "lost", inline("volumes"))
        .groupBy("feed", "channel_type")
        .agg(
            count_if("lost").alias("unmatched_prescribers"),
            total("volume", col("lost")).alias("lost_volume"),
            total("volume").alias("total_volume"),
        )
        .withColumn("lost_fraction", try_divide("lost_volume", "total_volume"))
    )
