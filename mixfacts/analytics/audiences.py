"""Approximate distinct prescriber counts per tactic, using bounded-size sketches.

Distinct counts are not additive, but sketches are mergeable. Each task shuffles one sketch per
group, regardless of prescriber cardinality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from mixfacts.columns import DATE, PRESCRIBER, PRODUCT, TOUCHPOINT
from mixfacts.functions.periods import semester_label
from mixfacts.operators.frames import all_not_null, rename_for_report, union_all
from mixfacts.rules import Rules
from mixfacts.sources.scratch import materialize

# HLL and theta sketches both use 2**14 entries, for a standard error below 1%.
_LG_NOMINAL_ENTRIES = 14


def get_marketing_exposures(
    field_activity: DataFrame, hcp_activity: DataFrame, rules: Rules
) -> DataFrame:
    """Return marketing activity for known prescribers, excluding the prescription feed."""
    marketing = union_all(
        [field_activity, hcp_activity.filter(col("feed") != rules.calibrated_feed)]
    )
    key_cols = PRESCRIBER, PRODUCT, TOUCHPOINT
    return rename_for_report(
        marketing.filter(all_not_null(*key_cols)).select(*key_cols, DATE)
    )


def build_reach_sketches(exposures: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of prescribers per product, touchpoint and semester."""
    return (
        exposures.filter(all_not_null(DATE))
        .groupBy("product", "touchpoint", semester_label(DATE).alias("semester"))
        .agg(
            hll_sketch_agg(_prescriber_sketch_key(), _LG_NOMINAL_ENTRIES).alias(
                "sketch"
            )
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate reach per sketch, plus product subtotals with a null touchpoint and/or semester."""
    levels = [[], ["touchpoint"], ["semester"], ["touchpoint", "semester"]]
    grouped = sketches.groupingSets(
        [["product", *level] for level in levels], "product", "touchpoint", "semester"
    )
    return grouped.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("reach"))


def estimate_overlap(exposures: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the audiences of each pair of a product's touchpoints.

    Compares one theta sketch per touchpoint to avoid a prescriber-level self-join.
    """
    sketch = theta_sketch_agg(_prescriber_sketch_key(), _LG_NOMINAL_ENTRIES)
    sketches = materialize(exposures.groupBy("product", "touchpoint").agg(sketch))
    left, right = (
        sketches.toDF("product", f"touchpoint_{side}", side) for side in "ab"
    )
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    union_size = theta_sketch_estimate(theta_union("a", "b", _LG_NOMINAL_ENTRIES))
    return (
        left.join(right, "product")
        .filter("touchpoint_a < touchpoint_b")
        .withColumn("overlap", least(intersection_size / union_size, lit(1.0)))
        .drop("a", "b")
    )


def _prescriber_sketch_key() -> Column:
    """Hash the prescriber id to a long, because the sketches ignore empty strings."""
    return xxhash64(PRESCRIBER)
