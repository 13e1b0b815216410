"""Map between fact-level codes and the coarser codes used by semester budgets.

Roll-up and expansion are not inverses. On roll-up, subtactics map to their tactic for every
product, and activity recorded on a family counts toward that family. On expansion, a family's
rate applies only to its members, and a tactic's rate is replaced by subtactic rates only for
products that record subtactics. Activity covered by the roll-up but not the expansion dilutes a
rate without being priced at it; see `has_unreachable_rate`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from mixfacts.columns import PRODUCT, TOUCHPOINT
from mixfacts.functions.codes import children_or_self, parent_or_self, self_and_parent
from mixfacts.rules import Rules


def roll_up_subtactics(df: DataFrame, rules: Rules) -> DataFrame:
    """Replace each subtactic code with its parent tactic."""
    return df.withColumn(TOUCHPOINT, parent_or_self(TOUCHPOINT, rules.subtactics))


def append_parent_product(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a copy of each member product's row under its product family code."""
    return df.withColumn(
        PRODUCT, explode(self_and_parent(PRODUCT, rules.product_families))
    )


def map_to_budget_codes(df: DataFrame, rules: Rules) -> DataFrame:
    """Return each row once per budget code that it counts toward."""
    return append_parent_product(roll_up_subtactics(df, rules), rules)


def expand_parent_product(df: DataFrame, rules: Rules) -> DataFrame:
    """Explode each product family row into one row per member product."""
    return df.withColumn(
        PRODUCT, explode(children_or_self(PRODUCT, rules.product_families))
    )


def expand_subtactics(df: DataFrame, rules: Rules) -> DataFrame:
    """Explode each tactic row into one row per subtactic, for products that record subtactics."""
    child_codes = when(
        _has_subtactics(rules), children_or_self(TOUCHPOINT, rules.subtactics)
    )
    return df.withColumn(TOUCHPOINT, explode(child_codes.otherwise(array(TOUCHPOINT))))


def expand_to_fact_codes(df: DataFrame, rules: Rules) -> DataFrame:
    """Expand each budget-level row to the fact-level codes that it prices."""
    return expand_subtactics(expand_parent_product(df, rules), rules)


def roll_up_to_top_level(df: DataFrame, rules: Rules) -> DataFrame:
    """Roll up codes to product family and tactic, the level at which all budgets are comparable."""
    family = parent_or_self(PRODUCT, rules.product_families)
    return roll_up_subtactics(df, rules).withColumn(PRODUCT, family)


def has_unreachable_rate(rules: Rules) -> Column:
    """Return a predicate for facts that count in a semester total but no expanded rate can match."""
    is_subtactic = parent_or_self(TOUCHPOINT, rules.subtactics) != col(TOUCHPOINT)
    is_parent_tactic = col(TOUCHPOINT).isin(*rules.subtactics)
    is_wrong_level = when(_has_subtactics(rules), is_parent_tactic).otherwise(
        is_subtactic
    )
    return col(PRODUCT).isin(*rules.product_families) | is_wrong_level


def _has_subtactics(rules: Rules) -> Column:
    return col(PRODUCT).isin(*rules.subtactic_products)
