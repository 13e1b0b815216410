"""Union and aggregation helpers with the null handling shared by all operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from mixfacts.columns import REPORT_NAMES
from mixfacts.functions.numbers import total

# Maps each measure to its aggregate function. Each function must give the same result when
# reapplied to its own partial aggregates, as sum, min and max do.
Measures = Mapping[str, Callable[[str], Column]]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name as a new first column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that special characters are treated literally."""
    return f"`{name.replace('`', '``')}`"


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return expr(" AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns))


def sum_by(rows: DataFrame, keys: Sequence[Column | str], *measures: str) -> DataFrame:
    """Sum measures by key. Missing values count as 0, so an all-missing group sums to 0."""
    return rows.groupBy(*keys).agg(
        *(total(measure).alias(measure) for measure in measures)
    )


def combine(rows: DataFrame, measures: Measures) -> DataFrame:
    """Aggregate the measures by all other columns, or deduplicate if there are no measures."""
    if not measures:
        return rows.distinct()
    keys = [column for column in rows.columns if column not in measures]
    return rows.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items())
    )


def rename_for_report(rows: DataFrame) -> DataFrame:
    """Rename the code columns to ``region``, ``product`` and ``touchpoint``."""
    return rows.withColumnsRenamed(REPORT_NAMES)
