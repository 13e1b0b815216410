"""Column profiling of loaded tables, used to verify that a delivery is complete."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from mixfacts.functions.numbers import nan_to_null
from mixfacts.operators.frames import union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, missing and exact distinct counts, and total string length, for each column.

    Each table is unpivoted in a single scan into (column, value) pairs that are pre-aggregated
    before the shuffle, so a heavily skewed value shuffles only one row per task.
    """
    columns = [[table, *column] for table, df in tables.items() for column in df.dtypes]
    dtypes = list(dict.fromkeys(["string", *(dtype for _, _, dtype in columns)]))
    value_columns = [f"slot_{i}" for i in range(len(dtypes))]

    def build_value_struct(position: int, name: str, dtype: str) -> Column:
        """Build a struct with the value in the field for its data type and nulls in the others."""
        value = nan_to_null(name) if dtype in ("double", "float") else F.col(name)
        values = (
            value if dtype == other else lit(None).cast(other) for other in dtypes
        )
        fields = (
            value.alias(field_name) for value, field_name in zip(values, value_columns)
        )
        return struct(lit(position).alias("position"), *fields)

    def unpivot_table(table: str) -> DataFrame:
        structs = (
            build_value_struct(i, *col)
            for i, (t, *col) in enumerate(columns)
            if t == table
        )
        return tables[table].select(inline(array(*structs)))

    counts_df = _count_cells(union_all(map(unpivot_table, tables)), value_columns)
    # Left join from the declared columns so that empty tables still appear in the profile.
    columns_df = counts_df.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(columns)).alias("position", "column")
    )
    return columns_df.join(counts_df, "position", "left").select(
        F.col("column")[0].alias("table_name"),
        F.col("column")[1].alias("column_name"),
        *(
            zeroifnull(c).alias(c)
            for c in ("row_count", "missing_count", "distinct_count")
        ),
        when(F.col("column")[2] == "string", zeroifnull("text_length")).alias(
            "text_length"
        ),
    )


def _count_cells(unpivoted_df: DataFrame, value_columns: list[str]) -> DataFrame:
    is_missing = expr(" AND ".join(f"{name} IS NULL" for name in value_columns))
    return (
        unpivoted_df.groupBy("position", *value_columns)
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_missing, F.col("count"))).alias("missing_count"),
            count_if(~is_missing).alias("distinct_count"),
            F.sum(char_length(value_columns[0]) * F.col("count")).alias("text_length"),
        )
    )
