"""Joins that handle data skew, where a single key accounts for much of the data.

All broadcast hints live in this module. A join side is broadcast if its size is within the
session's ``spark.sql.autoBroadcastJoinThreshold``. Above that, rows are pre-aggregated where this
reduces their number, and are otherwise shuffled once with their most frequent keys salted.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    rand,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from mixfacts.functions.numbers import total
from mixfacts.operators.frames import Measures, combine, quoted, union_all
from mixfacts.sources.scratch import stage_small_table, stage

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_SALTED_KEYS = 1000

# Struct column holding the join keys and the salt. `deduplicate_for_join` partitions by it.
JOIN_KEY = "_join_key"

_SAMPLE_FRACTION = 0.01
_SALTS_PER_TASK = 8
_HASHED_BYTES_PER_TASK = 8 * 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Null-safe join a large DataFrame to a lookup whose size is estimated from its input files.

    ``census`` is used to detect skewed keys and defaults to ``rows``. If those are expensive to
    recompute, pass their raw input or the result of `sample_key_counts`. The output of
    `deduplicate_for_join` is not reshuffled; ``census`` must then be the salts passed to that call.
    """
    census = rows if census is None else census
    return _join_by_size(rows, lookup, _estimate_size_bytes(lookup), keys, how, census)


def join_preaggregated(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    how: str = "left",
) -> DataFrame:
    """Join like `join_lookup`, for rows that are mostly keys and measures summed downstream.

    Pre-aggregating before the shuffle leaves only a few rows per key, so no salting is needed.
    """
    if fits_broadcast(lookup):
        return join_null_safe(rows, broadcast(lookup), keys, how)
    return join_null_safe(combine(rows, measures), lookup, keys, how)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join a large DataFrame to a derived table, such as rates or thresholds.

    Spark cannot estimate the size of an aggregate and would shuffle the large side before finding
    out, so the summary is materialized and measured first.
    """
    return join_lookup(rows, stage_small_table(summary), keys, how)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the lookup can be broadcast, which avoids both a shuffle and key sampling."""
    return _can_broadcast(lookup, _estimate_size_bytes(lookup))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, before small partitions are coalesced."""
    return rows.sparkSession._jconf.numShufflePartitions()


def sample_key_counts(
    rows: DataFrame, keys: Sequence[str], *measures: str
) -> DataFrame:
    """Count sampled rows per key, summing ``measures`` over all rows in the same pass."""
    is_sampled = col("_sampled")
    groups = rows.withColumn("_sampled", rand(0) < _SAMPLE_FRACTION)
    groups = groups.groupBy(*(when(is_sampled, col(key)).alias(key) for key in keys))
    sums = (total(measure).alias(measure) for measure in measures)
    return stage(groups.agg(count_if(is_sampled).alias("_sampled"), *sums))


def choose_salts(census: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent keys, with enough salts to spread them over shuffle partitions."""
    return _allocate_salts(
        census, keys, get_shuffle_partitions(census) * _SALTS_PER_TASK
    )


def deduplicate_for_join(
    rows: DataFrame, keys: Sequence[str], salts: DataFrame
) -> DataFrame:
    """Deduplicate rows and add `JOIN_KEY`, using a shuffle that `join_lookup` can reuse.

    ``salts`` comes from `choose_salts`. The salt is a hash of the row, so duplicates land in the
    same task. Hot keys, whose duplicates could overload a task, are deduplicated beforehand.
    """
    with_salt_counts = join_null_safe(rows, broadcast(salts), keys, "left")
    is_hot_key = _salt_count() > _SALTS_PER_TASK
    if not salts.filter(is_hot_key).isEmpty():
        with_salt_counts = union_all(
            [
                with_salt_counts.filter(is_hot_key).distinct(),
                with_salt_counts.filter(~is_hot_key),
            ]
        )
    salt = pmod(F.hash(*map(quoted, rows.columns)), _salt_count())
    salted = with_salt_counts.withColumn("_salt", salt).drop("_salts")
    partitioned = _with_join_key(salted, keys).repartition(JOIN_KEY)

    # One sort uses less memory than the two hash tables that `distinct` would build in the task.
    window = Window.partitionBy(*map(quoted, partitioned.columns)).orderBy(lit(0))
    deduped = partitioned.withColumn("_copy", row_number().over(window)).filter(
        col("_copy") == 1
    )
    unpacked = deduped.withColumns({key: col(JOIN_KEY)[key] for key in keys})
    return unpacked.select(*map(quoted, rows.columns), JOIN_KEY)


def _join_by_size(
    rows: DataFrame,
    lookup: DataFrame,
    size_bytes: int,
    keys: Sequence[str],
    how: str,
    census: DataFrame,
) -> DataFrame:
    if _can_broadcast(lookup, size_bytes):
        return join_null_safe(rows, broadcast(lookup), keys, how)

    is_partitioned = JOIN_KEY in rows.columns
    salts = census if is_partitioned else choose_salts(census, keys)
    replicated = _with_salt(
        lookup, keys, salts, explode(sequence(lit(0), _salt_count() - 1))
    )
    if size_bytes <= get_shuffle_partitions(rows) * _HASHED_BYTES_PER_TASK:
        replicated = replicated.hint("shuffle_hash")
    if is_partitioned:
        return rows.join(_with_join_key(replicated, keys), JOIN_KEY, how).drop(JOIN_KEY)

    # Hashing the dates spreads a key's rows, and the partition ID spreads exact duplicates. Unlike
    # a random salt, both are deterministic across task retries.
    date_cols = (name for name, dtype in rows.dtypes if dtype == "date")
    salt = pmod(F.hash(spark_partition_id(), *date_cols), _salt_count())
    salted = _with_salt(rows, keys, salts, salt)
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _with_salt(
    rows: DataFrame, keys: Sequence[str], salts: DataFrame, salt: Column
) -> DataFrame:
    with_salt_counts = join_null_safe(rows, broadcast(salts), keys, "left")
    return with_salt_counts.withColumn("_salt", salt).drop("_salts")


def _salt_count() -> Column:
    return coalesce("_salts", lit(1))


def _with_join_key(salted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the keys and the salt into a struct, whose fields compare with null-safe equality."""
    return salted.withColumn(JOIN_KEY, struct(*keys, "_salt")).drop(*keys, "_salt")


def _allocate_salts(rows: DataFrame, keys: Sequence[str], num_salts: int) -> DataFrame:
    """Return the most frequent keys, each with a ``_salts`` count proportional to its row count.

    The counts are sampled, which only affects how work is distributed, never the result. The keys
    are collected to the driver so that both sides of the join use the same list.
    """
    if "_sampled" in rows.columns:
        counts = rows.select(*keys, col("_sampled").alias("count")).filter("count > 0")
    else:
        counts = (
            rows.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
        )
    top_keys = counts.orderBy(desc("count")).limit(MAX_SALTED_KEYS).toArrow()
    frequencies = top_keys["count"].to_numpy()
    salt_counts = pa.array(
        np.ceil(num_salts * frequencies / frequencies.sum()).astype(np.int32)
    )
    return rows.sparkSession.createDataFrame(
        top_keys.select(keys).append_column("_salts", salt_counts)
    )


def _can_broadcast(df: DataFrame, size_bytes: int) -> bool:
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate from the input files, which is very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
