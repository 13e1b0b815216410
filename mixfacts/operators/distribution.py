"""Exact running totals over groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, zeroifnull

from mixfacts.operators.joins import join_summary
from mixfacts.sources.scratch import materialize


def with_totals_above(
    histogram: DataFrame, group_col: str, level_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_above`` and ``<measure>_total`` to a table with one row per group and level.

    ``<measure>_above`` sums the group's rows with a strictly greater level. Rows are split into
    range partitions of similar size. Running totals are computed per partition and offset by the
    totals of the preceding partitions, so only a group's partition totals must fit in one task.
    """
    repartitioned = histogram.repartitionByRange(group_col, desc(level_col))
    with_partition_id = materialize(
        repartitioned.withColumn("_band", spark_partition_id())
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(group_col)
    offset_window = group_window.orderBy("_band").rowsBetween(*preceding_frame)
    local_window = (
        Window.partitionBy(group_col, "_band")
        .orderBy(desc(level_col))
        .rowsBetween(*preceding_frame)
    )

    partition_totals = with_partition_id.groupBy(group_col, "_band").agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    offsets = partition_totals.select(
        group_col,
        "_band",
        *(
            zeroifnull(F.sum(m).over(offset_window)).alias(f"{m}_above")
            for m in measures
        ),
        *(F.sum(m).over(group_window).alias(f"{m}_total") for m in measures),
    )
    running_totals = {
        f"{m}_above": col(f"{m}_above") + zeroifnull(F.sum(m).over(local_window))
        for m in measures
    }
    return (
        join_summary(with_partition_id, offsets, [group_col, "_band"])
        .withColumns(running_totals)
        .drop("_band")
    )
