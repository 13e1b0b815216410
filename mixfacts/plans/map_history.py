"""Track prescriber mapping history to distinguish region moves from concurrent assignments."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    size,
    struct,
    when,
)

from mixfacts.columns import DATE, PRESCRIBER, PRESCRIBER_KEYS, PRODUCT
from mixfacts.errors import InputError
from mixfacts.functions.numbers import total
from mixfacts.functions.periods import semester_label
from mixfacts.operators.frames import all_not_null, rename_for_report, union_all, sum_by
from mixfacts.operators.merge import REVISION, newest, upsert
from mixfacts.sources.batches import BatchTable

_PAIR_KEYS = [PRESCRIBER, "product"]
_ENTRY_KEYS = [*_PAIR_KEYS, "region"]
_VALIDITY_TYPES = {"valid_from": "date", "valid_to": "date", "change": "string"}


class MapHistory:
    """An SCD Type 2 table with one row per validity interval of a prescriber's region assignment.

    ``valid_to`` is exclusive, and null for open intervals. ``change`` records how one began: the
    prescriber-product pair was ``new``, had ``moved`` since the previous snapshot, or ``returned``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(
            spark, path, partial(newest, keys=[*_ENTRY_KEYS, "valid_from"])
        )

    def read(self) -> DataFrame:
        """Return all validity intervals, both open and closed."""
        return self._table.read().drop(REVISION)

    def apply(self, snapshot: DataFrame, snapshot_date: date) -> None:
        """Merge a full snapshot of ``hcp_id``, ``product`` and ``region``, writing only changes.

        Snapshots must be applied in chronological order. Reapplying the latest one is a no-op.
        """
        latest_date = date.fromisoformat(
            self._table.notes.get("edition", date.min.isoformat())
        )
        null_cols = {
            name: lit(None).cast(dtype) for name, dtype in _VALIDITY_TYPES.items()
        }
        incoming = (
            snapshot.filter(all_not_null(*_ENTRY_KEYS))
            .select(*_ENTRY_KEYS)
            .withColumns(null_cols)
        )
        changes = _detect_changes(
            union_all([incoming, self.read()]) if self._table.batches else incoming,
            snapshot_date,
        )
        if snapshot_date > latest_date:
            upsert(self._table, changes, {"edition": snapshot_date.isoformat()})
        elif snapshot_date < latest_date or not changes.isEmpty():
            raise InputError(
                f"an edition of {snapshot_date} cannot alter a history that runs to {latest_date}"
            )


def realign_sales(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Sum volume by product, semester and region under the point-in-time and latest mappings.

    ``gained`` is volume that only the latest mapping assigns to the region, and ``lost`` is the
    reverse. A sale counts in full in each of its regions, or in the null region if it has none.
    """
    end_date = coalesce("valid_to", lit(date.max))
    intervals = history.groupBy(*_PAIR_KEYS).agg(
        collect_list(struct("region", "valid_from", end_date.alias("end"))).alias(
            "runs"
        ),
        F.max(end_date).alias("last_end"),
    )

    def extract_regions(matches: Column) -> Column:
        return when(size(matches) > 0, matches["region"]).otherwise(array(lit(None)))

    def contains_region(array_col: str) -> Column:
        return exists(array_col, lambda region: region.eqNullSafe(col("region")))

    sale_date = col(DATE)
    region_cols = {
        "former": extract_regions(
            F.filter(
                "runs", lambda x: (x.valid_from <= sale_date) & (sale_date < x.end)
            )
        ),
        "latest": extract_regions(F.filter("runs", lambda x: x.end == col("last_end"))),
    }
    in_former = contains_region("former")
    in_latest = contains_region("latest")
    # Pre-aggregate to limit join skew: even a pooled account has only one row per product and day.
    daily_sales = sum_by(
        sales.filter(all_not_null(PRODUCT, DATE)), [*PRESCRIBER_KEYS, DATE], "volume"
    )
    return (
        rename_for_report(daily_sales)
        .join(intervals, _PAIR_KEYS, "left")
        .withColumns(region_cols)
        .withColumn("region", explode(array_union("former", "latest")))
        .groupBy("product", semester_label(DATE).alias("semester"), "region")
        .agg(
            total("volume", in_former).alias("former_volume"),
            total("volume", in_latest).alias("latest_volume"),
            total("volume", in_latest & ~in_former).alias("gained"),
            total("volume", in_former & ~in_latest).alias("lost"),
        )
    )


def _detect_changes(df: DataFrame, snapshot_date: date) -> DataFrame:
    """Return the intervals to open or close, given a union of history and undated snapshot rows."""
    is_stored = col("valid_from").isNotNull()
    is_open = is_stored & col("valid_to").isNull()
    assignments = df.groupBy(*_ENTRY_KEYS).agg(
        bool_or(~is_stored).alias("listed"),
        bool_or(is_stored).alias("known"),
        *(
            F.max(when(is_open, col(name))).alias(name)
            for name in ("valid_from", "change")
        ),
    )
    is_active = col("valid_from").isNotNull()
    pair_window = Window.partitionBy(*_PAIR_KEYS)
    change_type = (
        when(bool_or(is_active).over(pair_window), "moved")
        .when(bool_or("known").over(pair_window), "returned")
        .otherwise("new")
    )
    changed = assignments.withColumn("beginning", change_type).filter(
        is_active != col("listed")
    )
    return changed.select(
        *_ENTRY_KEYS,
        coalesce("valid_from", lit(snapshot_date)).alias("valid_from"),
        when(is_active, lit(snapshot_date)).alias("valid_to"),
        coalesce("change", "beginning").alias("change"),
    )
