"""Incrementally update stored tables and measure the impact of late-arriving data."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    to_date,
    trunc,
    when,
    xxhash64,
)

from mixfacts.columns import (
    CHANNEL,
    DATE,
    GEO,
    LOADED_AT,
    PRODUCT,
    SALES_KEYS,
    TOUCHPOINT,
)
from mixfacts.concurrency import concurrently
from mixfacts.functions.numbers import total
from mixfacts.functions.periods import in_semester, semester_label
from mixfacts.operators.calibration import (
    measure_coverage,
    require_valid_factor,
    rescale,
)
from mixfacts.operators.frames import (
    combine,
    rename_for_report,
    union_all,
    union_with_labels,
)
from mixfacts.operators.merge import (
    get_first_arrivals,
    newest,
    filter_new_arrivals,
    upsert,
)
from mixfacts.operators.sales import SALES_SUMS, finalize_sales, sum_regional_sales
from mixfacts.reporting import logger
from mixfacts.rules import Rules
from mixfacts.sources.batches import BatchTable
from mixfacts.sources.scratch import materialize, stage
from mixfacts.sources.tables import StoredTable, overwrite_table

_INITIAL_LOAD = "initial load"
_PUBLISHED_MEASURES = {**SALES_SUMS, LOADED_AT: F.max}
_CONTENT_MEASURES = {"lines": F.sum, "checksum": F.sum}
_EMPTY_CONTENT = [0, 0]


@dataclass(frozen=True)
class SalesDelivery:
    """The row count, checksum and regional aggregates of the sales loaded in one period."""

    name: str
    content: list[int]
    sums: DataFrame


class RegionalSales:
    """A regional sales table that is updated incrementally, one delivery at a time.

    Identical rows are separate sales, and a file can arrive long after its rows' timestamps, so
    changes are detected by each delivery's row count and checksum, committed with its aggregates.
    A delivery that has changed is reapplied, which upserts only the keys that differ.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(
            spark, path, partial(newest, keys=["delivery", *SALES_KEYS])
        )

    def read(self) -> DataFrame:
        """Return the totals across all deliveries, with the latest load time for each key."""
        aggregated = (
            self._table.read()
            .filter("lines > 0")
            .select(*SALES_KEYS, *_PUBLISHED_MEASURES)
        )
        return combine(aggregated, _PUBLISHED_MEASURES)

    def pending(
        self, sales: DataFrame, lookup: DataFrame, cutoff: date
    ) -> list[SalesDelivery]:
        """Return the new or changed deliveries in the full sales history, oldest first.

        Rows loaded before the cutoff form one delivery, and later rows one delivery per quarter.
        All rows are scanned to compute checksums, but only pending ones are joined and shuffled.
        """
        load_date = to_date(LOADED_AT)
        quarter = concat(lit("quarter of "), trunc(load_date, "quarter").cast("string"))
        labeled = sales.withColumns(
            {
                "delivery": when(load_date >= cutoff, quarter).otherwise(_INITIAL_LOAD),
                "lines": lit(1),
                "checksum": xxhash64(*sales.columns).cast("decimal(20, 0)"),
            }
        )
        applied = self._table.notes
        fingerprints = dict.fromkeys([_INITIAL_LOAD, *applied], _EMPTY_CONTENT)
        for name, *fingerprint in combine(
            labeled.select("delivery", *_CONTENT_MEASURES), _CONTENT_MEASURES
        ).collect():
            fingerprints[name] = list(map(int, fingerprint))
        if not (
            changed := sorted(
                name for name in fingerprints if fingerprints[name] != applied.get(name)
            )
        ):
            return []
        delivery = col("delivery")
        measures = _PUBLISHED_MEASURES | _CONTENT_MEASURES
        aggregated = sum_regional_sales(
            labeled.filter(delivery.isin(changed)), lookup, ["delivery"], measures
        )
        aggregated = stage(aggregated, partition_by="delivery")
        return [
            SalesDelivery(name, fingerprints[name], aggregated.filter(delivery == name))
            for name in changed
        ]

    def apply(self, delivery: SalesDelivery) -> bool:
        """Merge a delivery into the table, and return whether it was new or had changed."""
        applied = self._table.notes
        changes = delivery.sums
        if applied.get(delivery.name) == delivery.content:
            logger.info("the %s is already in %s", delivery.name, self._table.path)
            return False
        if delivery.name in applied:
            row_counts = applied[delivery.name][0], delivery.content[0]
            logger.warning(
                "restating the %s from %d to %d lines", delivery.name, *row_counts
            )
            existing = (
                self._table.read()
                .filter(col("delivery") == delivery.name)
                .filter("lines > 0")
            )
            tombstones = existing.join(changes, list(SALES_KEYS), "anti").withColumn(
                "lines", lit(0)
            )
            changes = union_all(
                [
                    changes.join(existing, [*SALES_KEYS, *_CONTENT_MEASURES], "anti"),
                    tombstones,
                ]
            )
        upsert(self._table, changes, {**applied, delivery.name: delivery.content})
        return True


def split_new_records_by_year(
    ledger: BatchTable, field_activity: DataFrame
) -> list[DataFrame]:
    """Split the records that are not in the ledger into one delivery per year of first load.

    Always returns at least one delivery. The raw rows are read once. Each record belongs to exactly
    one year, so the deliveries do not need to be deduplicated against each other.
    """
    year_col = col("year")
    incoming = get_first_arrivals(field_activity).withColumn(
        "year", F.year("first_loaded_on")
    )
    new_records = stage(filter_new_arrivals(ledger, stage(incoming, "year")), "year")
    years = [
        row.year
        for row in new_records.select(year_col).distinct().orderBy(year_col).collect()
    ]
    return [
        new_records.filter(year_col.eqNullSafe(year)).drop("year")
        for year in years or [None]
    ]


def write_by_semester(table: StoredTable, df: DataFrame) -> None:
    """Overwrite a table, partitioning the rows by the ``semester`` of their date."""
    labeled = df.withColumn("semester", semester_label(DATE))
    # Rebalancing coalesces small semesters into few files and splits a large one across tasks.
    table.replace(labeled.hint("rebalance", "semester"), partition_by="semester")


def overwrite_semester(table: StoredTable, df: DataFrame, semester: str) -> None:
    """Overwrite one semester partition with the rows that fall in that semester."""
    overwrite_table(
        df.filter(in_semester(col(DATE), semester)), f"{table.path}/semester={semester}"
    )


def read_stored_spend(table: StoredTable) -> DataFrame:
    """Snapshot the table's current spend by semester, region, product and touchpoint."""
    agg_exprs = total("value").alias("value"), count("*").alias("row_count")
    return materialize(
        table.read().groupBy("semester", GEO, PRODUCT, TOUCHPOINT).agg(*agg_exprs)
    )


def compare_spend(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots from `read_stored_spend` side by side."""
    is_after = col("version") == "after"
    return rename_for_report(
        union_with_labels({"before": before, "after": after}, "version")
        .groupBy("semester", GEO, PRODUCT, TOUCHPOINT)
        .agg(
            total("value", ~is_after).alias("spend_before"),
            total("value", is_after).alias("spend_after"),
            F.sum(when(is_after, col("row_count")).otherwise(0)).alias("row_count"),
        )
    )


def compute_sales_restatement(
    sell_out: DataFrame,
    funnel: DataFrame,
    lookup: DataFrame,
    cutoff: date,
    rules: Rules,
) -> DataFrame:
    """Compare sales facts as published at the cutoff with those restated for late-arriving data.

    Each version has its own calibration factor, so a late row can change figures for other weeks.
    Rows are flagged by whether they were loaded before the cutoff and mapped to regions only once.
    """
    is_on_time = to_date(LOADED_AT) < cutoff
    sales = union_with_labels({"sell_out": sell_out, "rx_funnel": funnel}, "feed")
    sales = sales.filter(col(DATE) < cutoff).withColumn("in_time", is_on_time)
    published_coverage = measure_coverage(
        sell_out.filter(is_on_time), funnel.filter(is_on_time), rules
    )
    aggregated, published_factor, current_factor = concurrently(
        lookup.sparkSession,
        lambda: materialize(sum_regional_sales(sales, lookup, by=["feed", "in_time"])),
        lambda: require_valid_factor(published_coverage),
        lambda: require_valid_factor(measure_coverage(sell_out, funnel, rules)),
    )

    def build_facts(regional_sales: DataFrame, factor: float) -> DataFrame:
        by_feed = combine(regional_sales.drop("in_time"), SALES_SUMS)
        calibrated = rescale(by_feed, factor, where=col("feed") == "rx_funnel")
        return finalize_sales(calibrated.drop("feed"), rules)

    versions = {
        "published": build_facts(aggregated.filter("in_time"), published_factor),
        "current": build_facts(aggregated, current_factor),
    }
    agg_exprs = (
        F.sum(when(col("version") == version, col(measure))).alias(
            f"{version}_{measure}"
        )
        for version in versions
        for measure in ("volume", "value")
    )
    keys = GEO, PRODUCT, CHANNEL, semester_label(DATE).alias("semester")
    return rename_for_report(
        union_with_labels(versions, "version").groupBy(*keys).agg(*agg_exprs)
    )
