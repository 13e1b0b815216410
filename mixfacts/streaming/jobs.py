"""Streaming jobs. Each maintains one table under ``streams/`` in the model's output folder.

Rows can arrive years late and must all be counted, so there are no watermarks. Joins to mapping
tables run inside each micro-batch, with the same skew handling as the batch jobs, and each batch
writes only the keys it changes. Small aggregates and deduplication state live in Spark's state
store. Restarting a job with the same output resumes from its checkpoint. Mappings and budgets are
snapshotted at startup; changing a mapping does not restate earlier batches.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc
from pyspark.sql.streaming import StreamingQuery

from mixfacts.columns import (
    ACTIVITY_DETAIL,
    DATE,
    LOADED_AT,
    PRESCRIBER_KEYS,
    PRODUCT,
    SALES_KEYS,
)
from mixfacts.operators.budgets import (
    sum_closing_spend,
    override_budget,
    with_empty_billing,
)
from mixfacts.operators.calibration import compare_volumes
from mixfacts.operators.feeds import is_rating
from mixfacts.operators.frames import (
    all_not_null,
    combine,
    rename_for_report,
    union_all,
)
from mixfacts.operators.merge import REVISION, newest, upsert
from mixfacts.operators.sales import is_new_channel
from mixfacts.plans.model import DataModel
from mixfacts.sources.batches import BatchTable, Merge
from mixfacts.sources.scratch import materialize
from mixfacts.sources.tables import Notes, StoredTable
from mixfacts.streaming import increments
from mixfacts.streaming.sinks import SinkTarget, start

# Deduplication state grows without bound and would exhaust the heap, so default to RocksDB.
# Session settings take precedence.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Per-product aggregates need few state partitions, and each partition writes a file per batch.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# Merge function for the batches of each large table. The others are small and fully overwritten.
_MERGES: dict[str, Merge] = {
    "field_activity": partial(combine, measures=increments.FIELD_MEASURES),
    "sales_with_total": partial(newest, keys=[*SALES_KEYS, "derived"]),
    "tv_ratings": partial(combine, measures=increments.RATING_MEASURES),
    "tv_quarantine": lambda df: df,
    "unmatched_prescribers": partial(combine, measures=increments.UNMATCHED_MEASURES),
}


def keep_field_activity(
    model: DataModel, field_activity: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain weekly regional field-force totals, deduplicating records with no time limit."""
    table = _table(model, "field_activity")

    def update(batch_df: DataFrame, metadata: Notes) -> None:
        table.add(
            increments.sum_field_activity(batch_df, model.lookup, model.rules), metadata
        )

    deduplicated_df = increments.deduplicate_stream(
        field_activity.filter(all_not_null(*ACTIVITY_DETAIL))
    )
    settings = {
        name: model.spark.conf.get(name, value)
        for name, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    return start(
        deduplicated_df, [SinkTarget(table, update)], every, "update", settings
    )


def keep_sales_with_total(
    model: DataModel, sell_out: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain published regional sales, with rounded new prescriptions and a derived total channel."""
    table = _table(model, "sales_with_total")

    def update(batch_df: DataFrame, metadata: Notes) -> None:
        totals_df = materialize(increments.sum_unrounded_sales(batch_df, model.lookup))
        if table.batches:
            totals_df = union_all(
                [totals_df, increments.get_affected_sales(table.read(), totals_df)]
            )
        upsert(table, increments.merge_sales(totals_df, model.rules), metadata)

    return start(sell_out.drop(LOADED_AT), [SinkTarget(table, update)], every)


def keep_tv_ratings(
    model: DataModel, tv_ratings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain weighted regional rating points and quarantine airings that match no region."""
    ratings = _table(model, "tv_ratings")
    quarantine = _table(model, "tv_quarantine")

    def update_ratings(batch_df: DataFrame, metadata: Notes) -> None:
        ratings.add(
            increments.sum_regional_ratings(batch_df, model.links, model.rules),
            metadata,
        )

    def quarantine_unmatched(batch_df: DataFrame, metadata: Notes) -> None:
        quarantine.add(
            increments.get_unmatched_airings(batch_df, model.links, model.rules),
            metadata,
        )

    targets = [
        SinkTarget(ratings, update_ratings),
        SinkTarget(quarantine, quarantine_unmatched),
    ]
    return start(tv_ratings.filter(is_rating(model.rules)), targets, every)


def keep_unmatched_prescribers(
    model: DataModel, sell_out: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a review list of prescribers whose sales are dropped because they have no region."""
    table = _table(model, "unmatched_prescribers")

    def update(batch_df: DataFrame, metadata: Notes) -> None:
        table.add(increments.sum_unmatched_sales(batch_df, model.lookup), metadata)

    target = SinkTarget(table, update)
    return start(sell_out.select(*PRESCRIBER_KEYS, DATE, "volume"), [target], every)


def keep_budget_refresh(
    model: DataModel, digital_media: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the semester budget, overriding planned spend with billed spend as it arrives."""
    table = _table(model, "budget_refresh")

    def update(batch_df: DataFrame, metadata: Notes) -> None:
        table.replace(
            override_budget(model.planned_budget, batch_df, model.rules), metadata
        )

    target = SinkTarget(table, update)
    if not table.exists:
        table.replace(with_empty_billing(model.planned_budget))
    billed_totals_df = sum_closing_spend(digital_media, model.rules)
    return start(billed_totals_df, [target], every, "complete", _SMALL_STATE_SETTINGS)


def keep_calibration_drift(
    model: DataModel,
    sell_out: DataFrame,
    rx_funnel: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain calibration factors by product and month to monitor drift from the global factor."""
    is_eligible = is_new_channel(model.rules) & all_not_null(PRODUCT, DATE)
    month = trunc(DATE, "month").alias("month")
    factors_df = compare_volumes(
        sell_out.filter(is_eligible), rx_funnel.filter(is_eligible), PRODUCT, month
    )
    table = _table(model, "calibration_drift")
    target = SinkTarget(table, table.replace)
    return start(
        rename_for_report(factors_df),
        [target],
        every,
        "complete",
        _SMALL_STATE_SETTINGS,
    )


# Maps each streamed table to the job that maintains it and that job's streaming inputs.
STREAMS: dict[str, tuple[Callable[..., StreamingQuery], tuple[str, ...]]] = {
    "field_activity": (keep_field_activity, ("field_activity",)),
    "sales_with_total": (keep_sales_with_total, ("sell_out",)),
    "tv_ratings": (keep_tv_ratings, ("tv_ratings",)),
    "unmatched_prescribers": (keep_unmatched_prescribers, ("sell_out",)),
    "budget_refresh": (keep_budget_refresh, ("digital_media",)),
    "calibration_drift": (keep_calibration_drift, ("sell_out", "rx_funnel")),
}


def read_streamed_table(model: DataModel, name: str) -> DataFrame:
    """Return the current rows of a streamed table, without internal columns."""
    return (
        _table(model, name)
        .read()
        .drop(REVISION, *increments.UNROUNDED_COLUMNS.values())
    )


def _table(model: DataModel, name: str) -> BatchTable | StoredTable:
    path = f"{model.output}/streams/{name}"
    if name in _MERGES:
        return BatchTable(model.spark, path, _MERGES[name])
    return StoredTable(model.spark, path)
