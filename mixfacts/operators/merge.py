"""Incrementally merge new rows into a stored table without rebuilding its history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, to_date

from mixfacts.columns import DATE, FIELD_RECORD, LOADED_AT
from mixfacts.operators.feeds import normalize_records
from mixfacts.operators.joins import join_null_safe
from mixfacts.sources.batches import BatchTable
from mixfacts.sources.tables import Notes

REVISION = "revision"


def upsert(table: BatchTable, rows: DataFrame, metadata: Notes) -> None:
    """Upsert rows by appending them as a new revision to a table that is merged by `newest`."""
    table.add(rows.withColumn(REVISION, lit(table.batches)), metadata)


def newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently upserted row for each key."""
    value_cols = (name for name in rows.columns if name not in keys)
    return rows.groupBy(*keys).agg(
        *(max_by(name, REVISION).alias(name) for name in value_cols)
    )


def get_first_arrivals(field_activity: DataFrame) -> DataFrame:
    """Deduplicate field-force records, keeping the feed and date of each record's first load."""
    return (
        normalize_records(field_activity)
        .groupBy(*FIELD_RECORD)
        .agg(F.min(struct(LOADED_AT, "feed")).alias("first"))
        .select(
            *FIELD_RECORD,
            col("first.feed").alias("first_feed"),
            to_date(f"first.{LOADED_AT}").alias("first_loaded_on"),
        )
    )


def filter_new_arrivals(ledger: BatchTable, incoming: DataFrame) -> DataFrame:
    """Return incoming records that are not in the ledger, reading only their date range from it.

    ``incoming`` is evaluated twice, so it should be materialized first.
    """
    if not ledger.batches:
        return incoming
    date_col = col(DATE)
    min_date, max_date = incoming.agg(F.min(date_col), F.max(date_col)).first()
    existing = ledger.read().filter(
        date_col.between(min_date, max_date) | date_col.isNull()
    )
    return join_null_safe(
        incoming, existing.select(*FIELD_RECORD), FIELD_RECORD, "anti"
    )
