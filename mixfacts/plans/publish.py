"""Publish the fact tables, running all validation before any write.

The model's output directory gets one plain directory per fact table, plus ``reports/<name>`` for
coverage and reconciliation and ``quarantine/<input>`` for invalid rows.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mixfacts.concurrency import concurrently
from mixfacts.errors import ConfigurationError
from mixfacts.operators.activity import get_feed_units
from mixfacts.operators.coverage import sum_unmatched_volume, compute_unmatched_share
from mixfacts.operators.feeds import filter_invalid_airings
from mixfacts.operators.reconciliation import OK, require_balanced
from mixfacts.operators.sheets import filter_invalid_rows
from mixfacts.operators.units import report_unadjusted, unadjusted_units
from mixfacts.plans.model import DataModel
from mixfacts.reporting import log_report, logger
from mixfacts.sources.schemas import BUDGET_TABLES, SALES_TABLES, SCHEMAS
from mixfacts.sources.tables import Notes, StoredTable, overwrite_table

SALES_FACTS = "sell_out_own"
TOUCHPOINT_FACTS = "touchpoint_facts"
PUBLISHED_TABLES = (TOUCHPOINT_FACTS, SALES_FACTS)

_INPUTS = {SALES_FACTS: (*SALES_TABLES, "hcp_map"), TOUCHPOINT_FACTS: tuple(SCHEMAS)}


@dataclass(frozen=True)
class _Publication:
    """A fact table with its reports and quarantined rows."""

    facts: DataFrame
    reports: dict[str, DataFrame]
    quarantine: dict[str, DataFrame] = field(default_factory=dict)
    unadjusted_units: DataFrame | None = None


def publish(
    model: DataModel,
    tables: Sequence[str] = PUBLISHED_TABLES,
    *,
    resume: bool = False,
    stop_after: int | None = None,
    file_format: str = "parquet",
) -> list[str]:
    """Build, validate and write the fact tables, and return the names of those written.

    Nothing is written if an input lacks a declared column, the calibration factor is invalid, or
    spend does not reconcile with the budgets in one of the ``gate_years``.

    Each table stores its lineage: the input files and rules it was built from. With ``resume``,
    tables with unchanged lineage are skipped, which completes an interrupted run. ``stop_after``
    ends the run once that many tables are written, although all are validated first.
    """
    if unknown := sorted(set(tables) - set(PUBLISHED_TABLES)):
        raise ConfigurationError(f"not among the fact tables: {', '.join(unknown)}")
    spark, output = model.spark, model.output
    targets = {
        t: StoredTable(spark, f"{output}/{t}", file_format=file_format) for t in tables
    }
    lineage = dict(
        zip(
            tables,
            concurrently(spark, *(partial(_build_lineage, model, t) for t in tables)),
        )
    )
    pending = [t for t in tables if not (resume and targets[t].notes == lineage[t])]
    if not pending:
        logger.info("the tables in %s are up to date", output)
        return []

    # Loading validates the columns before any heavy work; building either table checks the factor.
    model.inputs.named(*{name for table in pending for name in _INPUTS[table]})
    to_write = pending[:stop_after]
    if SALES_FACTS in to_write and model.sales_census is not None:
        logger.info(
            "the prescriber map is too large to broadcast; frequent prescribers are salted"
        )
    checks = [partial(_check_spend, model)] if TOUCHPOINT_FACTS in pending else []
    publications = concurrently(
        spark, *(partial(_BUILDERS[t], model) for t in to_write), *checks
    )
    writes = (
        partial(_write_publication, publication, targets[table], lineage[table], output)
        for table, publication in zip(to_write, publications)
    )
    concurrently(spark, *writes)
    return to_write


def read_published(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read the current version of a fact, report or quarantine table under ``output``."""
    return StoredTable(spark, f"{output}/{table}").read()


def expose_as_view(spark: SparkSession, output: str, table: str, database: str) -> None:
    """Register a published fact table as the view ``<database>.<table>``."""
    StoredTable(spark, f"{output}/{table}").create_view(f"{database}.{table}")


def publish_report(output: str, name: str, rows: DataFrame) -> None:
    """Write a small report under ``reports/`` and log its rows."""
    log_report(name, overwrite_table(rows, f"{output}/reports/{name}"))


def _build_lineage(model: DataModel, table: str) -> Notes:
    return {
        "inputs": model.inputs.fingerprint(_INPUTS[table]),
        "rules": repr(model.rules),
    }


def _check_spend(model: DataModel) -> None:
    unbalanced = model.reconciliation.filter(col("status") != OK)
    log_report("unbalanced budget", unbalanced, logging.WARNING)
    require_balanced(model.reconciliation, model.rules.gate_years)


def _build_sales(model: DataModel) -> _Publication:
    reports = {
        "unmatched_sales": compute_unmatched_share(model.sales_sums),
        "lost_volume": sum_unmatched_volume(model.sales_sums, model.rules),
        "calibration": model.funnel_coverage,
    }
    return _Publication(model.sales_facts, reports)


def _build_touchpoints(model: DataModel) -> _Publication:
    reports = {
        "unmatched_activity": compute_unmatched_share(
            model.activity_sums.filter(~col("by_market"))
        ),
        "unit_rules": model.unit_rules,
        "reconciliation": model.reconciliation,
    }
    quarantine = {
        t: filter_invalid_rows(model.inputs[t], grain)
        for grain, t in BUDGET_TABLES.items()
    }
    quarantine["tv_ratings"] = filter_invalid_airings(
        model.inputs["tv_ratings"], model.rules
    )
    units = unadjusted_units(get_feed_units(model.activity_sums), model.unit_rules)
    return _Publication(model.touchpoint_facts, reports, quarantine, units)


_BUILDERS = {SALES_FACTS: _build_sales, TOUCHPOINT_FACTS: _build_touchpoints}


def _write_publication(
    publication: _Publication, table: StoredTable, origin: Notes, output: str
) -> None:
    def write_quarantine(name: str, rows: DataFrame) -> None:
        overwrite_table(rows, f"{output}/quarantine/{name}")

    def report_unadjusted_units() -> None:
        if publication.unadjusted_units is not None:
            report_unadjusted(
                publication.unadjusted_units, f"{output}/reports/unadjusted_units"
            )

    # Commit the fact table last, so that a table marked complete always has its reports.
    commit, *_ = concurrently(
        table.spark,
        partial(table.prepare, publication.facts, origin),
        report_unadjusted_units,
        *(
            partial(publish_report, output, *item)
            for item in publication.reports.items()
        ),
        *(partial(write_quarantine, *item) for item in publication.quarantine.items()),
    )
    commit()
    logger.info("published %s", table.path)
