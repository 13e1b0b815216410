"""Tests for publishing fact tables: write order, resuming and failure handling."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from mixfacts import DataModel, Inputs, Rules, publish, read_published
from mixfacts.audits.queries import validate_published_facts
from mixfacts.columns import CHANNEL, DATE
from mixfacts.errors import (
    CalibrationError,
    InputError,
    ReconciliationError,
    StorageError,
)
from mixfacts.plans.publish import SALES_FACTS, TOUCHPOINT_FACTS
from mixfacts.plans.queries import build_data_model
from mixfacts.sources.schemas import FACT_TABLES, SCHEMAS
from tests.compare import collect_sorted_rows
from tests.tables import make_input_df, write_inputs

# 2021 detailing spend is under-allocated: AM's generic detailing rows count toward the total
# but get no rate.
INPUTS = {
    "sell_out": [{}, {"id": "unknown", "volume": 3}],
    "rx_funnel": [{"channel": "nbrx_funnel", "volume": 2}],
    "field_activity": [
        {"product": "AM", "touchpoint": "detailing"},
        {"product": "AM", "touchpoint": "detailing_pulm_sf"},
    ],
    "hcp_map": [{}, {"product": "AM"}],
    "budget_semester": [
        {"product": "AM", "touchpoint": "detailing"},
        {"total_spend": "tbd"},
    ],
}


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_resume_completes_interrupted_run_without_rewriting_tables(
    spark, tmp_path, caplog
):
    input_dir = write_inputs(tmp_path / "in", INPUTS)
    output_dir = str(tmp_path / "out")

    def run_publish(**options):
        model = DataModel(Inputs.from_folder(spark, input_dir), output=output_dir)
        return publish(model, resume=True, **options)

    assert run_publish(stop_after=1) == [TOUCHPOINT_FACTS]
    with pytest.raises(StorageError):
        read_published(spark, output_dir, SALES_FACTS)
    touchpoint_mtimes = get_file_mtimes(f"{output_dir}/{TOUCHPOINT_FACTS}")

    assert run_publish() == [SALES_FACTS]
    assert get_file_mtimes(f"{output_dir}/{TOUCHPOINT_FACTS}") == touchpoint_mtimes
    all_mtimes = get_file_mtimes(output_dir)
    assert run_publish() == []
    assert get_file_mtimes(output_dir) == all_mtimes

    def read_rows(name, *columns):
        return collect_sorted_rows(read_published(spark, output_dir, name), *columns)

    volumes = dict(read_rows(SALES_FACTS, CHANNEL, "volume"))
    assert volumes == {"nbrx_funnel": 4, "nbrx_old": 1, "trx": 1}
    assert read_rows(TOUCHPOINT_FACTS, "value") == [(1,), (1,), (50,)]
    assert read_rows("reports/calibration") == [(2, 4, 0.5)]
    assert ("sell_out", 2, 1, 50) in read_rows("reports/unmatched_sales")
    assert ("sell_out", "nbrx", 1, 3, 4, 0.75) in read_rows("reports/lost_volume")
    assert read_rows("reports/unmatched_activity") == [("field_activity", 2, 0, 0)]
    assert read_rows("reports/unit_rules", "feed", "rule") == [
        ("field_activity", "none")
    ]
    assert read_rows("reports/unadjusted_units") == [("field_activity", "packs")]
    assert (
        "no adjustment applies: feed='field_activity', units=['packs']" in caplog.text
    )
    assert read_rows("reports/reconciliation", "status") == [("mismatch",)]
    assert read_rows("quarantine/budget_semester", "total_spend") == [("tbd",)]

    write_inputs(tmp_path / "in", {"sell_out": [{"channel": "cbrx", "volume": 5}]})
    assert run_publish(tables=[SALES_FACTS]) == [SALES_FACTS]
    assert read_rows(SALES_FACTS, "volume") == [(1,), (4,), (5,), (6,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/{SALES_FACTS}")
    ) == read_rows(SALES_FACTS)


@pytest.mark.parametrize(
    ("changes", "error"),
    [
        ({"rules": Rules(gate_years=(2021,))}, ReconciliationError),
        ({"rx_funnel": []}, CalibrationError),
    ],
)
def test_failed_check_writes_nothing(model_of, tmp_path, changes, error):
    with pytest.raises(error):
        publish(model_of(output=str(tmp_path), **{**INPUTS, **changes}))
    assert not get_file_mtimes(tmp_path)


def test_facts_are_not_promoted_if_report_write_fails(model_of, tmp_path):
    (tmp_path / "reports").mkdir()
    (tmp_path / "reports/calibration").write_text(
        "a file where the report's folder belongs"
    )
    with pytest.raises(StorageError, match="calibration"):
        publish(model_of(output=str(tmp_path), **INPUTS), [SALES_FACTS])
    assert not (tmp_path / SALES_FACTS).exists()


def test_missing_budget_column_writes_nothing(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", INPUTS)
    incomplete_df = make_input_df(spark, "budget_year", {}).drop("total_spend")
    incomplete_df.write.parquet(f"{input_dir}/budget_year.parquet", mode="overwrite")
    with pytest.raises(InputError, match="total_spend"):
        publish(
            DataModel(
                Inputs.from_folder(spark, input_dir), output=str(tmp_path / "out")
            )
        )
    assert not (tmp_path / "out").exists()


def test_declared_dimension_is_preserved_through_dedup_aggregation_and_pricing(
    spark, model_of
):
    duplicate_rows = [{"volume": 0.5}] * 2
    base_tables = model_of(
        sell_out=duplicate_rows,
        rx_funnel=duplicate_rows,
        field_activity=[{}] * 3,
        hcp_map=[{}],
        budget_semester=[{}],
    ).inputs.named(*SCHEMAS)
    row_number = F.row_number().over(Window.orderBy(DATE))
    team = when(row_number == 1, "north").otherwise("south")
    team_tables = {
        name: base_tables[name].withColumns({"team": team, "rep": row_number})
        for name in FACT_TABLES
    }
    del team_tables["competitor_tv"]

    def build_facts(tables):
        model = DataModel(Inputs.from_frames(spark, tables), Rules(dimensions=["team"]))
        return build_data_model(spark, model)

    facts_df = build_facts(base_tables | team_tables)
    assert collect_sorted_rows(
        facts_df.filter("metric IS NOT NULL"), "metric", "team", "value"
    ) == [
        ("packs", "north", 1),
        ("packs", "south", 2),
        ("spend_value", "north", pytest.approx(100 / 3)),
        ("spend_value", "south", pytest.approx(200 / 3)),
    ]
    expected_team_rows = [
        ("nbrx_old", name, 0) for name in ("north", "north", "south", "south")
    ]
    sales_df = facts_df.filter("metric IS NULL")
    assert collect_sorted_rows(sales_df, CHANNEL, "team", "volume") == [
        *expected_team_rows,
        ("trx", None, 0),
    ]
    with pytest.raises(InputError, match="lacks declared dimensions: team"):
        build_facts(
            base_tables | team_tables | {"consumer_mail": base_tables["consumer_mail"]}
        )


def test_validation_reads_published_tables_and_writes_findings(spark, model_of):
    invalid_row = {"geo": "501", "day": date(2021, 7, 5), "value": None}
    model = model_of(
        **INPUTS, competitor_tv=[{}, invalid_row, invalid_row, {"unit": None}]
    )
    publish(model)
    facts_path = model.output.removeprefix("file:") + f"/{TOUCHPOINT_FACTS}"
    mtimes_before = get_file_mtimes(facts_path)
    summary_df = validate_published_facts(spark, model)
    assert (
        summary_df.count() == 12
        and mtimes_before
        and get_file_mtimes(facts_path) == mtimes_before
    )
    assert collect_sorted_rows(
        summary_df.filter("failed_rows > 0"), "check_name", "row_count", "failed_rows"
    ) == [
        ("missing_value", 7, 2),
        ("no_counterpart", 7, 5),
        ("null_key", 7, 1),
        ("off_week", 7, 2),
        ("repeated_key", 7, 2),
        ("unknown_region", 7, 2),
    ]
    assert (
        read_published(spark, model.output, f"findings/{TOUCHPOINT_FACTS}").count() == 6
    )
