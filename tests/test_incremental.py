"""Tests for incremental table updates with late, duplicate and modified deliveries."""

from datetime import date, datetime, timedelta

import pytest

from mixfacts import DataModel, Inputs
from mixfacts.columns import DATE
from mixfacts.errors import InputError
from mixfacts.plans import incremental, queries
from mixfacts.plans.map_history import MapHistory, realign_sales
from mixfacts.sources.tables import StoredTable
from tests.compare import collect_sorted_rows
from tests.tables import SATURDAY, make_df, make_input_df, write_inputs
from tests.test_publish import get_file_mtimes


def rerun(spark, base_dir, job, **rows_by_table):
    """Write additional input files and rerun the job against the same output directory."""
    inputs = Inputs.from_folder(spark, write_inputs(base_dir / "in", rows_by_table))
    return job(spark, DataModel(inputs, output=str(base_dir / "out")))


def test_upsert_ingests_new_files_regardless_of_row_load_time(spark, tmp_path):
    def run_upsert(*records):
        sales_rows = [
            {"volume": volume, "loaded_at": datetime(2023, *month_day)}
            for volume, month_day in records
        ]
        stored_df = rerun(
            spark, tmp_path, queries.upsert_sales_deliveries, sell_out=sales_rows
        )
        return collect_sorted_rows(stored_df, "volume", "last_loaded_on")

    write_inputs(tmp_path / "in", {"hcp_map": [{}]})
    assert run_upsert() == []
    assert run_upsert((1, (2, 6))) == [(1, date(2023, 2, 6))]
    assert run_upsert((10, (2, 6)), (100, (1, 30))) == [(111, date(2023, 2, 6))]
    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert (
        run_upsert() == [(111, date(2023, 2, 6))]
        and get_file_mtimes(tmp_path / "out") == mtimes_before
    )
    assert run_upsert((1, (4, 8)), (1, (4, 8))) == [(113, date(2023, 4, 8))]


def test_modified_delivery_writes_only_changed_keys_and_is_idempotent(
    spark, model_of, tmp_path
):
    lookup = model_of(hcp_map=[{}]).lookup

    def apply_delivery(*rows):
        table = incremental.RegionalSales(spark, str(tmp_path))
        (delivery,) = table.pending(
            make_input_df(spark, "sell_out", *rows), lookup, date.max
        )
        assert table.apply(delivery) and not table.apply(delivery)
        return (
            table.read(),
            spark.read.parquet(str(max(tmp_path.glob("batches-*")))).count(),
        )

    weekly_rows = [{"day": SATURDAY - timedelta(weeks=offset)} for offset in range(100)]
    assert apply_delivery(*weekly_rows)[1] == 100
    stored_df, written_count = apply_delivery(*weekly_rows[:-1], weekly_rows[0])
    assert (stored_df.count(), written_count) == (99, 2)
    assert collect_sorted_rows(stored_df.filter("volume <> 1"), DATE, "volume") == [
        (SATURDAY, 2)
    ]


def test_contact_append_keeps_earliest_loaded_record(spark, tmp_path):
    late_row = {"loaded_at": datetime(2022, 1, 1), "feed": "a"}
    deliveries = (
        [{"feed": "c"}, {"feed": "b"}, {"day": None}],
        [late_row, {**late_row, "day": None}, {**late_row, "value": 2}],
    )
    for rows in ([], *deliveries, deliveries[-1]):
        contacts_df = rerun(
            spark, tmp_path, queries.append_new_field_contacts, field_activity=rows
        )
    assert collect_sorted_rows(contacts_df, "first_feed", "value") == [
        ("a", 2),
        ("b", 1),
        ("calls", 1),
    ]


def test_empty_semester_overwrite_preserves_other_partitions(spark, tmp_path):
    old_date = date(2020, 1, 4)
    table = StoredTable(spark, str(tmp_path / "spend"))
    incremental.write_by_semester(
        table, make_input_df(spark, "competitor_tv", {"day": old_date}, {})
    )
    mtimes_before = get_file_mtimes(tmp_path / "spend/semester=H12020")
    other_semester_df = make_input_df(
        spark, "competitor_tv", {"day": old_date, "value": 9}
    )
    incremental.overwrite_semester(table, other_semester_df, "H22021")
    assert collect_sorted_rows(spark.read.parquet(table.path), DATE, "value") == [
        (old_date, 1)
    ]
    assert (
        mtimes_before
        and get_file_mtimes(tmp_path / "spend/semester=H12020") == mtimes_before
    )


def test_repricing_changes_only_the_billed_semester(spark, model_of):
    billed_date = date(2022, 8, 6)
    video_budget = {"touchpoint": "digital_video"}
    model = model_of(
        digital_media=[
            {},
            {"day": billed_date},
            {"day": billed_date, "unit": "spend", "value": 70},
        ],
        budget_semester=[video_budget, {**video_budget, "semester": "H22022"}],
        **dict.fromkeys(("market_bridge", "sell_out", "rx_funnel"), [{}]),
    )
    impact_df = queries.reprice_semester(spark, model).drop(
        "region", "product", "touchpoint"
    )
    assert collect_sorted_rows(impact_df) == [
        ("H22021", 100, 100, 1),
        ("H22022", 100, 70, 1),
    ]


def test_late_sale_changes_calibration_factor_and_restates_funnel(spark, model_of):
    late_row = {"volume": 6, "id": "unknown", "loaded_at": datetime(2023, 3, 1)}
    model = model_of(
        sell_out=[{"volume": 2}, late_row],
        rx_funnel=[{"channel": "nbrx_funnel"}],
        hcp_map=[{}],
    )
    restated_df = queries.sales_restatement(spark, model)
    assert collect_sorted_rows(
        restated_df, "channel_code", "published_volume", "current_volume"
    ) == [
        ("nbrx_funnel", 2, 8),
        ("nbrx_old", 2, 2),
        ("trx", 2, 2),
    ]


def test_map_history_distinguishes_moves_from_returns_and_realigns_sales(
    spark, tmp_path
):
    def apply_snapshot(year, regions):
        rows = [("a", "P3", region) for region in regions]
        snapshot_df = make_df(
            spark, "hcp_id string, product string, region string", rows
        )
        MapHistory(spark, str(tmp_path)).apply(snapshot_df, date(year, 1, 1))

    for year, regions in zip(
        (2020, 2021, 2022, 2023, 2023), ("xx", ["y", None], "", "xz", "xz")
    ):
        apply_snapshot(year, regions)
    for year in (2022, 2023):
        with pytest.raises(InputError, match="cannot alter"):
            apply_snapshot(year, "y")

    history_df = MapHistory(spark, str(tmp_path)).read()
    intervals_df = history_df.selectExpr(
        "year(valid_from)", "year(valid_to)", "region", "change"
    )
    assert collect_sorted_rows(intervals_df) == [
        (2020, 2021, "x", "new"),
        (2021, 2022, "y", "moved"),
        (2023, None, "x", "returned"),
        (2023, None, "z", "returned"),
    ]
    sales_df = make_input_df(spark, "sell_out", {"volume": 5}, {"id": None})
    assert collect_sorted_rows(
        realign_sales(sales_df, history_df).drop("product", "semester")
    ) == [
        (None, 1, 1, 0, 0),
        ("x", 0, 5, 5, 0),
        ("y", 5, 0, 0, 5),
        ("z", 0, 5, 5, 0),
    ]
