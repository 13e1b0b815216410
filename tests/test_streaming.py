"""Tests for streaming jobs across multiple batches, restarts and crash recovery."""

import math
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from mixfacts import DataModel, Inputs
from mixfacts.columns import CHANNEL, DATE, GEO, PRODUCT
from mixfacts.errors import InputError, StorageError
from mixfacts.sources.batches import BatchTable
from mixfacts.streaming.jobs import STREAMS, keep_field_activity, read_streamed_table
from mixfacts.streaming.sinks import SinkTarget
from tests.compare import collect_sorted_rows
from tests.tables import SATURDAY, write_inputs

FUTURE_TIMESTAMP = datetime(2025, 1, 1, 12)


class StreamingJobHarness:
    """Test harness that writes input files to a landing directory and runs a streaming job."""

    def __init__(self, spark, base_dir, name, **initial_tables):
        self.folder, self.name = base_dir / "in", name
        inputs = Inputs.from_folder(spark, write_inputs(self.folder, initial_tables))
        self.model = DataModel(inputs, output=str(base_dir / "out"))

    def deliver(self, **rows_by_table):
        write_inputs(self.folder, rows_by_table)
        job, table_names = STREAMS[self.name]
        job(self.model, *map(self.model.inputs.stream, table_names)).awaitTermination()
        return read_streamed_table(self.model, self.name)

    def deliver_and_crash(self, monkeypatch, **rows_by_table):
        """Simulate a crash after the sink writes the batch but before Spark commits it."""
        original_apply = SinkTarget.apply

        def apply_then_fail(*args):
            original_apply(*args)
            raise RuntimeError("lost the process")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(SinkTarget, "apply", apply_then_fail)
            self.deliver(**rows_by_table)


def test_records_are_counted_exactly_once_across_batches_and_crash(
    spark, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(spark, tmp_path, "field_activity", hcp_map=[{}])
    harness.deliver(
        field_activity=[{}, {}, {"value": None}, {"value": 0.0}, {"id": "unknown"}]
    )
    duplicate_rows = [
        {"value": v, "feed": "samples", "loaded_at": FUTURE_TIMESTAMP}
        for v in (1, math.nan, -0.0)
    ]
    monday_row = {"day": date(2021, 7, 5)}
    harness.deliver_and_crash(monkeypatch, field_activity=[*duplicate_rows, monday_row])
    totals_df = harness.deliver(field_activity=[monday_row, {"value": 5}])
    assert collect_sorted_rows(totals_df, DATE, "value", "records") == [
        (SATURDAY, 7, 5)
    ]


def test_running_stream_processes_multiple_batches_and_preserves_session_conf(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, "field_activity", hcp_map=[{}], field_activity=[{}]
    )
    original_conf = spark.conf.getAll
    activity_df = harness.model.inputs.stream("field_activity", max_files_per_batch=1)
    query = keep_field_activity(harness.model, activity_df, every="100 milliseconds")
    try:
        for rows in ([{}], [{}, {"value": 2}]):
            write_inputs(harness.folder, {"field_activity": rows})
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        read_streamed_table(harness.model, harness.name), "value", "records"
    ) == [(3, 2)]
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_sales_are_rounded_after_summing_all_batches(spark, tmp_path, monkeypatch):
    harness = StreamingJobHarness(spark, tmp_path, "sales_with_total", hcp_map=[{}])
    initial_df = harness.deliver(
        sell_out=[{"volume": 0.5}, {"channel": "trx", "volume": 9}]
    )
    assert collect_sorted_rows(initial_df, CHANNEL, "derived", "volume") == [
        ("nbrx_old", False, 0),
        ("trx", False, 9),
        ("trx", True, 0),
    ]
    harness.deliver_and_crash(monkeypatch, sell_out=[{"volume": 0.5}])
    final_df = harness.deliver(sell_out=[{"channel": "cbrx", "volume": 2.25}])
    assert collect_sorted_rows(final_df, CHANNEL, "derived", "volume") == [
        ("cbrx", False, 2.25),
        ("nbrx_old", False, 1),
        ("trx", False, 9),
        ("trx", True, 3.25),
    ]


def test_late_row_updates_only_its_key_and_total(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "sales_with_total", hcp_map=[{}])
    harness.deliver(sell_out=[{"day": date(2021, 7, day)} for day in range(1, 31)])
    assert harness.deliver(sell_out=[{"volume": 2}]).count() == 60
    latest_batch_df = spark.read.parquet(
        str(max(tmp_path.glob("out/streams/sales_with_total/batches-*")))
    )
    assert collect_sorted_rows(latest_batch_df, CHANNEL, "volume") == [
        ("nbrx_old", 3),
        ("trx", 3),
    ]


def test_rejected_airings_are_quarantined_exactly_once(spark, tmp_path, monkeypatch):
    bridge_rows = [
        {"in_region": 4},
        {"in_region": 4},
        {"in_region": 0},
        {"geo": None, "region": "R2"},
    ]
    harness = StreamingJobHarness(
        spark, tmp_path, "tv_ratings", market_bridge=bridge_rows
    )
    rejected_rows = [{"geo": "x"}, {"geo": "x"}, {"geo": "7"}, {"metric": None}]
    harness.deliver_and_crash(
        monkeypatch, tv_ratings=[{"value": 8}, {"unit": "spots"}, *rejected_rows]
    )
    ratings_df = harness.deliver(
        tv_ratings=[{"value": None, "loaded_at": FUTURE_TIMESTAMP}]
    )
    assert collect_sorted_rows(
        ratings_df, GEO, "value", "airings", "last_loaded_on"
    ) == [("R1", 4, 6, FUTURE_TIMESTAMP.date())]
    assert collect_sorted_rows(
        read_streamed_table(harness.model, "tv_quarantine"), GEO, "reason"
    ) == [
        ("1", "null_key"),
        ("7", "no_region"),
        ("x", "unreadable_market"),
        ("x", "unreadable_market"),
    ]


def test_unmatched_prescribers_are_reported_with_reason(shuffling_spark, tmp_path):
    hcp_map = [{}, {"region": None}, {"id": "b", "region": None}]
    harness = StreamingJobHarness(
        shuffling_spark, tmp_path, "unmatched_prescribers", hcp_map=hcp_map
    )
    harness.deliver(
        sell_out=[{}, {"id": "b"}, {"id": None, "day": None, "volume": None}]
    )
    earlier_date = date(2020, 1, 4)
    unmatched_df = harness.deliver(sell_out=[{"id": "b", "day": earlier_date}])
    assert collect_sorted_rows(unmatched_df.drop("product")) == [
        (None, "not_in_map", 1, 0, None, None),
        ("b", "null_region", 2, 2, earlier_date, SATURDAY),
    ]


def test_billed_spend_replaces_planned_spend_then_accumulates(
    spark, tmp_path, monkeypatch
):
    budget_row = {"semester": "H22022", "touchpoint": "digital_video"}
    budget_rows = [budget_row, budget_row, {**budget_row, "product": "P4"}]
    harness = StreamingJobHarness(
        spark, tmp_path, "budget_refresh", budget_semester=budget_rows
    )
    assert (
        collect_sorted_rows(harness.deliver(), "total_spend", "billed_rows")
        == [(100, 0)] * 3
    )
    spend_row = {"unit": "spend", "day": date(2022, 8, 6), "value": 7}
    harness.deliver_and_crash(
        monkeypatch, digital_media=[spend_row, {**spend_row, "product": "AM"}]
    )
    budget_df = harness.deliver(
        digital_media=[spend_row, {**spend_row, "value": None}, {"unit": "spend"}]
    )
    assert collect_sorted_rows(
        budget_df, PRODUCT, "total_spend", "planned_spend", "billed_rows"
    ) == [
        ("P3", 14, 100, 3),
        ("P3", 14, 100, 3),
        ("P4", 100, 100, 0),
    ]


def test_drift_does_not_depend_on_stream_arrival_order(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "calibration_drift")
    july = date(2021, 7, 1)
    assert collect_sorted_rows(harness.deliver(rx_funnel=[{}])) == [
        ("P3", july, 1, 0, None)
    ]
    drift_df = harness.deliver(sell_out=[{"volume": 4}, {"channel": "cbrx"}])
    assert collect_sorted_rows(drift_df) == [("P3", july, 1, 4, 0.25)]


def test_streaming_source_must_be_a_directory(spark, tmp_path):
    (tmp_path / "sell_out.parquet").touch()
    for table in ("sell_out", "rx_funnel"):
        with pytest.raises(InputError, match="must be a folder"):
            Inputs.from_folder(spark, str(tmp_path)).stream(table)


def test_sink_rejects_batches_from_another_checkpoint(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    target = SinkTarget(table, table.add)
    target.apply(spark.range(1), "first stream", 5)
    with pytest.raises(StorageError, match="another checkpoint"):
        target.apply(spark.range(1), "second stream", 0)
