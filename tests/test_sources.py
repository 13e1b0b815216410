"""Tests for loading inputs by name and updating tables atomically."""

import json
import math
import re
from datetime import date, datetime
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, coalesce, col, lit, rand

from mixfacts import Inputs, Location, Rules
from mixfacts.columns import DATE, GEO, PRODUCT, TOUCHPOINT
from mixfacts.errors import ConfigurationError, InputError
from mixfacts.operators.calibration import filter_calibration_rows
from mixfacts.operators.frames import combine
from mixfacts.sources import batches, scratch
from mixfacts.sources.batches import BatchTable
from mixfacts.sources.formats import FORMATS, write_options
from mixfacts.sources.profile import profile_columns
from mixfacts.sources.schemas import SCHEMAS
from mixfacts.sources.scratch import materialize, get_checkpoint_dir
from mixfacts.sources.tables import StoredTable, overwrite_table
from tests.compare import assert_same_table, get_physical_plan, collect_sorted_rows
from tests.tables import make_df, make_input_df, write_inputs

# Synthetic strings that file formats often fail to round-trip.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    'say "x", twice',
    "a\nb",
    "a\r\nb",
    "\\",
    "#é",
    "null",
    '""',
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -0.0, 0.1 + 0.2, 1e-300]


@pytest.mark.parametrize("file_format", FORMATS)
def test_every_format_round_trips_edge_case_values(spark, tmp_path, file_format):
    rows = [{"id": text} for text in EDGE_CASE_STRINGS] + [
        {"value": n} for n in EDGE_CASE_NUMBERS
    ]
    rows += [{"day": None, "loaded_at": datetime(2021, 3, 28, 2, 30, 1, 123456)}] * 2
    sales_df = make_input_df(spark, "sell_out", *rows)
    sales_df.write.save(
        f"{tmp_path}/sell_out.{file_format}", **write_options(file_format)
    )
    inputs = Inputs(spark, [Location(str(tmp_path), file_format, ["sell_out"])])
    assert_same_table(inputs["sell_out"], sales_df)
    assert_same_table(
        overwrite_table(sales_df, f"{tmp_path}/stored", file_format), sales_df
    )


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    header = "total_spend,note,internal_touchpoint_code,year,internal_product_code"
    (tmp_path / "budget_year.csv").write_text(f"{header}\n5,checked,tv,2020,AM\n")
    inputs = Inputs(spark, [Location(str(tmp_path), "csv", ["budget_year"])])
    assert collect_sorted_rows(inputs["budget_year"]) == [("2020", "AM", "tv", "5")]


def test_columns_are_cast_to_declared_types(spark, tmp_path):
    numeric_columns = {"year": lit(2020.0), "total_spend": lit(12_500_000.25)}
    budget_df = make_input_df(spark, "budget_year", {"total_spend": "12500000.25"})
    budget_df.withColumns(numeric_columns).write.parquet(
        f"{tmp_path}/budget_year.parquet"
    )
    ratings_df = make_input_df(spark, "tv_ratings", {"geo": "1001"}, {"geo": None})
    cast_columns = {
        GEO: coalesce(col(GEO).cast("double"), lit(math.nan)),
        DATE: col(DATE).cast("timestamp_ntz"),
        "value": col("value").cast("int"),
    }
    ratings_df.withColumns(cast_columns).write.parquet(f"{tmp_path}/tv_ratings.parquet")
    inputs = Inputs.from_folder(spark, str(tmp_path))
    assert_same_table(inputs["budget_year"], budget_df)
    assert_same_table(inputs["tv_ratings"], ratings_df)


@pytest.mark.parametrize("file_format", FORMATS)
def test_missing_column_raises_in_every_format(spark, tmp_path, file_format):
    incomplete_df = make_input_df(spark, "budget_year", {}).drop("total_spend")
    incomplete_df.write.save(
        f"{tmp_path}/budget_year.{file_format}", **write_options(file_format)
    )
    with pytest.raises(InputError, match="lacks declared columns: total_spend"):
        Inputs(spark, [Location(str(tmp_path), file_format, ["budget_year"])])[
            "budget_year"
        ]


def test_json_input_allows_omitted_null_fields_and_empty_files(spark, tmp_path):
    records = ({"year": "2020", PRODUCT: "AM"}, {TOUCHPOINT: "tv", "total_spend": "5"})
    (tmp_path / "budget_year.json").write_text("\n".join(map(json.dumps, records)))
    (tmp_path / "hcp_map.json").touch()
    inputs = Inputs(
        spark, [Location(str(tmp_path), "json", ["budget_year", "hcp_map"])]
    )
    assert collect_sorted_rows(inputs["budget_year"]) == [
        (None, None, "tv", "5"),
        ("2020", "AM", None, None),
    ]
    assert inputs["hcp_map"].isEmpty()


def test_catalog_table_input_supports_partition_pruning(spark):
    sales_df = make_input_df(spark, "sell_out", {}, {"day": date(2020, 1, 4)})
    spark.sql("CREATE DATABASE lake")
    sales_df.write.partitionBy(DATE).saveAsTable("lake.sell_out")
    inputs = Inputs(spark, [Location("lake", "table", ["sell_out"])])
    assert inputs.fingerprint(["sell_out"]) != inputs.fingerprint(["sell_out"])
    assert_same_table(inputs["sell_out"], sales_df)
    assert inputs.stream("sell_out").dtypes == sales_df.dtypes
    plan = get_physical_plan(
        filter_calibration_rows(inputs["sell_out"], Rules()), "formatted"
    )
    assert re.search(r"PartitionFilters: .*>= 2021-07-01", plan)


def test_duplicate_input_source_is_rejected(spark):
    with pytest.raises(ConfigurationError, match="twice"):
        Inputs(spark, [Location("anywhere", tables=["sell_out"])] * 2)


def test_separate_feeds_are_unioned_and_tagged_with_feed_name(spark, tmp_path):
    for value, feed in enumerate(("calls", "samples")):
        feed_df = make_input_df(spark, "field_activity", {"value": value}).drop("feed")
        feed_df.write.parquet(f"{tmp_path}/{feed}.parquet")
    location = Location(str(tmp_path), feeds={"field_activity": ["calls", "samples"]})
    loaded_df = Inputs(spark, [location])["field_activity"]
    assert collect_sorted_rows(loaded_df, "feed", "value") == [
        ("calls", 0),
        ("samples", 1),
    ]


@pytest.mark.parametrize(
    ("table", "message"),
    [
        ("sales", "unknown input"),
        ("hcp_map", "no location"),
        ("sell_out", "cannot load"),
    ],
)
def test_missing_input_raises_descriptive_error(spark, tmp_path, table, message):
    with pytest.raises(InputError, match=message):
        Inputs(spark, [Location(str(tmp_path), tables=["sell_out"])])[table]


@pytest.mark.parametrize(
    "settings",
    [{"format": "xlsx"}, {"tables": ["sales"]}, {"feeds": {"sell_out": ["north"]}}],
)
def test_location_rejects_invalid_settings(settings):
    with pytest.raises(ConfigurationError):
        Location("anywhere", **settings)


def test_fingerprint_does_not_cover_files_added_after_load(spark, tmp_path):
    inputs = Inputs.from_folder(spark, write_inputs(tmp_path, {"sell_out": [{}]}))
    initial_fingerprint = inputs.fingerprint(["sell_out"])
    assert inputs.reopened().fingerprint(["sell_out"]) == initial_fingerprint
    assert inputs["sell_out"].count() == 1

    write_inputs(tmp_path, {"sell_out": [{}]})
    assert inputs["sell_out"].count() == 1
    new_fingerprint = inputs.reopened().fingerprint(["sell_out"])
    assert new_fingerprint not in (
        initial_fingerprint,
        inputs.fingerprint(["sell_out"]),
    )


def test_profile_counts_missing_values_distinct_values_and_code_points(spark):
    rows = [("é\U0001f48a", 0.0), ("", -0.0), (None, math.nan), ("", None)]
    tables = {
        "filled": make_df(spark, "code string, amount double", rows),
        "empty": make_df(spark, "code string", []),
    }
    assert collect_sorted_rows(profile_columns(tables)) == [
        ("empty", "code", 0, 0, 0, 0),
        ("filled", "amount", 4, 2, 1, None),
        ("filled", "code", 4, 1, 2, 2),
    ]


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    path = str(tmp_path / "table")
    overwrite_table(spark.range(3), path)
    failing_df = spark.range(8).filter(assert_true(col("id") < 7).isNull())
    with pytest.raises(PySparkException):
        overwrite_table(failing_df, path)
    assert collect_sorted_rows(StoredTable(spark, path).read()) == [(0,), (1,), (2,)]
    assert spark.read.parquet(path).count() == 3


def test_replace_exposes_only_current_rows_and_retains_old_versions(spark, tmp_path):
    path = str(tmp_path / "table")
    overwrite_table(spark.range(1), path)
    for version in (2, 3):
        table = StoredTable(spark, path)
        assert table.notes.get("number", 1) == version - 1
        table.replace(table.read().withColumn("id", col("id") + 1), {"number": version})
    assert collect_sorted_rows(spark.read.parquet(path)) == [(2,)]
    assert len(list((tmp_path / "_replaced").iterdir())) == 2


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    empty_df = spark.range(0).withColumn("part", lit("a"))
    table = StoredTable(spark, str(tmp_path / "table")).replace(
        empty_df, partition_by="part"
    )
    assert table.read().dtypes == empty_df.dtypes and table.read().isEmpty()


def test_compaction_limits_folder_count_and_preserves_folders_from_other_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "FOLDERS_PER_MERGE", 2)

    def open_table():
        return BatchTable(spark, str(tmp_path), partial(combine, measures={"n": F.sum}))

    batch_df = spark.range(2, numPartitions=1).withColumn("n", lit(1).cast("long"))
    open_table().add(batch_df)
    table = open_table()
    for batch_number in range(1, 18):
        table.add(batch_df, {"number": batch_number})
        assert len(list(tmp_path.glob("batches-*"))) <= 7
    (tmp_path / "batches-00000018-00000018").mkdir()

    table = open_table()
    assert (table.notes, collect_sorted_rows(table.read())) == (
        {"number": 17},
        [(0, 18), (1, 18)],
    )
    assert len(table.read().inputFiles()) == 2
    assert [path[-2:] for path in table.unused_folders()] == ["00", "16", "18"]


def test_staged_table_preserves_all_rows_regardless_of_size(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SMALL_ROWS", 3)
    small_df = scratch.stage_small_table(spark.range(3))
    large_df = scratch.stage_small_table(spark.range(5))
    assert (small_df.count(), large_df.count()) == (3, 5)
    assert large_df.inputFiles() and not small_df.inputFiles()


def test_extra_field_activity_columns_are_inferred_from_any_json_line(spark, tmp_path):
    record = dict.fromkeys(SCHEMAS["field_activity"].names)
    lines = json.dumps(record), json.dumps({**record, "rep.id": "r7"})
    (tmp_path / "field_activity.json").write_text("\n".join(lines))
    inputs = Inputs(spark, [Location(str(tmp_path), "json", ["field_activity"])])
    assert inputs["field_activity"].columns == list(record)
    assert collect_sorted_rows(inputs.with_extras("field_activity"), "rep.id") == [
        (None,),
        ("r7",),
    ]


def test_materialize_is_idempotent(spark):
    materialized_df = materialize(spark.range(3).withColumn("draw", rand()))
    assert materialize(materialized_df) is materialized_df


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(make_cluster_session({"spark.checkpoint.dir": "hdfs:///c"}))
        == "hdfs:///c"
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
