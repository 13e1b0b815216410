"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    monotonically_increasing_id,
    month,
    nullif,
    spark_partition_id,
    when,
)

from mixfacts import DataModel, Inputs, Rules
from mixfacts.jobs import JOBS
from mixfacts.operators.distribution import with_totals_above
from mixfacts.operators.joins import (
    choose_salts,
    deduplicate_for_join,
    join_lookup,
    join_null_safe,
    join_summary,
)
from mixfacts.operators.sales import sum_regional_sales
from tests.compare import assert_same_table, get_physical_plan, collect_sorted_rows
from tests.tables import make_df, make_input_df


def make_skewed_data(spark, hot_key):
    """Return a DataFrame with a third of its rows duplicating `hot_key`, and a lookup with duplicate keys."""
    uniform_key = (col("id") % 5000).cast("string")
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(uniform_key)
    skewed_df = spark.range(60_000, numPartitions=32).select(key.alias("key"))
    lookup_rows = [(str(i), i) for i in range(4000)] + [(hot_key, -1), (hot_key, -2)]
    return skewed_df, make_df(spark, "key string, entry int", lookup_rows)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("join", [join_lookup, join_summary])
def test_salted_join_matches_unsalted_join(shuffling_spark, join, how):
    skewed_df, lookup_df = make_skewed_data(shuffling_spark, None)
    salted_df = join(skewed_df, lookup_df, ["key"], how)
    unsalted_df = join_null_safe(skewed_df, lookup_df, ["key"], how)
    assert_same_table(
        *(df.groupBy(*df.columns).count() for df in (salted_df, unsalted_df))
    )


@pytest.mark.parametrize(
    ("hot_key", "one_file"), [("pool", False), (None, False), ("pool", True)]
)
def test_hot_key_is_spread_across_partitions(spark, hot_key, one_file):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df, lookup_df = make_skewed_data(session, hot_key)
    if one_file:
        day = date_from_unix_date((monotonically_increasing_id() % 200).cast("int"))
        skewed_df = skewed_df.coalesce(1).withColumn("day", day)
    partition_counts_df = (
        join_lookup(skewed_df, lookup_df, ["key"]).groupBy(spark_partition_id()).count()
    )
    partition_sizes = [
        size for (size,) in collect_sorted_rows(partition_counts_df, "count")
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_salted_join_preserves_rows_when_shuffle_output_is_lost_mid_read(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df, lookup_df = make_skewed_data(session, "pool")
    row_iterator = join_lookup(skewed_df, lookup_df, ["key"]).toLocalIterator()
    first_row = next(row_iterator)
    # Simulate executor loss by unregistering all shuffle output.
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    expected = join_null_safe(skewed_df, lookup_df, ["key"], "left").collect()
    assert Counter([first_row, *row_iterator]) == Counter(expected)


def test_small_lookup_is_broadcast_and_only_regional_sums_are_shuffled(usual):
    plan = get_physical_plan(sum_regional_sales(usual.inputs["sell_out"], usual.lookup))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_sales_rows_are_shuffled_once_with_large_lookup(dirty):
    plan = get_physical_plan(sum_regional_sales(dirty.inputs["sell_out"], dirty.lookup))
    assert len(re.findall(r"Exchange hashpartitioning.*_salt", plan)) == 2
    assert plan.count("Exchange hashpartitioning") == 4


def test_field_records_are_shuffled_once_with_large_lookup(dirty):
    activity_df = make_input_df(
        dirty.spark, "field_activity", *({"id": str(n)} for n in range(5000))
    )
    tables = {"field_activity": activity_df, "hcp_map": dirty.inputs["hcp_map"]}
    totals_df = DataModel(Inputs.from_frames(dirty.spark, tables)).sum_activity(
        "field_activity"
    )
    # Two of the four exchanges shuffle the lookup, and one shuffles the regional sums.
    assert get_physical_plan(totals_df).count("Exchange hashpartitioning") == 4


@pytest.mark.parametrize("salt_count", [3, 30])
@pytest.mark.parametrize("copies", [0, 2])
def test_dedup_sharing_join_shuffle_removes_only_duplicates(
    shuffling_spark, salt_count, copies
):
    keys = [None, "", "a", "A", "unlisted"]
    amounts = [None, math.nan, 0.0, -0.0, 1.5]
    rows = [(key, amount) for key in keys for amount in amounts]
    df = make_df(shuffling_spark, "key string, `odd.name` double", rows * copies)
    lookup_rows = [(None, 1), ("", None), ("a", 2), ("a", 2), ("a", 3), ("A", 4)]
    lookup_df = make_df(shuffling_spark, "key string, entry int", lookup_rows)
    salts_df = make_df(
        shuffling_spark, "key string, _salts int", [(None, salt_count), ("a", 2)]
    )
    assert_same_table(
        join_lookup(
            deduplicate_for_join(df, ["key"], salts_df),
            lookup_df,
            ["key"],
            census=salts_df,
        ),
        join_null_safe(df.distinct(), lookup_df, ["key"], "left"),
    )


@pytest.mark.parametrize("hot_key", ["pool", None])
@pytest.mark.parametrize("all_copies", [False, True])
def test_hot_key_does_not_skew_dedup_partitions(spark, hot_key, all_copies):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df, _ = make_skewed_data(session, hot_key)
    is_duplicate = col("key").eqNullSafe(hot_key) & lit(all_copies)
    skewed_df = skewed_df.withColumn(
        "visit", when(~is_duplicate, monotonically_increasing_id())
    )
    deduped_df = deduplicate_for_join(
        skewed_df, ["key"], choose_salts(skewed_df, ["key"])
    )
    assert len(deduped_df.toArrow()) == (40_001 if all_copies else 60_000)
    shuffle_stages = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
    )
    partition_bytes = list(shuffle_stages.head().mapStats().get().bytesByPartitionId())
    assert max(partition_bytes) < sum(partition_bytes) / 8
    assert (
        shuffle_stages.head().getRuntimeStatistics().rowCount().get()
        == deduped_df.count()
    )


def test_hot_keys_are_identified_without_extra_join(shuffling_spark):
    skewed_df, _ = make_skewed_data(shuffling_spark, "pool")
    salts_df = make_df(
        shuffling_spark, "key string, _salts int", [("pool", 30), ("7", 2)]
    )
    assert (
        get_physical_plan(deduplicate_for_join(skewed_df, ["key"], salts_df)).count(
            "BroadcastHashJoin"
        )
        == 2
    )


def test_field_sums_by_extra_columns_do_not_depend_on_lookup_size(
    spark, shuffling_spark, drawn
):
    activity_df = drawn.inputs["field_activity"].withColumns(
        {"rep": nullif("feed", lit("")), "month": month("loaded_at")}
    )
    arrow_tables = {
        "field_activity": activity_df.toArrow(),
        "hcp_map": drawn.inputs["hcp_map"].toArrow(),
    }

    def sum_field_activity(session):
        dfs = {
            name: session.createDataFrame(table) for name, table in arrow_tables.items()
        }
        model = DataModel(Inputs.from_frames(session, dfs), Rules(dimensions=["month"]))
        return model.sum_activity("field_activity")

    assert_same_table(sum_field_activity(shuffling_spark), sum_field_activity(spark))


def test_market_rows_are_not_shuffled_after_join_fan_out(
    spark, shuffling_spark, drawn_folder
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    table_names = "tv_ratings", "digital_media", "consumer_mail"
    broadcast_join_df, shuffle_join_df = (
        DataModel(Inputs.from_folder(spark_session, drawn_folder)).sum_activity(
            *table_names
        )
        for spark_session in (session, shuffling_spark)
    )
    plan_after_join, join_node, _ = get_physical_plan(broadcast_join_df).partition(
        "BroadcastHashJoin"
    )
    assert join_node and "Exchange" not in plan_after_join
    assert_same_table(broadcast_join_df, shuffle_join_df)


def test_prescriber_costs_and_regional_sums_share_one_scan_of_field_records(
    spark, drawn_folder
):
    model = DataModel(Inputs.from_folder(spark, drawn_folder))
    costs_df = JOBS["field_spend_by_prescriber"](spark, model)
    assert set(costs_df.inputFiles()) == set(
        model.sum_activity("field_activity").inputFiles()
    )
    assert costs_df.inputFiles() and not any(
        drawn_folder in path for path in costs_df.inputFiles()
    )
    assert get_physical_plan(costs_df).count("Exchange hashpartitioning") == 2


def test_facts_are_priced_without_a_shuffle(usual):
    assert "Exchange hashpartitioning" not in get_physical_plan(usual.touchpoint_facts)


def test_calibration_prunes_columns_and_pushes_down_filters(usual):
    plan = get_physical_plan(
        JOBS["calibration_factor"](usual.spark, usual), "formatted"
    )
    assert (
        plan.count("struct<channel_code:string,period_start:date,volume:double>") == 2
    )
    assert plan.count("GreaterThanOrEqual(period_start,2021-07-01)") == 2
    assert plan.count("StringContains(channel_code,nbrx)") == 2


@pytest.mark.parametrize("name", ["last_touch_attribution", "speaker_event_lift"])
def test_contacts_are_never_joined_to_sales(usual, name):
    assert "Join" not in get_physical_plan(JOBS[name](usual.spark, usual))


def test_running_totals_carry_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    histogram_rows = [
        (group, float(level), 1) for group in "ab" for level in range(100)
    ]
    histogram_df = make_df(session, "team string, level double, n long", histogram_rows)
    running_totals_df = with_totals_above(histogram_df, "team", "level", ["n"])
    actual = collect_sorted_rows(
        running_totals_df, "team", "level", "n_above", "n_total"
    )
    assert sorted(actual) == [
        (group, level, 99 - level, 100) for group, level, _ in histogram_rows
    ]
