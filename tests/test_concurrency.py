import time
from functools import partial

import pytest

from mixfacts.concurrency import concurrently, locked_cached_property


def test_preserves_result_order_and_propagates_local_properties(spark):
    def read_property_after_delay(seconds):
        time.sleep(seconds)
        return seconds, spark.sparkContext.getLocalProperty("team")

    spark.sparkContext.setLocalProperty("team", "finance")
    try:
        results = concurrently(
            spark,
            partial(read_property_after_delay, 0.2),
            partial(read_property_after_delay, 0),
        )
    finally:
        spark.sparkContext.setLocalProperty("team", None)
    assert results == [(0.2, "finance"), (0, "finance")]


def test_failure_cancels_spark_jobs_in_nested_steps(spark):
    def fail():
        time.sleep(1)
        raise ValueError("the cause")

    def run_slow_job():
        df = spark.range(600, numPartitions=1)
        df.selectExpr("java_method('java.lang.Thread', 'sleep', 100L)").collect()

    start = time.monotonic()
    with pytest.raises(ValueError, match="the cause"):
        concurrently(spark, partial(concurrently, spark, run_slow_job), fail)
    assert time.monotonic() - start < 45


def test_locked_cached_property_is_computed_once_across_threads(spark):
    class Run:
        @locked_cached_property
        def table(self):
            time.sleep(0.1)
            return object()

    run = Run()
    assert len(set(concurrently(spark, *[lambda: run.table] * 4))) == 1
