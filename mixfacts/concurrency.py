"""Run independent Spark jobs concurrently so that short jobs do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from functools import cached_property
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently in the caller's job group and return their results in order.

    The first failure cancels the other steps' Spark jobs and is re-raised once all steps finish.
    """
    sc = spark.sparkContext
    tag = f"mixfacts-{uuid4().hex}"

    def run_with_tag(step: Callable[[], Any]) -> Any:
        sc.addJobTag(tag)
        return step()

    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), step)
            for step in steps
        ]
        pending = set(futures)
        try:
            done, pending = wait(futures, return_when=FIRST_EXCEPTION)
            return [future.result() for future in futures if future in done]
        finally:
            while pending:
                sc.cancelJobsWithTag(tag)
                pending = wait(pending, timeout=0.5).not_done


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once under concurrent access."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
