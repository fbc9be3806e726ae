"""Spark session settings tuned for rating data, and parallelism helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One business can have a third of all ratings. Splitting its partition justifies an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
RECOMMENDED_SETTINGS = {
    **SKEW_SETTINGS,
    # Prefer shuffled hash joins to sort-merge joins when the partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A job runs a few hundred stages, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_STEPS = 8

_OVERRIDE_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("starcast")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def apply_skew_settings(spark: SparkSession) -> None:
    """Apply ``SKEW_SETTINGS`` to an existing session without overriding explicitly set values."""
    for name, value in get_unset_settings(spark, SKEW_SETTINGS).items():
        spark.conf.set(name, value)


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings. A lock serializes overrides across threads."""
    with _OVERRIDE_LOCK, ExitStack() as stack:
        for name, value in settings.items():
            previous = spark.conf.get(name, None)
            if previous is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous)
            spark.conf.set(name, value)
        yield


def compute_task_count(
    spark: SparkSession, row_count: float, min_task_rows: int, max_task_rows: int
) -> int:
    """Return a task count of one per core, adjusted for the minimum and maximum rows per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, int(row_count // min_task_rows)
    )
    return max(parallelism, int(row_count // max_task_rows) + 1)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps that submit Spark jobs in a thread pool and return their results in order.

    This lets one job use executors left idle while another finishes its last tasks. Steps inherit
    the caller's job group and scratch scope.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(step)) for step in steps
        ]
        return [future.result() for future in futures]
