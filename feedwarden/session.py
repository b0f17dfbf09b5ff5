"""Spark session helpers."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 8


def build_session(app_name: str) -> SparkSession:
    """Build a session for the CLI. Master, memory and storage settings come from the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        # Joins on hot keys (delivery, route or path) rely on AQE to split skewed partitions.
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # A streaming job reuses the same few hundred generated classes in every micro-batch.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def get_io_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage bound by file I/O, whose cost Spark cannot estimate."""
    sc = spark.sparkContext
    if sc.master.startswith("local["):
        return sc.defaultParallelism
    # With dynamic allocation, the cluster has few cores until tasks are submitted.
    return max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
