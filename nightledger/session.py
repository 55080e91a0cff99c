"""Spark session setup and concurrent execution of independent steps."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

# These settings affect performance, especially on skewed data, but not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates several hundred classes, which each subsequent day or batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tables are partitioned by day. Listing a few hundred directories on the driver is faster
    # than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Even a small load opens a file in many daily partitions, which is slow in a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_STEPS = 8


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("nightledger")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a session setting."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily set the shuffle partition count. A streaming query keeps its initial count."""
    return setting(spark, "spark.sql.shuffle.partitions", num_partitions)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def estimate_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Estimate a task count for a stored table that uses all cores and respects ``rows_per_task``.

    Adaptive execution sizes tasks by compressed bytes, which are a poor proxy for memory usage.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * (df.count() // (cores * rows_per_task) + 1)


def run_concurrently(
    spark: SparkSession, steps: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent steps concurrently so that the cluster is not idle between their stages.

    Waits for all steps before returning or raising, so no writes continue in the background.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
