"""Cluster utilization helpers: run independent actions concurrently and repartition CPU-heavy work."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MIN_BYTES_PER_TASK = 2**17
_BUSY_CORE_BYTES = 2**20


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising the first failed action's error.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def task_count(
    spark: SparkSession, rows: int, least_per_task: int, most_per_task: int
) -> int:
    """Return a task count that uses every core, subject to the minimum and maximum rows per task.

    Adaptive query execution sizes partitions by bytes, so it would coalesce a few megabytes of short
    keys into a single task regardless of how expensive they are to process.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return max(1, min(num_cores, rows // least_per_task), ceil(rows / most_per_task))


def repartition_if_small(
    rows: DataFrame, bytes_per_core: int = 16 * 2**20, by: Sequence[str] = ()
) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A file of a few megabytes is usually one row group, which a single task must read. Inputs of at
    least ``bytes_per_core`` per core are already split by Spark on read and are not shuffled here.
    If ``by`` is given, the result can be grouped by those columns without another shuffle.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    scan_sizes = _scan_sizes(rows)
    input_bytes = scan_sizes[0] if by or len(scan_sizes) == 1 else 0
    num_partitions = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions, *by)
        if num_partitions > 1 and input_bytes < num_cores * bytes_per_core
        else rows
    )


def leaves_cores_idle(rows: DataFrame) -> bool:
    """Return whether the input is so small that a stage's runtime is mostly overhead."""
    return (
        sum(_scan_sizes(rows))
        < rows.sparkSession.sparkContext.defaultParallelism * _BUSY_CORE_BYTES
    )


def exceeds_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether the input exceeds Spark's auto-broadcast threshold, making a shuffle worth avoiding."""
    return sum(_scan_sizes(rows)) > max(
        0, rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _scan_sizes(rows: DataFrame) -> list[int]:
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size())]
