"""Spark session defaults, size thresholds and parallelism helpers."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Let AQE use a shuffled hash join when every merchant partition fits this size, to avoid sorting transactions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs that repeat a plan for every batch or tree level use more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column costs about 2 ms per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class SizeThreshold(NamedTuple):
    """A size threshold that affects execution strategy but not results. Overridable through the Spark config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum row count for splitting a hot key across tasks. Smaller keys are split only if they dominate the table.
HOT_KEY_ROWS = SizeThreshold("spark.holdfast.hotKeyRows", 100_000)

# Target rows per task when sorting or grouping by key, regardless of table size.
TASK_ROWS = SizeThreshold("spark.holdfast.taskRows", 500_000)

# Maximum sampled rows for a subtree of a deep forest to be fully grown in a single task.
SUBTREE_ROWS = SizeThreshold("spark.holdfast.subtreeRows", 40_000)

# Maximum merchants (about 50 bytes each) sent to one task across all the subtrees it grows.
BUNDLE_ROWS = SizeThreshold("spark.holdfast.bundleRows", 2_000_000)

# Maximum tree nodes (about 75 bytes each) that a scoring task holds in memory at once.
SLICE_NODES = SizeThreshold("spark.holdfast.sliceNodes", 500_000)

# Maximum pending batches before they are compacted into the stored table.
PENDING_BATCHES = SizeThreshold("spark.holdfast.pendingBatches", 16)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. The defaults are optional and do not affect results."""
    builder = SparkSession.builder.appName("holdfast").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's disk and memory."""
    return spark.sparkContext.master.split("[")[0] == "local"


def core_count(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def max_shuffle_tasks(spark: SparkSession) -> int:
    """Return the maximum number of tasks for a single shuffle."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), core_count(spark))


def task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a task count targeting at most TASK_ROWS rows per task, or None if Spark's default is enough."""
    required_tasks = math.ceil(row_count / TASK_ROWS.of(spark))
    default_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), core_count(spark)
    )
    return (
        max(required_tasks, max_shuffle_tasks(spark))
        if required_tasks > default_tasks
        else None
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> tuple:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return tuple(future.result() for future in futures)
