"""A preconfigured SparkSession, and the size thresholds operators read from any session's conf."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.genelean.broadcastBytes"
GROUP_ROWS_KEY = "spark.genelean.groupRows"
TASK_ROWS_KEY = "spark.genelean.taskRows"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Concurrent writers avoid a sort when the output is partitioned by source file.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Capturing the Python call site costs milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings let jobs and micro-batches share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults. Any other session also works."""
    conf = {**_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("genelean").config(map=conf).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def get_group_split_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "100000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per task when sorting or aggregating a long-format table."""
    return int(spark.conf.get(TASK_ROWS_KEY, "500000"))


def get_task_slots(spark: SparkSession) -> int:
    """Return the maximum useful parallelism for a single skewed group."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all before raising the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
