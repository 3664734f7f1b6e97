"""Partitioned writes that use concurrent output writers to avoid a per-task sort."""

from __future__ import annotations

import threading
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32
# Keep row groups small, since each open file buffers one in memory.
_WRITE_OPTIONS = {"parquet.block.size": str(16 << 20), "orc.stripe.size": str(16 << 20)}

_lock = threading.Lock()
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def save_partitioned(
    df: DataFrame, path: str, file_format: str, partition_col: str
) -> None:
    """Write ``df`` partitioned by ``partition_col``, with one open file per task and value.

    By default Spark buffers all of a task's rows to sort them by ``partition_col``, and a few
    megabytes of matrix lines explode into millions of rows. Here a task only falls back to sorting
    its remaining rows once it reaches the open file limit. Writes may run concurrently; the last
    one to finish restores the original session setting.
    """
    spark = df.sparkSession
    with _lock:
        conf_stack = _saved_settings.setdefault(spark, [])
        conf_stack.append(spark.conf.get(_MAX_OPEN_FILES_KEY))
        spark.conf.set(_MAX_OPEN_FILES_KEY, max(int(conf_stack[0]), _MAX_OPEN_FILES))
    try:
        df.write.save(path, file_format, partitionBy=partition_col, **_WRITE_OPTIONS)
    finally:
        with _lock:
            spark.conf.set(_MAX_OPEN_FILES_KEY, conf_stack.pop())
