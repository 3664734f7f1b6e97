"""Checkpoint intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_folder_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a single-process session without that setting falls back on a temporary folder, which
    is removed when Python exits.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="genelean-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_measuring(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute global aggregate metrics in the same pass."""
    observed_df, observation = _observe_metrics(rows, metrics)
    return checkpoint(observed_df), observation.get


def checkpoint_releasing(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint as in ``checkpoint_measuring``, then clean up upstream shuffle files.

    Otherwise Spark keeps those files on disk until a later garbage collection.
    """
    observed_df, observation = _observe_metrics(rows, metrics)
    checkpointed_df = checkpoint(observed_df)
    metric_values = observation.get
    # Spark only cleans dependencies it has resolved; toDebugString() resolves the full lineage.
    observed_df.rdd.toDebugString()
    observed_df.rdd.cleanShuffleDependencies()
    return checkpointed_df, metric_values


def _observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_cols), observation


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation embedded in the query plan."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
