"""Distributed linear algebra: Spark partitions the rows and NumPy processes one block at a time."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from genelean.session import get_task_slots

Columns = Mapping[str, object]
Totals = Sequence[np.ndarray]

BLOCK_ROWS = 1024
_FAN_IN = 16
_WIDE = 1000


def bounded_collect(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small table, such as the gene vocabulary, raising if it exceeds ``limit`` rows."""
    collected = df.limit(limit + 1).toArrow()
    if collected.num_rows > limit:
        raise ValueError(
            f"There are more than {limit} {description}; check the input for junk values"
        )
    return collected


def flatten_lists(column: pa.Array) -> np.ndarray:
    """Flatten an array column into a 1-D NumPy array in row order."""
    return column.flatten().to_numpy()


def owners(column: pa.Array) -> np.ndarray:
    """Return the parent row index of each element returned by ``flatten_lists``."""
    return pc.list_parent_indices(column).to_numpy()


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix."""
    return flatten_lists(column).reshape(len(column), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an array column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode a matrix as a binary column, for dtypes narrower than Spark arrays support."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def flatten_binary(column: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    """Decode a binary column into a 1-D NumPy array in row order."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def from_binary(column: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    """Decode a column of equal-length binary values into a matrix."""
    return flatten_binary(column, dtype).reshape(len(column), -1)


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores; ties go to earlier columns."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining = k - is_above.sum(axis=1, keepdims=True)
    overflow_rows = np.flatnonzero(is_tied.sum(axis=1, keepdims=True) > remaining)
    is_tied[overflow_rows] &= (
        is_tied[overflow_rows].cumsum(axis=1) <= remaining[overflow_rows]
    )
    return np.nonzero(is_above | is_tied)


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each block of ``df`` and return the columns it yields as a DataFrame."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        for block in _blocks(batches):
            yield from (
                pa.record_batch(columns, schema=arrow_schema) for columns in func(block)
            )

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    tasks: int = 0,
    task_key: str | None = None,
) -> DataFrame:
    """Like ``map_blocks``, but call ``func`` with each group's key and an iterator of its batches.

    Groups are distributed over at least ``tasks`` partitions, either by hash or by ``task_key``, a
    column in ``keys`` that holds the group's partition id.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        results = func(tuple(scalar.as_py() for scalar in key), batches)
        # Each returned batch has a fixed overhead, so emit a single batch per group.
        if output_batches := [
            pa.record_batch(columns, schema=arrow_schema) for columns in results
        ]:
            yield pa.concat_batches(output_batches)

    # An explicit partition count stops Spark from coalescing small but compute-heavy partitions.
    tasks = max(tasks, get_task_slots(df.sparkSession))
    partitioned_df = (
        df.repartitionById(tasks, task_key)
        if task_key
        else df.repartition(tasks, *keys)
    )
    return partitioned_df.groupBy(*keys).applyInArrow(process_group, spark_schema)


def sum_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Totals], fan_in: int = _FAN_IN
) -> Totals | None:
    """Sum the arrays that ``func`` returns for each block, or return ``None`` for empty input.

    Uses tree aggregation, so no process receives more than ``fan_in`` partial sums.
    """

    def sum_partition(batches):
        return _serialize_totals(_added(func(block) for block in _blocks(batches)))

    def merge_partial_sums(batches):
        return _serialize_totals(_added(_deserialize_totals(batches)))

    partial_sums_df = df.mapInArrow(sum_partition, "totals binary")
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        partial_sums_df = partial_sums_df.repartition(num_partitions).mapInArrow(
            merge_partial_sums, "totals binary"
        )
    return _added(pickle.loads(row.totals) for row in partial_sums_df.collect())


def add_vectors(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Sum ``vector`` per key over ``shard`` 0 to ``num_shards - 1`` using tree aggregation."""
    sum_expr = """aggregate(slice(vectors, 2, size(vectors)), vectors[0],
                         (total, next) -> zip_with(total, next, (a, b) -> a + b)) AS vector"""
    while num_shards > 1:
        num_shards = math.ceil(num_shards / _FAN_IN)
        df = (
            df.groupBy(key, expr(f"shard div {_FAN_IN} AS shard"))
            .agg(expr("sort_array(collect_list(vector)) AS vectors"))
            .selectExpr(key, "shard", sum_expr)
        )
    return df.select(key, "vector")


@dataclass(frozen=True)
class RowMatrix:
    """A tall, row-oriented distributed matrix.

    ``rows`` is a checkpointed DataFrame with a unique string column ``id``, and ``read`` converts a
    block of it to an array with ``width`` columns.
    """

    rows: DataFrame
    read: Callable[[pa.RecordBatch], np.ndarray]
    height: int
    width: int

    def sum(
        self, func: Callable[[np.ndarray, pa.RecordBatch], Totals]
    ) -> Totals | None:
        """Sum ``func(values, block)`` over all blocks in a single pass."""
        read = self.read
        # Partial sums of a wide matrix can reach tens of megabytes, so reduce the fan-in.
        fan_in = _FAN_IN if self.width <= _WIDE else _FAN_IN // 4
        return sum_blocks(self.rows, lambda block: func(read(block), block), fan_in)

    def map(
        self, func: Callable[[np.ndarray, pa.RecordBatch], Columns], schema: str
    ) -> DataFrame:
        """Apply ``func(values, block)`` to each block and return the results as a DataFrame."""
        read = self.read
        return map_blocks(self.rows, lambda block: [func(read(block), block)], schema)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def _added(partial_sums: Iterable[Totals]) -> Totals | None:
    totals = None
    for partial_sum in partial_sums:
        totals = (
            list(partial_sum)
            if totals is None
            else [a + b for a, b in zip(totals, partial_sum)]
        )
    return totals


def _serialize_totals(totals: Totals | None) -> Iterator[pa.RecordBatch]:
    if totals is not None:
        yield pa.record_batch({"totals": [pickle.dumps(totals)]})


def _deserialize_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[Totals]:
    return (pickle.loads(item.as_py()) for batch in batches for item in batch["totals"])
