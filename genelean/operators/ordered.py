"""Window functions over groups that are too large for one task.

Rows are range-partitioned by group and sort key, which splits a large group into contiguous,
evenly sized slices regardless of its value distribution. The window runs within each slice, and a
small broadcast table supplies the aggregates of the other slices.

``order_by`` must uniquely identify each row within its group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lag,
    least,
    max_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from genelean.workspace import checkpoint

Order = Sequence[Column | str]

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    columns: Sequence[str],
    sliced: bool = True,
) -> DataFrame:
    """Add the inclusive running sum ``<column>_so_far`` and the group total ``<column>_total``.

    Pass ``sliced=False`` to use a single plain window when all groups are known to be small.
    """
    if not sliced:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        frames = {
            "so_far": group_window.rowsBetween(*_CUMULATIVE_FRAME),
            "total": group_window.rowsBetween(*_UNBOUNDED_FRAME),
        }
        sums = {
            f"{name}_{suffix}": F.sum(name).over(frames[suffix])
            for name in columns
            for suffix in frames
        }
        return df.withColumns(sums)
    cross_slice = _cross_slice_window()
    within_slice = _within_slice_window(keys, order_by)
    cross_slice_columns, output_columns = {}, []
    for name in columns:
        sum_expr = F.sum(name)
        cross_slice_columns[f"_{name}_before"] = sum_expr.over(
            cross_slice.rowsBetween(*_PRECEDING_FRAME)
        )
        cross_slice_columns[f"_{name}_total"] = sum_expr.over(
            cross_slice.rowsBetween(*_UNBOUNDED_FRAME)
        )
        running_sum = zeroifnull(f"_{name}_before") + sum_expr.over(
            within_slice.rowsBetween(*_CUMULATIVE_FRAME)
        )
        total = coalesce(
            f"_{name}_total", sum_expr.over(within_slice.rowsBetween(*_UNBOUNDED_FRAME))
        )
        output_columns += [
            running_sum.alias(f"{name}_so_far"),
            total.alias(f"{name}_total"),
        ]
    slice_aggs = [F.sum(name).alias(name) for name in columns]
    return _partition_into_slices(
        df, keys, order_by, slice_aggs, cross_slice_columns
    ).select(*df.columns, *output_columns)


def with_running_min(
    df: DataFrame, keys: Sequence[str], order_by: Order, column: str
) -> DataFrame:
    """Add ``least_<column>``, the running minimum up to and including the current row."""
    min_expr = F.min(column)
    cross_slice_columns = {
        "_before": min_expr.over(_cross_slice_window().rowsBetween(*_PRECEDING_FRAME))
    }
    running_min = least(
        "_before",
        min_expr.over(
            _within_slice_window(keys, order_by).rowsBetween(*_CUMULATIVE_FRAME)
        ),
    )
    sliced_df = _partition_into_slices(
        df, keys, order_by, [min_expr.alias(column)], cross_slice_columns
    )
    return sliced_df.select(*df.columns, running_min.alias(f"least_{column}"))


def with_lag(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` from the preceding row in ascending order, or null if none."""
    values = struct(*columns)
    last_values = max_by(values, struct(*order_by)).alias("_last")
    sliced_df = _partition_into_slices(
        df,
        keys,
        order_by,
        [last_values],
        {"_before": lag("_last").over(_cross_slice_window())},
    )
    previous = coalesce(
        lag(values).over(_within_slice_window(keys, order_by)), "_before"
    )
    return sliced_df.withColumn("_previous", previous).selectExpr(
        *df.columns, *(f"_previous.{name} AS previous_{name}" for name in columns)
    )


def _within_slice_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return Window.partitionBy(*keys, "_slice").orderBy(*order_by)


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")


def _partition_into_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    slice_aggs: Sequence[Column],
    cross_slice_columns: Mapping[str, Column],
) -> DataFrame:
    """Add ``_slice`` and the ``cross_slice_columns``, which are null for single-slice groups."""
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    # Range partitioning resamples its boundaries on every evaluation; checkpoint to fix them.
    sliced_df = checkpoint(partitioned_df).withColumn("_group", struct(*keys))
    # Keep only groups that span a partition boundary, giving at most two rows per partition.
    cross_slice_df = (
        sliced_df.groupBy("_group", "_slice")
        .agg(*slice_aggs)
        .withColumns(
            {
                **cross_slice_columns,
                "_slices": count("*").over(Window.partitionBy("_group")),
            }
        )
        .where("_slices > 1")
        .select("_group", "_slice", *cross_slice_columns)
    )
    return sliced_df.join(broadcast(cross_slice_df), ["_group", "_slice"], "left")
