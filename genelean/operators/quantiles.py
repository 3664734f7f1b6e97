"""Exact medians, quartiles and other order statistics of groups of any size.

Spark's ``percentile`` collects a group's values in one task. Here only small groups are sorted.
A large group is narrowed by iterative histogram refinement to the few bands (value ranges) that
contain the target ranks, and only those bands are sorted. Each refinement is a scan that shuffles
bucket counts and shrinks a band about a thousandfold. For a global aggregation, the scan that
counts the values also serves as the first refinement.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, log2, signum

from genelean.operators.joins import LookupTable, constant_join_key
from genelean.session import get_group_split_threshold

_BUCKETS = 4096
# Doubles span 2,098 powers of two on either side of zero, giving about a million buckets.
_BUCKETS_PER_OCTAVE = 256
_GLOBAL_GROUP_KEYS = ["_all"]
# A band holds ``size`` of a group's ``n`` values, ranging from ``low`` to ``high``.
# ``below`` counts the values less than ``low``.
_BAND_COLUMNS = ("n", "low", "high", "below", "size")


def quantile_position(p: float) -> str:
    """Return the SQL expression for the position of the linearly interpolated quantile ``p``."""
    return f"(n - 1) * {float(p)}D"


MEDIAN = quantile_position(0.5)


def order_statistics(
    df: DataFrame, keys: Sequence[str], value_column: str, positions: Mapping[str, str]
) -> DataFrame:
    """Return one row per group with its ``value_count`` and a column for each named position.

    A position is a zero-based index into the sorted values, written as a SQL expression of the
    group size ``n``; fractional positions are linearly interpolated. Keys must be non-null and
    values finite. ``df`` is scanned more than once, so checkpoint it if it is costly to recompute.
    """
    if not keys:
        single_group_df = df.select(constant_join_key(value_column), value_column)
        return order_statistics(
            single_group_df, _GLOBAL_GROUP_KEYS, value_column, positions
        ).drop(*_GLOBAL_GROUP_KEYS)

    values = df.selectExpr(*keys, f"{value_column} AS value")
    contains_target_rank = " OR ".join(
        f"(below <= ceil({position}) AND floor({position}) < below + size)"
        for position in positions.values()
    )
    bands = _find_large_group_bands(values, keys, contains_target_rank)
    ranked_df = (
        _rank_within_groups(values, keys)
        if bands is None
        else _rank_within_bands(values, keys, bands)
    )
    statistics = [
        expr(_interpolated_value_sql(position)).alias(name)
        for name, position in positions.items()
    ]
    statistics_df = (
        ranked_df.where(contains_target_rank).groupBy(*keys, "n").agg(*statistics)
    )
    return statistics_df.withColumnRenamed("n", "value_count")


def _interpolated_value_sql(position: str) -> str:
    lower = f"max(if(below <= floor({position}), value, NULL))"
    upper = f"max(if(below <= ceil({position}), value, NULL))"
    fraction = f"(({position}) - floor({position}))"
    return f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"


def _find_large_group_bands(
    values: DataFrame, keys: Sequence[str], contains_target_rank: str
) -> LookupTable | None:
    """Refine bands until each is small or constant. Return ``None`` if no group is large."""
    split_threshold = get_group_split_threshold(values.sparkSession)
    needs_split = f"size > {split_threshold} AND low < high"
    if keys == _GLOBAL_GROUP_KEYS:
        candidates = _split_by_magnitude(values, keys).where(contains_target_rank)
    else:
        large_groups = _aggregate_bounds(values, keys).where(
            f"size > {split_threshold}"
        )
        candidates = large_groups.selectExpr(
            *keys, "size AS n", "low", "high", "0L AS below", "size"
        )
    while True:
        bands = LookupTable(
            candidates, keys, count=count("*"), too_wide=count_if(expr(needs_split))
        )
        if not bands.measured["too_wide"]:
            return bands if bands.measured["count"] else None
        band_values = bands.join(values, "inner").where(
            f"{needs_split} AND value BETWEEN low AND high"
        )
        refined_bands = _split_bands(band_values, keys).where(contains_target_rank)
        candidates = bands.table.where(f"NOT ({needs_split})").unionByName(
            refined_bands
        )


def _aggregate_bounds(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
    )


def _split_by_magnitude(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bucket values into log-scale bands, which avoids an initial scan for their range."""
    bucket = floor(log2(F.abs("value")) * _BUCKETS_PER_OCTAVE)
    bucketed_df = values.withColumns({"sign": signum("value"), "bucket": bucket})
    group_window = Window.partitionBy(*keys)
    count_below = F.sum("size").over(group_window.orderBy("low")) - col("size")
    return (
        _aggregate_bounds(bucketed_df, [*keys, "sign", "bucket"])
        .withColumns({"n": F.sum("size").over(group_window), "below": count_below})
        .select(*keys, *_BAND_COLUMNS)
    )


def _split_bands(band_values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each band into equal-width buckets.

    A band's minimum and maximum never share a bucket, so every bucket is smaller than its band.
    """
    # Halving prevents overflow when a band's width exceeds the largest double.
    scale = "if(high - low < double('inf'), 1D, 0.5D)"
    fraction = f"(value * {scale} - low * {scale}) / (high * {scale} - low * {scale})"
    bucketed_df = band_values.withColumn(
        "bucket", expr(f"floor({fraction} * {_BUCKETS})")
    )
    running_count = F.sum("size").over(
        Window.partitionBy(*keys, "below").orderBy("bucket")
    )
    return (
        _aggregate_bounds(bucketed_df, [*keys, "n", "below", "bucket"])
        .withColumn("below", expr("below - size") + running_count)
        .select(*keys, *_BAND_COLUMNS)
    )


def _rank_within_groups(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY value"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return values.selectExpr(
        "*",
        f"count(*) OVER ({window_spec} {unbounded_frame}) AS n",
        f"row_number() OVER ({window_spec}) - 1L AS below",
        "1L AS size",
    )


def _rank_within_bands(
    values: DataFrame, keys: Sequence[str], bands: LookupTable
) -> DataFrame:
    """Rank the values in small groups and in bands. Constant bands need only their bounds."""
    filtered_df = (
        bands.join(values)
        .where("low IS NULL OR (low < high AND value BETWEEN low AND high)")
        .selectExpr(*keys, "value", "n AS group_size", "below AS band_start")
    )
    ranked_df = _rank_within_groups(filtered_df, [*keys, "band_start"]).selectExpr(
        *keys,
        "value",
        "coalesce(group_size, n) AS n",
        "coalesce(band_start, 0) + below AS below",
        "size",
    )
    constant_bands = (
        bands.table.where("low = high").withColumnRenamed("low", "value").drop("high")
    )
    return ranked_df.unionByName(constant_bands)
