"""Histograms and kernel density estimates for a column of finite numbers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit, struct

from genelean.operators.joins import LookupTable, constant_join_key
from genelean.operators.quantiles import order_statistics, quantile_position
from genelean.workspace import create_local_dataframe

_HISTOGRAM_SCHEMA = "bin_no int, bin_low double, bin_high double, score_count bigint"


class Precision(NamedTuple):
    """Bin resolution and number of moments per bin for kernel density estimation."""

    bins_per_bandwidth: int
    moments: int


# Each kernel has a relative error of at most 1e-9, even in the far tails.
EXACT = Precision(bins_per_bandwidth=16, moments=14)
# The error is at most 0.1% of the peak density.
FAST = Precision(bins_per_bandwidth=4, moments=7)


def estimate_bin_count(
    count: int, value_range: float, interquartile_range: float
) -> int:
    """Return the larger of the Freedman-Diaconis (capped at 2 sqrt(n)) and Sturges bin counts."""
    if value_range == 0:
        return 1
    fd_width = max(
        2 * interquartile_range / count ** (1 / 3), value_range / (2 * math.sqrt(count))
    )
    return math.ceil(value_range / min(fd_width, value_range / (math.log2(count) + 1)))


def histogram(df: DataFrame, value_col: str, num_bins: int | None = None) -> DataFrame:
    """Count values in equal-width bins, including empty ones. Estimate ``num_bins`` if omitted."""
    spark = df.sparkSession
    positions = {
        "least": "0",
        "q1": quantile_position(0.25),
        "q3": quantile_position(0.75),
        "most": "n - 1",
    }
    summary = order_statistics(df, [], value_col, positions).first()
    if summary is None:
        return create_local_dataframe(spark, _HISTOGRAM_SCHEMA)
    min_value = summary.least
    value_range = summary.most - summary.least
    if num_bins is None or value_range == 0:
        num_bins = estimate_bin_count(
            summary.value_count, value_range, summary.q3 - summary.q1
        )

    bin_index = floor((col(value_col) - min_value) * num_bins / (value_range or 1.0))
    binned_df = df.select(
        least(bin_index, lit(num_bins - 1)).alias("bin"), lit(1).alias("weight")
    )
    all_bins_df = spark.range(num_bins, numPartitions=1).selectExpr(
        "id AS bin", "0 AS weight"
    )
    counts_df = (
        binned_df.unionByName(all_bins_df)
        .groupBy("bin")
        .agg(F.sum("weight").alias("score_count"))
    )
    return counts_df.selectExpr(
        "int(bin) AS bin_no",
        f"{min_value}D + bin * {value_range}D / {num_bins} AS bin_low",
        f"{min_value}D + (bin + 1) * {value_range}D / {num_bins} AS bin_high",
        "score_count",
    )


def estimate_kernel_density(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    num_points: int = 200,
    precision: Precision = EXACT,
) -> DataFrame:
    """Estimate each group's Gaussian kernel density on an evenly spaced grid over its range.

    The bandwidth follows Scott's rule. Groups with fewer than two distinct values are omitted.

    Kernels are not evaluated row by row. In bandwidth units, a value at offset ``d`` from its bin
    centre contributes ``exp(-u^2/2) exp(-d^2/2) exp(u d)`` at distance ``u`` from that centre.
    Expanding the last factor as a power series reduces each bin to a few moments, so only the bins
    are evaluated on the grid (Greengard and Strain, "The fast Gauss transform", 1991).
    """
    # A struct of the grouping columns is never null, so groups with null keys survive the joins.
    group_key = struct(*group_cols) if group_cols else constant_join_key(value_col)
    values_df = df.select(group_key.alias("curve"), col(value_col).alias("value"))
    group_stats = values_df.groupBy("curve").agg(
        expr("count(*) AS n"),
        expr("min(value) AS low"),
        expr("max(value) - min(value) AS extent"),
        expr("stddev_samp(value) * pow(count(*), -0.2D) AS bandwidth"),
    )
    group_stats = LookupTable(
        group_stats.where("extent > 0 AND bandwidth > 0"), "curve"
    )

    bins_per_bandwidth = precision.bins_per_bandwidth
    moment_orders = range(precision.moments)
    bin_moments_df = (
        group_stats.join(values_df, "inner")
        .selectExpr("curve", "(value - low) / bandwidth AS place")
        .selectExpr(
            "*", f"rint(place * {bins_per_bandwidth}) / {bins_per_bandwidth} AS centre"
        )
        .selectExpr("curve", "centre", "place - centre AS d")
        .selectExpr("*", "exp(-d * d / 2) AS weight")
        .groupBy("curve", "centre")
        .agg(
            *(
                expr(f"sum(weight{' * d' * j}) / {math.factorial(j)} AS m{j}")
                for j in moment_orders
            )
        )
    )
    series_sql = "0"
    for j in reversed(moment_orders):
        series_sql = f"m{j} + u * ({series_sql})"
    return (
        group_stats.join(bin_moments_df, "inner")
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point_no")
        .selectExpr("*", f"low + point_no * extent / {num_points - 1} AS grid_score")
        .selectExpr("*", "(grid_score - low) / bandwidth - centre AS u")
        .groupBy("curve", "point_no", "grid_score")
        .agg(expr(f"sum(exp(-u * u / 2) * ({series_sql}) / n / bandwidth) AS mass"))
        .selectExpr(
            *(f"curve.{name}" for name in group_cols),
            "point_no",
            "grid_score",
            "mass / sqrt(2 * pi()) AS density",
        )
    )
