"""Bootstrap confidence intervals for per-group means."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, lit, pmod, xxhash64

from genelean.operators.blocks import add_vectors, map_blocks, to_lists
from genelean.operators.joins import LookupTable
from genelean.session import get_group_split_threshold, get_task_slots

_DRAW_BATCH_SIZE = 1 << 16
# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def bootstrap_means(
    df: DataFrame,
    key_col: str,
    value_col: str,
    num_resamples: int,
    min_count: int,
    seed: int,
) -> DataFrame:
    """Compute each group's mean and its 95% percentile bootstrap confidence interval.

    Returns ``key_col``, ``count``, ``mean``, ``low`` and ``high``. In each resample, every row gets
    a Poisson weight seeded by a hash of the row (Hanley and MacGibbon 2006), so a large group has
    the same interval however it is sharded. ``key_col`` must be a string column, and rows must be
    unique on the columns other than ``value_col``.
    """
    spark = df.sparkSession
    id_cols = df.drop(value_col).columns
    group_stats = LookupTable(
        df.groupBy(key_col)
        .agg(
            F.count("*").alias("count"),
            avg(value_col).alias("mean"),
            F.min(value_col).alias("smallest"),
            F.max(value_col).alias("largest"),
        )
        .where(col("count") >= min_count)
        .selectExpr("*", f"ceil(count / {get_group_split_threshold(spark)}) AS shards"),
        key_col,
        most_shards=F.max("shards"),
    )
    sharded_df = (
        group_stats.join(df, "inner")
        .select(
            key_col, "shards", value_col, xxhash64(lit(seed), *id_cols).alias("stream")
        )
        .withColumn("shard", pmod("stream", "shards"))
        .repartition(get_task_slots(spark), key_col, "shard")
        .groupBy(key_col, "shard")
        # Neither column has nulls, so lists collected in the same aggregation stay aligned.
        .agg(
            collect_list(value_col).alias("values"),
            collect_list("stream").alias("streams"),
        )
    )

    def resample(block):
        poisson_table = _poisson_table()
        sums = [
            _weighted_sums(
                values.values.to_numpy(),
                row_seeds.values.to_numpy(),
                num_resamples,
                poisson_table,
            )
            for values, row_seeds in zip(block["values"], block["streams"])
        ]
        yield {
            key_col: block[key_col],
            "shard": block["shard"],
            "vector": to_lists(np.array(sums)),
        }

    def build_bound_expr(index: int) -> str:
        sums_and_weights = f"slice(vector, 1, {num_resamples}), slice(vector, {num_resamples + 1}, {num_resamples})"
        means = f"zip_with({sums_and_weights}, (total, weight) -> coalesce(try_divide(total, weight), mean))"
        return f"least(greatest(sort_array({means})[{index}], smallest), largest)"

    partial_sums_df = map_blocks(
        sharded_df, resample, f"{key_col} string, shard bigint, vector array<double>"
    )
    max_shards = group_stats.measured["most_shards"] or 1
    tail_index = int(0.025 * (num_resamples - 1))
    return group_stats.join(
        add_vectors(partial_sums_df, key_col, max_shards), "inner"
    ).selectExpr(
        key_col,
        "count",
        "mean",
        f"{build_bound_expr(tail_index)} AS low",
        f"{build_bound_expr(num_resamples - 1 - tail_index)} AS high",
    )


def _poisson_table() -> np.ndarray:
    """Build a lookup table that maps each 16-bit random integer to a Poisson(1) sample."""
    cdf = np.cumsum([1 / math.e / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _weighted_sums(
    values: np.ndarray,
    row_seeds: np.ndarray,
    num_resamples: int,
    poisson_table: np.ndarray,
) -> np.ndarray:
    """Return the weighted sums of all resamples, followed by their total weights."""
    state_offsets = np.arange(
        math.ceil(num_resamples / 4), dtype=np.uint64
    ) * np.uint64(_INCREMENT)
    totals = np.zeros((2, num_resamples))
    batch_size = max(1, _DRAW_BATCH_SIZE // num_resamples)
    for start in range(0, len(values), batch_size):
        bits = (
            row_seeds[start : start + batch_size, None].view(np.uint64) + state_offsets
        )
        for shift, multiplier in zip((30, 27), _MULTIPLIERS):
            bits = (bits ^ bits >> shift) * np.uint64(multiplier)
        weights = poisson_table[(bits ^ bits >> 31).view(np.uint16)[:, :num_resamples]]
        totals += values[start : start + batch_size] @ weights, weights.sum(axis=0)
    return totals.ravel()
