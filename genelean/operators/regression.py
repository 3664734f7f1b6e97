"""Fit many small ridge regressions in parallel, one per group."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from genelean.operators.blocks import (
    add_vectors,
    flatten_lists,
    map_blocks,
    owners,
    to_lists,
    to_matrix,
)
from genelean.session import get_group_split_threshold

_MAX_BATCH_ELEMENTS = 1 << 22


def fit_ridge_on_indicators(
    df: DataFrame, feature_count: int, pattern_count: int, min_rows: int
) -> DataFrame:
    """Fit a ridge regression of ``value`` on binary indicator features for each ``key``.

    ``features`` holds the sorted indices of a row's active features; there are ``pattern_count``
    distinct lists. The L2 penalty excludes the intercept. Returns ``key``, ``row_count``,
    ``intercept`` and ``coefficients`` for keys with at least ``min_rows`` rows.

    Rows with the same features are pre-aggregated. Each key's aggregates are then sharded to
    compute partial normal equations, which are summed and solved.
    """
    shard_count = max(
        1, math.ceil(pattern_count / get_group_split_threshold(df.sparkSession))
    )
    pattern_stats = (
        df.groupBy("key", "features")
        .agg(count("*").alias("size"), F.sum("value").alias("total"))
        .groupBy("key", pmod(xxhash64("features"), lit(shard_count)).alias("shard"))
        .agg(
            expr("collect_list(struct(features, size, total)) AS pools"),
            expr("sum(size) AS n"),
        )
    )
    if shard_count == 1:
        pattern_stats = pattern_stats.where(col("n") >= min_rows)
    term_count = feature_count + 1

    def build_partial_equations(block):
        batch_size = max(1, _MAX_BATCH_ELEMENTS // term_count**2)
        for start in range(0, block.num_rows, batch_size):
            batch = block.slice(start, batch_size)
            vectors = [
                _build_normal_equations(shard_stats.values, term_count).ravel()
                for shard_stats in batch["pools"]
            ]
            yield {"key": batch["key"], "shard": batch["shard"], "vector": vectors}

    def solve_equations(block):
        equations = to_matrix(block["vector"]).reshape(-1, term_count + 1, term_count)
        intercepts, coefficients = _solve_normal_equations(equations)
        yield {
            "key": block["key"],
            "row_count": equations[:, 0, 0].astype(np.int64),
            "intercept": intercepts,
            "coefficients": to_lists(coefficients),
        }

    partial_equations = map_blocks(
        pattern_stats,
        build_partial_equations,
        "key string, shard bigint, vector array<double>",
    )
    equations = add_vectors(partial_equations, "key", shard_count).where(
        f"vector[0] >= {min_rows}"
    )
    schema = (
        "key string, row_count bigint, intercept double, coefficients array<double>"
    )
    return map_blocks(equations, solve_equations, schema)


def _build_normal_equations(
    pattern_stats: pa.StructArray, term_count: int
) -> np.ndarray:
    """Return X'X with y'X appended as the last row. The first column of X is the intercept."""
    features, row_counts, value_sums = pattern_stats.flatten()
    design = np.zeros((len(pattern_stats), term_count))
    design[:, 0] = 1
    design[owners(features), flatten_lists(features) + 1] = 1
    return np.vstack([design.T * row_counts.to_numpy(), value_sums.to_numpy()]) @ design


def _solve_normal_equations(equations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return intercepts and coefficients. Constant features get a coefficient of exactly 0."""
    xtx, xty = equations[:, :-1], equations[:, -1]
    penalty = np.diag(np.arange(xtx.shape[1]) > 0)
    solutions = np.linalg.solve(xtx + penalty, xty[..., None])[..., 0]
    row_counts = xtx[:, 0, :1]
    active_counts = xtx[:, 0, 1:]
    return solutions[:, 0], np.where(
        (active_counts > 0) & (active_counts < row_counts), solutions[:, 1:], 0.0
    )
