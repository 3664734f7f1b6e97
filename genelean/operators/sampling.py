"""Deterministic sampling that depends only on the seed and data, not row order or partitioning."""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)


def deterministic_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Hash the seed and ``key_columns`` to a uniform value strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(lit(seed), *key_columns), 12) + 0.5) / 2.0**52


def sample_exactly(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample exactly ``sample_size`` rows without replacement, or return all rows if fewer.

    Duplicates are sampled independently. Rows read from Parquet are hashed with their position in
    the file, so the scan keeps only slightly more than ``sample_size`` rows and the rest are never
    shuffled.
    """
    row_count = df.count()
    if row_count <= sample_size:
        return df
    # Oversample so that the probability of getting fewer than ``sample_size`` rows is under 1e-20.
    fraction = (sample_size + 10 * math.sqrt(sample_size) + 100) / row_count
    try:
        file_metadata = df.metadataColumn("_metadata")
        random_key = deterministic_uniform(
            seed, file_metadata["file_name"], file_metadata["row_index"], *df.columns
        )
        keyed_df = df.withColumn("_draw", random_key)
    except AnalysisException:
        return _sample_by_exponential_keys(df, sample_size, seed, fraction)
    return (
        keyed_df.where(col("_draw") <= fraction)
        .orderBy("_draw")
        .limit(sample_size)
        .drop("_draw")
    )


def _sample_by_exponential_keys(
    df: DataFrame, sample_size: int, seed: int, fraction: float
) -> DataFrame:
    """Sample derived rows, which have no file position to distinguish duplicates.

    Each row gets an exponentially distributed key, and the smallest keys are selected. Among ``c``
    duplicates, the spacing before the j-th smallest key is an exponential variate divided by
    ``c - j + 1`` (Renyi 1953). Duplicates can therefore be counted rather than numbered, and a row
    with billions of them still needs at most ``sample_size`` draws.
    """
    key_threshold = -math.log1p(-fraction) if fraction < 1 else math.inf
    columns = df.columns
    # The hash skips nulls, so include a null indicator for each column.
    hash_columns = [*columns, *(isnull(column) for column in columns)]

    def draw_spacing(duplicate_no: Column) -> Column:
        return -log(deterministic_uniform(seed, duplicate_no, *hash_columns)) / (
            col("_copies") - duplicate_no + 1
        )

    duplicate_window = Window.partitionBy(*columns).orderBy("_copy_no")
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .where(draw_spacing(lit(1)) <= key_threshold)
        .selectExpr(
            "*", f"explode(sequence(1, int(least(_copies, {sample_size})))) AS _copy_no"
        )
        .withColumn(
            "_arrival", F.sum(draw_spacing(col("_copy_no"))).over(duplicate_window)
        )
        .where(col("_arrival") <= key_threshold)
        .orderBy("_arrival", *columns)
        .limit(sample_size)
        .select(*columns)
    )
