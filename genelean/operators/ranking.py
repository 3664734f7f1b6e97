"""Global and per-group top-k selection, without sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, row_number


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last. NaN sorts after every number."""
    return [asc_nulls_last(column) for column in columns]


def top_k_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank_no``. Each task keeps only its top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .selectExpr("monotonically_increasing_id() AS serial", "struct(*) AS row")
        .selectExpr("sort_array(collect_list(struct(serial, row))) AS best")
        .selectExpr("posexplode(best.row) AS (place, row)")
        .selectExpr("place + 1 AS rank_no", "row.*")
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank_no``.

    Spark plans this filter as a group limit before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a hot key shuffles ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(f"rank_no <= {int(k)}")


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values in each group."""
    return top_k_per_group(df, keys, [desc(column) for column in order_by], 1).drop(
        "rank_no"
    )
