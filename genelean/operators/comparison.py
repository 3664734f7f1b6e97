"""One-vs-rest Welch's t-tests and multiple testing correction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from genelean.operators.ordered import with_running_min, with_running_sums
from genelean.workspace import checkpoint

# Moments of a group's magnitude bucket ``w`` after subtracting the subgroup's contribution ``p``.
_LEFT = """if(p IS NULL, w, struct(
    w.n - p.n AS n,
    w.mean + try_divide((w.mean - p.mean) * p.n, w.n - p.n) AS mean,
    greatest(w.squares - p.squares - try_divide(pow(w.mean - p.mean, 2) * p.n * w.n, w.n - p.n), 0D)
        AS squares,
    w.low AS low,
    w.high AS high))"""


def welch_t_one_vs_rest(
    df: DataFrame,
    group_col: str,
    subgroups_col: str,
    value_col: str,
    min_count: int = 3,
) -> DataFrame:
    """Compute Welch's t statistic for each subgroup against the rest of its group.

    ``subgroups_col`` is an array column listing each row's subgroups, which may overlap. Only
    subgroups and full groups are aggregated, so rows are never replicated for other subgroups.
    Values are bucketed by magnitude, and the complement's statistics are merged from its non-empty
    buckets. An extreme value in a subgroup therefore cannot cause precision loss in the complement.

    Returns ``group_col``, ``part``, ``in_count``, ``out_count``, ``in_avg``, ``out_avg``,
    ``t_value`` and ``degrees`` for comparisons where both sides have at least ``min_count`` values
    and at least one side is not constant.
    """
    moments_sql = """struct(count(*) AS n, avg(x) AS mean, var_pop(x) * count(*) AS squares,
                        min(x) AS low, max(x) AS high) AS moments"""
    bucket_map_sql = (
        "map_from_entries(sort_array(collect_list(struct(magnitude, moments))))"
    )
    # A null ``part`` represents the full group.
    moments_df = (
        df.selectExpr(
            group_col,
            f"{value_col} AS x",
            f"explode(array_append({subgroups_col}, NULL)) AS part",
        )
        .groupBy(group_col, "part", expr("int(log2(1 + abs(x)) / 4) AS magnitude"))
        .agg(expr(moments_sql))
        .repartition(group_col)
        .groupBy(group_col, "part")
        .agg(expr(f"{bucket_map_sql} AS classes"))
    )
    group_moments_sql = (
        f"first(if(part IS NULL, classes, NULL), true) OVER (PARTITION BY {group_col})"
    )
    complement_sql = f"filter(map_values(map_zip_with(whole, classes, (m, w, p) -> {_LEFT})), c -> c.n > 0)"
    # If both sides are constant, their values are the minimum or maximum of their buckets. The
    # complement's mean equals one of those bounds only if all of its values do.
    both_constant_sql = """
        size(classes) = 1 AND forall(map_values(classes), c -> c.low = c.high)
        AND size(rest) = 1 AND forall(rest, c -> least(c.mean - c.low, c.high - c.mean) * c.n
            <= 1e-13 * (in_count + c.n) * greatest(abs(c.low), abs(c.high)))"""
    return (
        moments_df.selectExpr("*", f"{group_moments_sql} AS whole")
        .selectExpr("*", f"{complement_sql} AS rest")
        .selectExpr("*", *_merged("map_values(classes)", "in"), *_merged("rest", "out"))
        .where(
            f"least(in_count, out_count) >= {min_count} AND NOT ({both_constant_sql})"
        )
        .where("in_error + out_error > 0")
        .selectExpr(
            group_col,
            "part",
            "in_count",
            "out_count",
            "in_avg",
            "out_avg",
            "(in_avg - out_avg) / sqrt(in_error + out_error) AS t_value",
            """1 / (pow(in_error / (in_error + out_error), 2) / (in_count - 1)
                    + pow(out_error / (in_error + out_error), 2) / (out_count - 1)) AS degrees""",
        )
    )


def _merged(buckets_sql: str, side: str) -> list[str]:
    """Build SQL that merges bucket moments into a side's count, mean and squared standard error."""

    def sum_over_buckets(term: str) -> str:
        return f"aggregate({buckets_sql}, 0D, (total, c) -> total + {term})"

    sum_squares_sql = sum_over_buckets(f"c.squares + c.n * pow(c.mean - {side}_avg, 2)")
    return [
        f"bigint({sum_over_buckets('c.n')}) AS {side}_count",
        f"{sum_over_buckets(f'c.n / {side}_count * c.mean')} AS {side}_avg",
        f"try_divide({sum_squares_sql}, {side}_count * ({side}_count - 1D)) AS {side}_error",
    ]


def with_q_values(tests_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment of ``p_value`` over all rows.

    ``id_cols`` uniquely identify each test, so that tied p-values can be split across tasks.
    """
    order_by = [desc("p_value"), *id_cols]
    checkpointed_df = checkpoint(tests_df).withColumn("tests", lit(1))
    ranked_df = with_running_sums(checkpointed_df, [], order_by, ["tests"])
    adjusted_df = ranked_df.selectExpr(
        *tests_df.columns,
        "p_value * tests_total / (tests_total - tests_so_far + 1) AS adjusted",
    )
    return with_running_min(adjusted_df, [], order_by, "adjusted").selectExpr(
        *tests_df.columns, "least(least_adjusted, 1D) AS q_value"
    )
