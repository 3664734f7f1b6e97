"""Exploratory analysis of long-format scores: gene means, top essential genes and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, expr, lit, percentile_approx

from genelean.analysis.basics import DEFAULT_SEED, filter_finite_scores, with_lineage
from genelean.functions.scores import (
    ESSENTIAL_THRESHOLD,
    clamped_mean,
    finite_or_null,
    is_essential,
)
from genelean.operators.distribution import FAST, estimate_kernel_density, histogram
from genelean.operators.quantiles import MEDIAN, order_statistics, quantile_position
from genelean.operators.ranges import aggregate_in_ranges
from genelean.operators.ranking import ascending, top_k_rows
from genelean.operators.sampling import sample_exactly
from genelean.workspace import checkpoint

PLOT_ROWS = 50_000
_PERCENTILES = (5, 25, 50, 75, 95)


def row_count(df: DataFrame) -> DataFrame:
    """Return the total row count as a single-row DataFrame."""
    return df.agg(count("*").alias("row_count"))


def mean_by_gene(effects: DataFrame) -> DataFrame:
    """Compute row count, score count and mean score per symbol, pooling ids that share a symbol."""
    return effects.groupBy("gene_symbol").agg(
        count("*").alias("row_count"),
        count("dependency_score").alias("score_count"),
        clamped_mean().alias("avg_score"),
    )


def gene_counts_and_ranges(effects: DataFrame) -> DataFrame:
    """Compute row count, distinct model count and min/max finite score per symbol."""
    group_keys = ["gene_symbol", "model_id"]

    def aggregate_by_gene_and_model(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            count("*").alias("rows"),
            F.min(finite_or_null()).alias("low"),
            F.max(finite_or_null()).alias("high"),
        )

    stats = aggregate_in_ranges(
        effects.select(*group_keys, "dependency_score"),
        group_keys,
        aggregate_by_gene_and_model,
    )
    return stats.groupBy("gene_symbol").agg(
        coalesce(F.sum("rows"), lit(0)).alias("row_count"),
        count("model_id").alias("model_count"),
        F.min("low").alias("min_score"),
        F.max("high").alias("max_score"),
    )


def top_essential_genes(effects: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` genes with the lowest mean score. Genes without scores rank last."""
    return _lowest_means(mean_by_gene(effects), k)


def _lowest_means(means: DataFrame, k: int) -> DataFrame:
    projected = means.select("gene_symbol", "avg_score")
    return top_k_rows(projected, ascending("avg_score", "gene_symbol"), k)


def flag_essential(
    effects: DataFrame, threshold: float = ESSENTIAL_THRESHOLD
) -> DataFrame:
    """Add an ``is_essential`` flag to each row."""
    return effects.withColumn("is_essential", is_essential(threshold=threshold))


def limit_scores(effects: DataFrame, size: int = PLOT_ROWS) -> DataFrame:
    """Return the first ``size`` scores. This is fast, but not a random sample."""
    return effects.select("dependency_score").limit(size)


def sample_scores(
    effects: DataFrame, size: int = PLOT_ROWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible uniform sample of exactly ``size`` rows with a finite score."""
    return sample_exactly(filter_finite_scores(effects), size, seed)


def score_histogram(effects: DataFrame, bins: int | None = None) -> DataFrame:
    """Compute the histogram of all finite scores."""
    return histogram(filter_finite_scores(effects), "dependency_score", bins)


def score_density(effects: DataFrame, num_points: int = 200) -> DataFrame:
    """Compute a kernel density estimate of all finite scores to overlay on the histogram."""
    return estimate_kernel_density(
        filter_finite_scores(effects), [], "dependency_score", num_points
    )


def exploration_report(effects: DataFrame) -> DataFrame:
    """Union the row count, histogram and ten most essential genes as sections of one report."""
    null_gene_expr = "string(NULL) AS gene_symbol"
    means = checkpoint(mean_by_gene(effects))
    total_expr = "double(coalesce(sum(row_count), 0)) AS amount"
    total = means.selectExpr(
        "'row_count' AS section", "1 AS item_no", null_gene_expr, total_expr
    )
    bins = score_histogram(effects).selectExpr(
        "'histogram'", "bin_no + 1", null_gene_expr, "score_count"
    )
    top_genes = _lowest_means(means, 10).selectExpr("'top_gene'", "*")
    return total.union(bins).union(top_genes)


def gene_score_profile(effects: DataFrame) -> DataFrame:
    """Summarise finite scores per gene: count, mean, spread, exact quartiles, essential share."""
    summary_stats = (
        effects.where("gene_symbol IS NOT NULL")
        .withColumn("score", finite_or_null())
        .groupBy("gene_symbol")
        .agg(
            expr("count(score) AS score_count"),
            expr("count_if(score IS NULL) AS missing_count"),
            expr("avg(score) AS avg_score"),
            expr("stddev_samp(score) AS sd_score"),
            expr("min(score) AS min_score"),
            expr("max(score) AS max_score"),
            avg(is_essential("score").cast("int")).alias("essential_share"),
        )
    )
    positions = {
        "lower_quartile": quantile_position(0.25),
        "median_score": MEDIAN,
        "upper_quartile": quantile_position(0.75),
    }
    scores = filter_finite_scores(effects, "gene_symbol")
    quartiles = order_statistics(scores, ["gene_symbol"], "dependency_score", positions)
    return summary_stats.join(quartiles, "gene_symbol", "left").select(
        *summary_stats.columns[:-2], *positions, "max_score", "essential_share"
    )


def approx_gene_quantiles(effects: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate five percentiles per gene from mergeable sketches (rank error ~``1 / accuracy``)."""
    probabilities = [percent / 100 for percent in _PERCENTILES]
    return (
        filter_finite_scores(effects, "gene_symbol")
        .groupBy("gene_symbol")
        .agg(
            count("*").alias("score_count"),
            percentile_approx("dependency_score", probabilities, accuracy).alias(
                "found"
            ),
        )
        .selectExpr(
            "gene_symbol",
            "score_count",
            *(
                f"found[{i}] AS p{percent:02d}"
                for i, percent in enumerate(_PERCENTILES)
            ),
        )
    )


def lineage_score_histograms(
    effects: DataFrame, metadata: DataFrame, bins_per_unit: int = 8
) -> DataFrame:
    """Compute a histogram and cumulative shares per lineage, using common bin edges."""
    # Spark's floor() returns a bigint, which the largest doubles would overflow.
    scaled = f"dependency_score * {bins_per_unit}"
    bin_low = f"if(abs({scaled}) < 1e18D, floor({scaled}) / {bins_per_unit}, dependency_score)"
    lineage_window = Window.partitionBy("lineage")
    running_count = F.sum("score_count").over(lineage_window.orderBy("bin_low"))
    return (
        with_lineage(filter_finite_scores(effects), metadata)
        .groupBy("lineage", expr(bin_low).alias("bin_low"))
        .agg(count("*").alias("score_count"))
        .withColumn(
            "cumulative_share",
            running_count / F.sum("score_count").over(lineage_window),
        )
    )


def approx_score_density(
    effects: DataFrame, metadata: DataFrame, num_points: int = 200
) -> DataFrame:
    """Approximate each lineage's density curve, with error within 0.1% of its peak density."""
    scores = with_lineage(filter_finite_scores(effects), metadata)
    return estimate_kernel_density(
        scores, ["lineage"], "dependency_score", num_points, FAST
    )


def approx_lineage_coverage(effects: DataFrame, metadata: DataFrame) -> DataFrame:
    """Estimate distinct counts of models, genes and model-gene pairs per lineage.

    Theta sketches are exact up to 16,384 values and have a standard error of 0.8% above that. They
    depend only on the set of values, so duplicates and row order do not affect the result.
    """

    def build_distinct_count_sql(columns: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg(xxhash64({columns}), 14))"

    return (
        with_lineage(filter_finite_scores(effects, "model_id", "gene_symbol"), metadata)
        .groupBy("lineage")
        .agg(
            count("*").alias("score_count"),
            expr(f"{build_distinct_count_sql('model_id')} AS model_count"),
            expr(f"{build_distinct_count_sql('gene_symbol')} AS gene_count"),
            expr(f"{build_distinct_count_sql('model_id, gene_symbol')} AS pair_count"),
        )
    )
