"""Gene dependency rankings and statistics per model, per lineage and across all models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, rank, row_number

from genelean.analysis.basics import (
    DEFAULT_SEED,
    cells,
    filter_finite_scores,
    lineage_gene_summary,
    lineages,
)
from genelean.functions.scores import clamped_mean, is_essential
from genelean.functions.significance import student_p_value
from genelean.operators.bootstrap import bootstrap_means
from genelean.operators.comparison import welch_t_one_vs_rest, with_q_values
from genelean.operators.joins import lookup
from genelean.operators.quantiles import MEDIAN, order_statistics
from genelean.operators.ranking import top_k_per_group
from genelean.sources.schemas import LABEL_COLUMNS
from genelean.workspace import checkpoint

# Scales the median absolute deviation (MAD) to the standard deviation for normal data.
_MAD_TO_STDDEV = 1.4826


def top_models_per_gene(
    effects: DataFrame, metadata: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most dependent models for each gene, with their lineage."""
    top_k = top_k_per_group(
        cells(effects), ["gene_symbol"], ["cell_score", "model_id"], k
    )
    return top_k.join(lineages(metadata), "model_id", "left").select(
        "gene_symbol",
        "rank_no",
        "model_id",
        "lineage",
        "cell_score",
        is_essential("cell_score").alias("is_essential"),
    )


def top_genes_per_model(
    effects: DataFrame, k: int = 10, min_models: int = 3
) -> DataFrame:
    """Return each model's ``k`` genes that score farthest below their mean across all models."""
    cell_scores = checkpoint(cells(effects))
    means = (
        cell_scores.groupBy("gene_symbol")
        .agg(clamped_mean("cell_score").alias("gene_avg"), count("*").alias("models"))
        .where(col("models") >= min_models)
        .drop("models")
    )
    with_means = lookup(cell_scores, means, "gene_symbol", "inner")
    order_by = [expr("cell_score - gene_avg"), "gene_symbol"]
    top_k = top_k_per_group(with_means, ["model_id"], order_by, k)
    return top_k.select("model_id", "rank_no", "gene_symbol", "cell_score", "gene_avg")


def top_genes_per_lineage(
    effects: DataFrame, metadata: DataFrame, k: int = 10, min_models: int = 3
) -> DataFrame:
    """Return the ``k`` genes with the lowest mean cell score in each lineage."""
    summary = lineage_gene_summary(effects, metadata).where(
        col("model_count") >= min_models
    )
    top_k = top_k_per_group(summary, ["lineage"], ["avg_score", "gene_symbol"], k)
    return top_k.select("lineage", "rank_no", "gene_symbol", "model_count", "avg_score")


def common_essential_genes(effects: DataFrame, min_models: int = 20) -> DataFrame:
    """Summarize genes by within-model percentile rank so weak and strong screens are comparable."""
    rank_window = Window.partitionBy("model_id").orderBy("cell_score")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    depletion = (rank().over(rank_window) - 1) / count("*").over(full_window)
    ranks = checkpoint(
        cells(effects).select("gene_symbol", depletion.alias("depletion"))
    )
    positions = {"median_rank": "(n - 1) div 2", "p90_rank": "(9 * n - 1) div 10"}
    return (
        order_statistics(ranks, ["gene_symbol"], "depletion", positions)
        .withColumnRenamed("value_count", "model_count")
        .where(col("model_count") >= min_models)
    )


def outlier_dependencies(
    effects: DataFrame, max_z: float = -3.5, min_models: int = 20
) -> DataFrame:
    """Return cells whose robust z-score, based on the gene's median and MAD, is at most ``max_z``."""
    gene_key = ["gene_symbol"]
    cell_scores = checkpoint(cells(effects))
    medians = order_statistics(
        cell_scores, gene_key, "cell_score", {"gene_median": MEDIAN}
    )
    medians = medians.where(col("value_count") >= min_models).drop("value_count")
    with_medians = lookup(cell_scores, medians, gene_key, "inner")
    deviations = with_medians.withColumn("gap", expr("abs(cell_score - gene_median)"))
    mads = order_statistics(deviations, gene_key, "gap", {"gene_mad": MEDIAN}).where(
        "gene_mad > 0"
    )
    return (
        lookup(with_medians, mads, gene_key, "inner")
        .selectExpr(
            "gene_symbol",
            "model_id",
            "cell_score",
            "gene_median",
            "gene_mad",
            f"(cell_score - gene_median) / ({_MAD_TO_STDDEV}D * gene_mad) AS robust_z",
        )
        .where(col("robust_z") <= max_z)
    )


def lineage_selective_genes(effects: DataFrame, metadata: DataFrame) -> DataFrame:
    """Run a one-vs-rest Welch's t-test for each gene and lineage, and add q-values."""
    lineage_scores = cells(effects).join(lineages(metadata), "model_id")
    tests = welch_t_one_vs_rest(
        lineage_scores, "gene_symbol", "array(lineage)", "cell_score"
    ).select(
        col("part").alias("lineage"),
        "gene_symbol",
        "in_count",
        "out_count",
        "in_avg",
        "out_avg",
        "t_value",
        student_p_value("t_value", "degrees").alias("p_value"),
    )
    return with_q_values(tests, ["lineage", "gene_symbol"])


def bootstrap_gene_means(
    effects: DataFrame,
    resamples: int = 250,
    min_models: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each gene's mean cell score."""
    cell_scores = checkpoint(cells(effects))
    intervals = bootstrap_means(
        cell_scores, "gene_symbol", "cell_score", resamples, min_models, seed
    )
    return intervals.toDF(
        "gene_symbol", "model_count", "avg_score", "ci_low", "ci_high"
    )


def disease_rollup(effects: DataFrame, metadata: DataFrame) -> DataFrame:
    """Summarize each gene across all models and by lineage, primary disease and subtype.

    Scores are aggregated once at the finest grain, and only that aggregate is rolled up. Distinct
    model counts are not additive across levels because a model may have several label sets. To
    avoid double counting, a model is counted only on its first label set in each rollup group.
    """
    depths = range(len(LABEL_COLUMNS) + 1)
    row_number_cols = {
        f"first_{depth}": row_number().over(
            Window.partitionBy("model_id", *LABEL_COLUMNS[:depth]).orderBy(
                *LABEL_COLUMNS
            )
        )
        for depth in depths
    }
    label_sets = (
        metadata.where("model_id IS NOT NULL")
        .groupBy("model_id", *LABEL_COLUMNS)
        .agg(count("*").alias("listings"))
        .withColumns(row_number_cols)
    )
    base_summary = (
        filter_finite_scores(effects, "gene_symbol")
        .groupBy("model_id", "gene_symbol")
        .agg(
            count("*").alias("scores"),
            count_if(is_essential()).alias("essential"),
            F.sum("dependency_score").alias("total"),
        )
        .join(label_sets, "model_id", "left")
        .fillna(1, ["listings", *row_number_cols])
        .groupBy("gene_symbol", *LABEL_COLUMNS)
        .agg(
            *(
                expr(f"sum({c} * listings) AS {c}")
                for c in ("scores", "essential", "total")
            ),
            *(
                expr(f"count(if(first_{d} = 1, model_id, NULL)) AS models_{d}")
                for d in depths
            ),
        )
    )
    depth_sql = f"int({len(LABEL_COLUMNS)} - bit_count(grouping_id()))"
    model_counts_sql = ", ".join(f"sum(models_{d})" for d in depths)
    metrics = {
        "score_count": "sum(scores)",
        "model_count": f"array({model_counts_sql})[{depth_sql}]",
        "essential_count": "sum(essential)",
        "avg_score": "sum(total) / sum(scores)",
    }
    return (
        base_summary.groupingSets(
            [["gene_symbol", *LABEL_COLUMNS[:d]] for d in depths],
            "gene_symbol",
            *LABEL_COLUMNS,
        )
        .agg(
            expr(depth_sql).alias("depth"),
            *(expr(sql).alias(c) for c, sql in metrics.items()),
        )
        .select("gene_symbol", "depth", *LABEL_COLUMNS, *metrics)
    )
