"""Normalize scores across screens: control scaling, bias correction and probability calibration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from genelean.analysis.basics import (
    cells,
    control_classes,
    control_scores,
    filter_identified_scores,
)
from genelean.analysis.score_matrix import ScoreMatrix, block_cells
from genelean.functions.scores import finite_or_null
from genelean.operators.blocks import map_blocks, sum_blocks
from genelean.operators.joins import lookup
from genelean.operators.quantiles import MEDIAN, order_statistics
from genelean.operators.solvers import conjugate_gradients
from genelean.workspace import checkpoint

_WEIGHT_RANGE = (0.01, 0.99)
_BISECTION_STEPS = 13


def scale_scores_to_controls(effects: DataFrame, control_genes: DataFrame) -> DataFrame:
    """Add ``scaled_score``, mapping each model's nonessential and essential medians to 0 and -1."""
    controls = control_scores(effects, control_genes)
    group_keys = ["model_id", "control_class"]
    control_medians = (
        order_statistics(controls, group_keys, "dependency_score", {"mid": MEDIAN})
        .groupBy("model_id")
        .agg(
            expr("max(if(control_class = 'essential', mid, NULL)) AS essential"),
            expr("max(if(control_class = 'nonessential', mid, NULL)) AS nonessential"),
        )
        .where("nonessential > essential")
    )
    scaled = (finite_or_null() - col("nonessential")) / expr("nonessential - essential")
    with_medians = lookup(effects, control_medians, "model_id")
    return with_medians.select(*effects.columns, scaled.alias("scaled_score"))


def correct_arm_bias(
    effects: DataFrame, annotations: DataFrame, min_genes: int = 5
) -> DataFrame:
    """Correct each score for its model's chromosome arm bias.

    The bias is the median residual from the gene means, for arms with at least ``min_genes`` genes.
    ``effects`` is scanned twice: to compute those means and to checkpoint the residuals. If the
    catalogue is too large to broadcast, a third scan reads only the gene ids.
    """
    gene_arms = (
        annotations.select("entrez_id", "locus.chromosome", "locus.arm")
        .dropna()
        .selectExpr("entrez_id", "xxhash64(chromosome, arm) AS arm")
    )
    by_gene = filter_identified_scores(effects).groupBy("entrez_id")
    genes = gene_arms.join(
        by_gene.agg(avg("dependency_score").alias("gene_avg")), "entrez_id"
    )
    residual = (finite_or_null() - col("gene_avg")).alias("residual")
    with_residuals = checkpoint(
        lookup(effects, genes, "entrez_id").select(*effects.columns, "arm", residual)
    )

    arm_keys = ["model_id", "arm"]
    residuals = with_residuals.where("model_id IS NOT NULL AND residual IS NOT NULL")
    # A theta sketch is exact up to its capacity; above that, the estimate is at least the capacity.
    sketch = theta_sketch_agg("entrez_id", max(4, min_genes.bit_length() + 1))
    gene_counts = residuals.groupBy(*arm_keys).agg(
        theta_sketch_estimate(sketch).alias("genes")
    )
    shifts = order_statistics(residuals, arm_keys, "residual", {"shift": MEDIAN}).join(
        gene_counts.where(col("genes") >= min_genes), arm_keys, "left_semi"
    )
    corrected = finite_or_null() - col("shift")
    return lookup(with_residuals, shifts.drop("value_count"), arm_keys).select(
        *effects.columns,
        corrected.isNotNull().alias("corrected"),
        coalesce(corrected, "dependency_score").alias("corrected_score"),
    )


def dependency_probability(
    effects: DataFrame, control_genes: DataFrame, min_controls: int = 5
) -> DataFrame:
    """Estimate each cell's dependency probability with a two-component Gaussian mixture per model.

    The controls determine the two means and their pooled variance. The log-likelihood is concave in
    the mixture weight, so bisection on its derivative finds the optimum.
    """

    def aggregate_control_stats(control_class: str):
        score = f"if(control_class = '{control_class}', cell_score, NULL)"
        return expr(
            f"""struct(count({score}) AS n, avg({score}) AS mean,
                       var_pop({score}) * count({score}) AS squares) AS {control_class}"""
        )

    models = (
        lookup(cells(effects), control_classes(control_genes), "gene_symbol")
        .groupBy("model_id")
        .agg(
            expr("collect_list(struct(gene_symbol, cell_score)) AS cells"),
            aggregate_control_stats("essential"),
            aggregate_control_stats("nonessential"),
        )
        .where(f"least(essential.n, nonessential.n) >= {min_controls}")
        .where("essential.mean < nonessential.mean")
        .where("essential.squares + nonessential.squares > 0")
        .selectExpr(
            "model_id",
            "cells",
            "(essential.mean + nonessential.mean) / 2 AS midpoint",
            """(nonessential.mean - essential.mean) * (essential.n + nonessential.n - 2)
               / (essential.squares + nonessential.squares) AS steepness""",
        )
    )

    def build_density_ratio_sql(score: str) -> str:
        return f"exp(least(steepness * (midpoint - {score}), 700))"

    low, high = _WEIGHT_RANGE
    ratios_minus_one = (
        f"transform(cells.cell_score, x -> {build_density_ratio_sql('x')} - 1)"
    )
    gradient = "aggregate(excess, 0D, (total, e) -> total + e / (1 + w * e))"
    best_weight = f"""aggregate(sequence(2, {_BISECTION_STEPS + 1}), {(low + high) / 2}D,
                                (w, step) -> w + signum({gradient}) * {high - low}D / pow(2, step))"""
    odds = f"essential_weight / (1 - essential_weight) * {build_density_ratio_sql('cell_score')}"
    return (
        models.selectExpr("*", f"{ratios_minus_one} AS excess")
        .selectExpr("*", f"{best_weight} AS essential_weight")
        .selectExpr("*", "inline_outer(cells)")
        .selectExpr(
            "model_id",
            "gene_symbol",
            "cell_score",
            "essential_weight",
            f"coalesce(1 / (1 + try_divide(1, {odds})), 0) AS probability",
        )
    )


def additive_score_effects(effects: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Fit each cell as the global mean plus a model effect and a gene effect by ridge regression.

    Given the gene effects, each model effect depends only on its own row. The reduced system in the
    gene effects is solved by conjugate gradients, with one pass and no shuffle per iteration.
    """
    matrix = ScoreMatrix.of(effects)
    global_mean = matrix.counts @ matrix.means / max(matrix.counts.sum(), 1)
    gene_effects = _solve_gene_effects(matrix, global_mean, tolerance)

    def compute_model_effects(block):
        row_idx, gene_idx, scores = block_cells(block)
        effect = _shrunken_means(row_idx, scores - global_mean - gene_effects[gene_idx])
        yield {
            "entity_id": block["id"],
            "cell_count": np.bincount(row_idx),
            "effect": effect,
        }

    schema = "entity_id string, cell_count bigint, effect double"
    models = map_blocks(matrix.rows, compute_model_effects, schema)
    genes = effects.sparkSession.createDataFrame(
        pa.table(
            {
                "entity_id": matrix.genes,
                "cell_count": matrix.counts,
                "effect": gene_effects,
            }
        )
    )
    return models.selectExpr("'model' AS entity_kind", "*").union(
        genes.selectExpr("'gene'", "*")
    )


def _shrunken_means(row_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(row_idx, values) / (np.bincount(row_idx) + 1)


def _solve_gene_effects(
    matrix: ScoreMatrix, global_mean: float, tolerance: float
) -> np.ndarray:
    gene_count = len(matrix.genes)
    if not gene_count:
        return np.zeros(0)

    def sum_model_effects(value_fn) -> np.ndarray:
        """Fit model effects to the cell values from ``value_fn`` and sum them per gene."""

        def compute_partial_sums(block):
            row_idx, gene_idx, scores = block_cells(block)
            model_effects = _shrunken_means(row_idx, value_fn(gene_idx, scores))[
                row_idx
            ]
            return [np.bincount(gene_idx, model_effects, gene_count)]

        return sum_blocks(matrix.rows, compute_partial_sums)[0]

    def matvec(vector: np.ndarray) -> np.ndarray:
        return diagonal * vector - sum_model_effects(
            lambda gene_idx, _: vector[gene_idx]
        )

    diagonal = matrix.counts + 1
    rhs = matrix.counts * (matrix.means - global_mean) - sum_model_effects(
        lambda _, x: x - global_mean
    )
    return conjugate_gradients(matvec, rhs, diagonal, tolerance * diagonal)
