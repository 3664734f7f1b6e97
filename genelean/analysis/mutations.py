"""Associate mutations in models and patient tumors with gene dependencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    lit,
    transform,
)

from genelean.analysis.basics import cells, lineage_gene_summary
from genelean.operators.blocks import bounded_collect
from genelean.operators.comparison import welch_t_one_vs_rest
from genelean.operators.joins import lookup
from genelean.operators.regression import fit_ridge_on_indicators
from genelean.workspace import checkpoint_measuring

# The gene symbol for non-silent (protein-altering) variant calls, otherwise null.
_MUTATED_GENE = "if(variant_class != 'silent', gene_symbol, NULL)"
_MAX_FREQUENT_GENES = 50_000


def tumor_mutation_overlap(
    calls: DataFrame, effects: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Join tumor mutation frequencies to model dependency statistics by lineage and gene."""
    tumors = calls.where(
        "sample_kind = 'tumor' AND cohort_lineage IS NOT NULL"
    ).selectExpr(
        "cohort_lineage AS lineage", "sample_id", f"{_MUTATED_GENE} AS gene_symbol"
    )
    sample_count = count_distinct("sample_id")
    cohort_sizes = tumors.groupBy("lineage").agg(sample_count.alias("tumor_count"))
    mutated = tumors.groupBy("lineage", "gene_symbol").agg(
        sample_count.alias("mutated_tumors")
    )
    overlap = mutated.join(
        lineage_gene_summary(effects, metadata), ["lineage", "gene_symbol"]
    )
    return lookup(overlap, cohort_sizes, "lineage", "inner").selectExpr(
        "lineage",
        "gene_symbol",
        "tumor_count",
        "mutated_tumors",
        "mutated_tumors / tumor_count AS mutated_share",
        "model_count",
        "essential_models",
        "avg_score",
    )


def frequent_mutations(
    calls: DataFrame, min_percent: int
) -> tuple[list[str], DataFrame]:
    """Find genes mutated in at least ``min_percent`` % of sequenced models.

    Return the gene list and a DataFrame with one row per sequenced model, whose ``mutations``
    column holds indices into that list.
    """
    models, metrics = checkpoint_measuring(
        calls.where("sample_kind = 'model'")
        .groupBy(col("sample_id").alias("model_id"))
        .agg(expr(f"collect_set({_MUTATED_GENE}) AS genes")),
        models=count("*"),
    )
    carrier_counts = (
        models.select(explode("genes").alias("gene")).groupBy("gene").count()
    )
    frequent_genes = carrier_counts.where(
        col("count") * 100 >= min_percent * metrics["models"]
    ).select("gene")
    collected = bounded_collect(
        frequent_genes, _MAX_FREQUENT_GENES, "frequently mutated genes"
    )
    genes = sorted(collected["gene"].to_pylist())
    gene_array = _gene_array_literal(genes)
    gene_indices = transform(
        array_intersect(gene_array, "genes"),
        lambda gene: array_position(gene_array, gene) - 1,
    )
    return genes, models.select(
        "model_id", gene_indices.cast("array<int>").alias("mutations")
    )


def mutation_dependency_association(
    calls: DataFrame, effects: DataFrame, min_percent: int = 2
) -> DataFrame:
    """Compute Welch's t between mutated and unmutated models per frequent mutation and gene."""
    genes, models = frequent_mutations(calls, min_percent)
    sequenced_cells = cells(effects).join(models, "model_id")
    return welch_t_one_vs_rest(
        sequenced_cells, "gene_symbol", "mutations", "cell_score"
    ).select(
        get(_gene_array_literal(genes), "part").alias("mutated_gene"),
        "gene_symbol",
        col("in_count").alias("mutated_count"),
        col("out_count").alias("other_count"),
        col("in_avg").alias("mutated_avg"),
        col("out_avg").alias("other_avg"),
        "t_value",
    )


def mutation_effect_regression(
    calls: DataFrame, effects: DataFrame, min_percent: int = 5, min_models: int = 20
) -> DataFrame:
    """Fit a ridge regression of each gene's cell scores on all frequent mutations jointly."""
    genes, models = frequent_mutations(calls, min_percent)
    sequenced_cells = cells(effects).join(models, "model_id")
    pattern_count = models.select("mutations").distinct().count()
    fits = fit_ridge_on_indicators(
        sequenced_cells.selectExpr(
            "gene_symbol AS key", "mutations AS features", "cell_score AS value"
        ),
        feature_count=len(genes),
        pattern_count=pattern_count,
        min_rows=min_models,
    )
    return fits.selectExpr(
        "*", "posexplode(coefficients) AS (place, coefficient)"
    ).select(
        col("key").alias("gene_symbol"),
        get(_gene_array_literal(genes), "place").alias("mutated_gene"),
        col("row_count").alias("model_count"),
        "intercept",
        "coefficient",
    )


def _gene_array_literal(genes: list[str]) -> Column:
    return lit(genes).cast("array<string>")
