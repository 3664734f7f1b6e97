"""Therapeutic target analysis: druggable genes, drug candidates per model and target panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    collect_list,
    count,
    desc,
    explode,
    expr,
)

from genelean.analysis.basics import (
    cells,
    drug_gene_pairs,
    drug_counts,
    lineage_gene_summary,
)
from genelean.functions.genes import normalize_symbol
from genelean.functions.scores import is_essential
from genelean.operators.joins import lookup
from genelean.operators.ranking import top_k_per_group
from genelean.session import get_task_slots
from genelean.workspace import checkpoint, create_local_dataframe


def druggable_targets(
    effects: DataFrame, metadata: DataFrame, drug_interactions: DataFrame
) -> DataFrame:
    """Return, per lineage, the known drug targets that are essential in at least one model."""
    essential_genes = lineage_gene_summary(effects, metadata).where(
        "essential_models > 0"
    )
    with_join_key = essential_genes.withColumn("name", normalize_symbol("gene_symbol"))
    return with_join_key.join(drug_counts(drug_interactions), "name").drop("name")


def model_drug_candidates(
    effects: DataFrame, drug_interactions: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` drugs that target the largest number of essential genes in each model."""
    # Repartition by model before the join to avoid shuffling its much larger output.
    essential_genes = (
        cells(effects)
        .where(is_essential("cell_score"))
        .select("model_id", normalize_symbol("gene_symbol").alias("name"), "cell_score")
        .repartition(get_task_slots(effects.sparkSession), "model_id")
    )
    hits = (
        lookup(
            essential_genes,
            drug_gene_pairs(drug_interactions).drop("approved"),
            "name",
            "inner",
        )
        .groupBy("model_id", "drug_id")
        .agg(count("*").alias("hit_count"), F.min("cell_score").alias("lowest_score"))
    )
    top_k = top_k_per_group(
        hits, ["model_id"], [desc("hit_count"), "lowest_score", "drug_id"], k
    )
    return top_k.select("model_id", "rank_no", "drug_id", "hit_count", "lowest_score")


def greedy_target_panel(effects: DataFrame, size: int = 10) -> DataFrame:
    """Greedily select a panel of selectively essential genes to maximize model coverage.

    Genes that are essential in more than half of their models are excluded. Each iteration runs
    one aggregation over the models that are still uncovered.
    """
    coverage = checkpoint(
        cells(effects).select(
            "model_id", "gene_symbol", is_essential("cell_score").alias("covers")
        )
    )
    candidates = (
        coverage.groupBy("gene_symbol")
        .agg(expr("count_if(covers) BETWEEN 1 AND count(*) / 2 AS selective"))
        .where("selective")
    )
    uncovered_models = checkpoint(
        lookup(coverage.where("covers"), candidates, "gene_symbol", "left_semi")
        .groupBy("model_id")
        .agg(collect_list("gene_symbol").alias("genes"))
        .select("genes")
    )

    panel_rows, covered_count = [], 0
    for pick_no in range(1, size + 1):
        gains = (
            uncovered_models.select(explode("genes").alias("gene"))
            .groupBy("gene")
            .count()
        )
        best = gains.orderBy(desc("count"), "gene").first()
        if best is None:
            break
        covered_count += best["count"]
        panel_rows.append((pick_no, best["gene"], best["count"], covered_count))
        uncovered_models = uncovered_models.where(
            ~array_contains("genes", best["gene"])
        )
    schema = "pick_no int, gene_symbol string, new_models bigint, covered_models bigint"
    return create_local_dataframe(effects.sparkSession, schema, panel_rows)
