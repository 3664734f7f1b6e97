"""Pathway-level dependency analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if

from genelean.analysis.basics import (
    cells,
    gene_pathways,
    filter_identified_scores,
    with_lineage,
)
from genelean.functions.scores import is_essential
from genelean.functions.significance import hypergeometric_p_value
from genelean.operators.joins import lookup
from genelean.session import get_task_slots


def model_pathway_scores(
    effects: DataFrame, annotations: DataFrame, min_genes: int = 3
) -> DataFrame:
    """Compute the mean score and essential gene count for each model and pathway."""
    # Repartition by model first to avoid a shuffle after the join fans genes out to pathways.
    cell_scores = cells(filter_identified_scores(effects), "entrez_id")
    cell_scores = cell_scores.repartition(
        get_task_slots(effects.sparkSession), "model_id"
    )
    return (
        lookup(cell_scores, gene_pathways(annotations), "entrez_id", "inner")
        .groupBy("model_id", "pathway")
        .agg(
            count("*").alias("gene_count"),
            count_if(is_essential("cell_score")).alias("essential_genes"),
            avg("cell_score").alias("avg_score"),
        )
        .where(col("gene_count") >= min_genes)
    )


def pathway_enrichment(
    effects: DataFrame, metadata: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Test each pathway for over-representation of each lineage's essential genes."""
    # Rows with a null pathway represent the test's gene universe: all genes in any pathway.
    memberships = gene_pathways(annotations)
    universe = memberships.select("entrez_id").distinct()
    counts = (
        with_lineage(filter_identified_scores(effects), metadata)
        .where("lineage IS NOT NULL")
        .groupBy("lineage", "entrez_id")
        .agg(avg("dependency_score").alias("avg_score"))
        .join(memberships.unionByName(universe, allowMissingColumns=True), "entrez_id")
        .groupBy("lineage", "pathway")
        .agg(
            count("*").alias("genes"), count_if(is_essential("avg_score")).alias("hits")
        )
    )
    tests = counts.selectExpr(
        "lineage",
        "pathway",
        "max(genes) OVER (PARTITION BY lineage) AS universe_genes",
        "max(hits) OVER (PARTITION BY lineage) AS universe_hits",
        "genes AS pathway_genes",
        "hits AS pathway_hits",
    ).where("pathway IS NOT NULL AND pathway_hits > 0")
    return tests.withColumn("p_value", hypergeometric_p_value(*tests.columns[2:]))
