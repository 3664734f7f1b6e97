"""Shared transformations for cells, lineages, control genes and drug interactions.

A *cell* is the mean finite score of a model-gene pair. Aggregating scores to cells first counts
each model once, regardless of how often it was screened. It also bounds the rows per model by the
number of genes, so cells can be joined, ranked and grouped by model without hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count, count_if, expr

from genelean.functions.genes import normalize_symbol
from genelean.functions.scores import clamped_mean, is_essential, is_finite
from genelean.operators.joins import LookupTable, lookup
from genelean.sources.schemas import LABEL_COLUMNS

DEFAULT_SEED = 42


def filter_finite_scores(effects: DataFrame, *required_columns: str) -> DataFrame:
    """Return rows with a finite score and no nulls in ``required_columns``."""
    filtered = effects.where(is_finite())
    for column in required_columns:
        filtered = filtered.where(f"{column} IS NOT NULL")
    return filtered


def filter_identified_scores(effects: DataFrame) -> DataFrame:
    """Return rows with a finite score, a non-null model id and a non-empty gene id."""
    return filter_finite_scores(effects, "model_id").where("entrez_id != ''")


def cells(effects: DataFrame, gene_column: str = "gene_symbol") -> DataFrame:
    """Average finite scores into one ``cell_score`` per ``model_id`` and ``gene_column``."""
    scores = filter_finite_scores(effects, "model_id", gene_column)
    return scores.groupBy("model_id", gene_column).agg(
        clamped_mean().alias("cell_score")
    )


def label_lookup(metadata: DataFrame) -> LookupTable:
    """Build a disease label lookup keyed by model id. Duplicate ids produce multiple matches."""
    return LookupTable(metadata.select("model_id", *LABEL_COLUMNS), "model_id")


def lineages(metadata: DataFrame) -> DataFrame:
    """Return one ``lineage`` per labelled model, taking the minimum if metadata rows conflict."""
    labelled = metadata.where("model_id IS NOT NULL AND oncotree_lineage IS NOT NULL")
    return labelled.groupBy("model_id").agg(expr("min(oncotree_lineage) AS lineage"))


def with_lineage(scores: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add the model's ``lineage`` to each row, or null if it has none."""
    return lookup(scores, lineages(metadata), "model_id")


def lineage_gene_summary(effects: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute the cell count, essential cell count and mean score per lineage and gene."""
    return (
        cells(effects)
        .join(lineages(metadata), "model_id")
        .groupBy("lineage", "gene_symbol")
        .agg(
            count("*").alias("model_count"),
            count_if(is_essential("cell_score")).alias("essential_models"),
            clamped_mean("cell_score").alias("avg_score"),
        )
    )


def control_classes(control_genes: DataFrame) -> DataFrame:
    """Return each gene's ``control_class`` (essential or nonessential), excluding genes in both."""
    return (
        control_genes.where("control_class IN ('essential', 'nonessential')")
        .groupBy("gene_symbol")
        .agg(expr("avg(if(control_class = 'essential', 1, 0)) AS share"))
        .where("share IN (0, 1)")
        .selectExpr(
            "gene_symbol", "if(share = 1, 'essential', 'nonessential') AS control_class"
        )
    )


def control_scores(effects: DataFrame, control_genes: DataFrame) -> DataFrame:
    """Return finite control gene scores that have a model id, with their ``control_class``."""
    scores = filter_finite_scores(effects, "model_id")
    return lookup(scores, control_classes(control_genes), "gene_symbol", "inner")


def drug_gene_pairs(drug_interactions: DataFrame) -> DataFrame:
    """Deduplicate by gene ``name`` and ``drug_id``; a pair is ``approved`` if any record is."""
    return (
        drug_interactions.withColumn("name", normalize_symbol("gene_symbol"))
        .where("name IS NOT NULL")
        .groupBy("name", "drug_id")
        .agg(bool_or("approved").alias("approved"))
    )


def drug_counts(drug_interactions: DataFrame) -> DataFrame:
    """Compute ``drug_count`` and ``approved_count`` per gene ``name``."""
    counts = count("*").alias("drug_count"), count_if("approved").alias(
        "approved_count"
    )
    return drug_gene_pairs(drug_interactions).groupBy("name").agg(*counts)


def gene_pathways(annotations: DataFrame) -> DataFrame:
    """Explode each catalogue entry's distinct pathways into ``(entrez_id, pathway)`` rows."""
    return annotations.selectExpr(
        "entrez_id", "explode(array_distinct(pathways)) AS pathway"
    ).where("entrez_id != '' AND pathway IS NOT NULL")
