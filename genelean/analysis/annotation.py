"""Join scores to model labels, gene annotations and drug interactions; resolve gene identifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from genelean.analysis.basics import drug_counts, label_lookup
from genelean.functions.genes import normalize_symbol
from genelean.operators.graphs import resolve_pointer_chains
from genelean.operators.joins import lookup


def enrich(effects: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join each score to its model's three disease labels, once per matching metadata row."""
    return label_lookup(metadata).join(effects)


def annotate_genes(effects: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join scores to the gene catalogue on ``entrez_id``."""
    catalogue = annotations.where("entrez_id != ''").selectExpr(
        "entrez_id",
        "true AS annotated",
        "gene_symbol AS official_symbol",
        "gene_type",
        "locus.chromosome",
    )
    return lookup(effects, catalogue, "entrez_id").fillna({"annotated": False})


def annotate_drug_interactions(
    effects: DataFrame, drug_interactions: DataFrame
) -> DataFrame:
    """Add the total and approved counts of drugs that target each score's gene."""
    with_join_key = effects.withColumn("name", normalize_symbol("gene_symbol"))
    with_counts = lookup(with_join_key, drug_counts(drug_interactions), "name")
    return with_counts.drop("name").fillna(0, ["drug_count", "approved_count"])


def resolve_gene_aliases(annotations: DataFrame, *sources: DataFrame) -> DataFrame:
    """Map every symbol used in the ``sources`` to a current catalogue id.

    An official symbol takes precedence over an alias, and an ambiguous name is left unresolved.
    """
    symbol_counts = (
        reduce(DataFrame.union, (source.select("gene_symbol") for source in sources))
        .where("gene_symbol IS NOT NULL")
        .groupBy("gene_symbol")
        .agg(count("*").alias("row_count"))
        .withColumn("name", normalize_symbol("gene_symbol"))
    )
    symbol_variants = annotations.where("replaced_by IS NULL").selectExpr(
        "entrez_id",
        "gene_symbol",
        "posexplode(concat(array(gene_symbol), coalesce(aliases, array()))) AS (place, spelling)",
    )
    best_matches = (
        symbol_variants.groupBy(
            normalize_symbol("spelling").alias("name"), "entrez_id", "gene_symbol"
        )
        .agg(expr("min(place) = 0 AS official"))
        .groupBy("name")
        .agg(
            expr("if(bool_or(official), count_if(official), count(*)) AS candidates"),
            expr("max(struct(official, entrez_id, gene_symbol)) AS best"),
        )
    )
    return symbol_counts.join(best_matches, "name", "left").selectExpr(
        "gene_symbol",
        "row_count",
        "CASE best.official WHEN true THEN 'symbol' WHEN false THEN 'alias' ELSE 'none' END"
        " AS match_kind",
        "coalesce(candidates, 0) AS candidate_count",
        "if(candidates = 1, best.entrez_id, NULL) AS entrez_id",
        "if(candidates = 1, best.gene_symbol, NULL) AS official_symbol",
    )


def resolve_retired_gene_ids(effects: DataFrame, annotations: DataFrame) -> DataFrame:
    """Resolve each gene id to its current id by following the ``replaced_by`` chain."""
    successors = annotations.selectExpr("entrez_id AS node", "replaced_by AS successor")
    chains = resolve_pointer_chains(successors).withColumnRenamed("node", "entrez_id")
    score_counts = effects.groupBy("entrez_id").agg(count("*").alias("score_rows"))
    return (
        score_counts.join(chains, "entrez_id", "full")
        .where("entrez_id != ''")
        .selectExpr(
            "entrez_id",
            "coalesce(score_rows, 0) AS score_rows",
            """CASE outcome WHEN 'end' THEN if(hops = 0, 'current', 'replaced')
                            WHEN 'loop' THEN 'loop'
                            ELSE 'unknown' END AS status""",
            "if(outcome = 'end', target, NULL) AS current_id",
            "if(outcome = 'end', int(hops), NULL) AS hop_count",
        )
    )
