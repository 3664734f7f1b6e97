"""Query plans relating mutations to gene dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genelean.analysis import mutations
from genelean.plans.sql_parts import CELLS_CTE, LINEAGE_GENES_CTE
from genelean.sources.tables import load_all


def tumor_mutation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join patient tumor mutation frequencies to model dependency scores by lineage and gene."""
    input_dfs = load_all(
        spark, data_dir, "mutation_calls", "gene_effects", "model_metadata"
    )
    return mutations.tumor_mutation_overlap(*input_dfs)


TUMOR_MUTATION_OVERLAP_SQL = f"""
WITH {LINEAGE_GENES_CTE}, tumors AS (
    SELECT *, cohort_lineage AS lineage,
           count(DISTINCT sample_id) OVER (PARTITION BY cohort_lineage) AS tumor_count
    FROM mutation_calls WHERE sample_kind = 'tumor')
SELECT *
FROM (SELECT lineage, gene_symbol, tumor_count, count(DISTINCT sample_id) AS mutated_tumors,
             mutated_tumors / tumor_count AS mutated_share
      FROM tumors WHERE variant_class <> 'silent' GROUP BY lineage, gene_symbol, tumor_count)
JOIN lineage_genes USING (lineage, gene_symbol)"""


def mutation_dependency_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gene's scores in mutated and unmutated models for each frequent mutation."""
    mutation_calls_df, effects_df = load_all(
        spark, data_dir, "mutation_calls", "gene_effects"
    )
    return mutations.mutation_dependency_association(mutation_calls_df, effects_df)


MUTATION_DEPENDENCY_ASSOCIATION_SQL = f"""
WITH {CELLS_CTE}, sequenced AS (
    SELECT sample_id AS model_id,
           coalesce(list(DISTINCT gene_symbol)
                    FILTER (variant_class <> 'silent' AND gene_symbol IS NOT NULL), []) AS genes
    FROM mutation_calls WHERE sample_kind = 'model' GROUP BY ALL),
frequent AS (
    SELECT gene FROM (SELECT unnest(genes) AS gene FROM sequenced)
    GROUP BY gene HAVING 50 * count(*) >= (SELECT count(*) FROM sequenced)),
sides AS (
    SELECT *, if(list_contains(genes, mutated_gene), cell_score, NULL) AS x,
           if(list_contains(genes, mutated_gene), NULL, cell_score) AS y
    FROM (SELECT *, unnest((SELECT list(gene) FROM frequent)) AS mutated_gene
          FROM cells JOIN sequenced USING (model_id)))
SELECT mutated_gene, gene_symbol, count(x) AS mutated_count, count(y) AS other_count,
       avg(x) AS mutated_avg, avg(y) AS other_avg,
       (avg(x) - avg(y)) / sqrt(var_samp(x) / count(x) + var_samp(y) / count(y)) AS t_value
FROM sides GROUP BY ALL
HAVING least(count(x), count(y)) >= 3 AND (min(x) < max(x) OR min(y) < max(y))"""


def mutation_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each gene's score on all frequent mutations jointly to separate their effects."""
    mutation_calls_df, effects_df = load_all(
        spark, data_dir, "mutation_calls", "gene_effects"
    )
    return mutations.mutation_effect_regression(mutation_calls_df, effects_df)
