"""Query plans for ranking gene dependencies per model, per lineage and across all models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genelean.analysis import rankings
from genelean.plans.sql_parts import (
    CELLS_CTE,
    LABEL_COLUMN_LIST,
    LINEAGE_GENES_CTE,
    LINEAGES_CTE,
    mean,
)
from genelean.sources.stored import Warehouse
from genelean.sources.tables import load, load_all


def top_models_per_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most dependent models per gene, with their lineages."""
    effects_df, metadata_df = load_all(
        spark, data_dir, "gene_effects", "model_metadata"
    )
    return rankings.top_models_per_gene(effects_df, metadata_df)


TOP_MODELS_PER_GENE_SQL = f"""
WITH {CELLS_CTE}, {LINEAGES_CTE}
SELECT gene_symbol,
       row_number() OVER (PARTITION BY gene_symbol ORDER BY cell_score, model_id)::INT AS rank_no,
       model_id, lineage, cell_score, cell_score <= -1 AS is_essential
FROM cells LEFT JOIN lineages USING (model_id) QUALIFY rank_no <= 10"""


def top_genes_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten genes per model that score lowest relative to their mean across models."""
    return rankings.top_genes_per_model(load(spark, data_dir, "gene_effects"))


TOP_GENES_PER_MODEL_SQL = f"""
WITH {CELLS_CTE}, genes AS (
    SELECT gene_symbol, {mean("cell_score")} AS gene_avg
    FROM cells GROUP BY ALL HAVING count(*) >= 3)
SELECT model_id,
       row_number() OVER (PARTITION BY model_id
                          ORDER BY cell_score - gene_avg, gene_symbol)::INT AS rank_no,
       gene_symbol, cell_score, gene_avg
FROM cells JOIN genes USING (gene_symbol) QUALIFY rank_no <= 10"""


def top_genes_per_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most essential genes per lineage."""
    effects_df, metadata_df = load_all(
        spark, data_dir, "gene_effects", "model_metadata"
    )
    return rankings.top_genes_per_lineage(effects_df, metadata_df)


TOP_GENES_PER_LINEAGE_SQL = f"""
WITH {LINEAGE_GENES_CTE}
SELECT lineage,
       row_number() OVER (PARTITION BY lineage ORDER BY avg_score, gene_symbol)::INT AS rank_no,
       gene_symbol, model_count, avg_score
FROM lineage_genes WHERE model_count >= 3 QUALIFY rank_no <= 10"""


def disease_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return per-gene aggregates at each level of the disease hierarchy."""
    rollup_df = rankings.disease_rollup(
        *load_all(spark, data_dir, "gene_effects", "model_metadata")
    )
    return Warehouse.at(spark, output_dir).store("disease_rollup", rollup_df)


DISEASE_ROLLUP_SQL = f"""
SELECT gene_symbol, (3 - bit_count(grouping({LABEL_COLUMN_LIST})))::INT AS depth, {LABEL_COLUMN_LIST},
       count(*) AS score_count, count(DISTINCT model_id) AS model_count,
       count(*) FILTER (dependency_score <= -1) AS essential_count,
       avg(dependency_score) AS avg_score
FROM gene_effects LEFT JOIN model_metadata USING (model_id)
WHERE gene_symbol IS NOT NULL AND isfinite(dependency_score)
GROUP BY gene_symbol, ROLLUP ({LABEL_COLUMN_LIST})"""


def lineage_selective_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each gene in each lineage against all other lineages, with FDR control."""
    effects_df, metadata_df = load_all(
        spark, data_dir, "gene_effects", "model_metadata"
    )
    return rankings.lineage_selective_genes(effects_df, metadata_df)


def common_essential_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate within-model ranks per gene to identify genes essential in nearly all models."""
    return rankings.common_essential_genes(load(spark, data_dir, "gene_effects"))


COMMON_ESSENTIAL_GENES_SQL = f"""
WITH {CELLS_CTE}, ranks AS (
    SELECT gene_symbol, (rank() OVER (PARTITION BY model_id ORDER BY cell_score) - 1)
                        / count(*) OVER (PARTITION BY model_id) AS depletion
    FROM cells)
SELECT gene_symbol, count(*) AS model_count,
       list(depletion ORDER BY depletion)[ceil(count(*) / 2)::INT] AS median_rank,
       list(depletion ORDER BY depletion)[ceil(9 * count(*) / 10)::INT] AS p90_rank
FROM ranks GROUP BY gene_symbol HAVING count(*) >= 20"""


def outlier_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models with unusually strong dependencies using per-gene robust z-scores."""
    return rankings.outlier_dependencies(load(spark, data_dir, "gene_effects"))


OUTLIER_DEPENDENCIES_SQL = f"""
WITH {CELLS_CTE}, genes AS (
    SELECT gene_symbol, median(cell_score) AS gene_median, mad(cell_score) AS gene_mad
    FROM cells GROUP BY ALL HAVING count(*) >= 20 AND gene_mad > 0)
SELECT gene_symbol, model_id, cell_score, gene_median, gene_mad,
       (cell_score - gene_median) / (1.4826 * gene_mad) AS robust_z
FROM cells JOIN genes USING (gene_symbol) WHERE robust_z <= -3.5"""


def bootstrap_gene_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for each gene's mean score."""
    return rankings.bootstrap_gene_means(load(spark, data_dir, "gene_effects"))
