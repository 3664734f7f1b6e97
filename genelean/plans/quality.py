"""Query plans for data quality checks and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genelean.analysis import quality
from genelean.plans.sql_parts import CONTROLS_CTE, LABEL_COLUMN_LIST
from genelean.sources.tables import load, load_all


def check_no_null_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the gene effects table has no null gene symbols."""
    return quality.check_no_null_symbols(load(spark, data_dir, "gene_effects"))


CHECK_NO_NULL_SYMBOLS_SQL = """
SELECT count(*) AS row_count, count(*) - count(gene_symbol) AS null_symbols,
       null_symbols = 0 AS passed
FROM gene_effects"""


def check_control_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each essential control gene's mean score meets the essentiality threshold."""
    return quality.check_control_genes(
        *load_all(spark, data_dir, "gene_effects", "control_genes")
    )


CHECK_CONTROL_GENES_SQL = """
SELECT gene_symbol, count(dependency_score) AS score_count, avg(dependency_score) AS avg_score,
       coalesce(avg_score <= -1, false) AS passed
FROM (SELECT DISTINCT gene_symbol FROM control_genes WHERE control_class = 'essential')
LEFT JOIN gene_effects USING (gene_symbol) GROUP BY gene_symbol"""


def metadata_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the metadata join for unmatched scores and fan-out from duplicate join keys."""
    return quality.metadata_join_audit(
        *load_all(spark, data_dir, "gene_effects", "model_metadata")
    )


METADATA_JOIN_AUDIT_SQL = f"""
WITH scored AS (SELECT model_id, count(*) AS n FROM gene_effects GROUP BY ALL),
listed AS (
    SELECT model_id, count(*) AS n, count(DISTINCT ({LABEL_COLUMN_LIST})) AS sets
    FROM model_metadata GROUP BY ALL)
SELECT coalesce(s.model_id, l.model_id) AS model_id, coalesce(s.n, 0) AS score_rows,
       coalesce(l.n, 0) AS metadata_rows, coalesce(sets, 0) AS label_sets,
       CASE WHEN coalesce(s.model_id, l.model_id) IS NULL THEN 'null_id'
            WHEN l.n IS NULL THEN 'no_metadata' WHEN s.n IS NULL THEN 'no_scores'
            WHEN sets > 1 THEN 'conflicting' WHEN l.n > 1 THEN 'repeated' ELSE 'ok' END AS status,
       if(status = 'null_id', score_rows, score_rows * greatest(metadata_rows, 1)) AS enriched_rows
FROM scored s FULL JOIN listed l ON s.model_id IS NOT DISTINCT FROM l.model_id"""


def gene_identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gene symbols and Entrez IDs that do not map one-to-one."""
    return quality.gene_identity_audit(load(spark, data_dir, "gene_effects"))


GENE_IDENTITY_AUDIT_SQL = """
SELECT *, count(nullif(entrez_id, '')) OVER (PARTITION BY gene_symbol) AS ids_of_symbol,
       count(nullif(entrez_id, '')) OVER (PARTITION BY entrez_id) AS symbols_of_id
FROM (SELECT gene_symbol, coalesce(entrez_id, '') AS entrez_id, count(*) AS row_count
      FROM gene_effects WHERE gene_symbol IS NOT NULL GROUP BY ALL)
QUALIFY ids_of_symbol <> 1 OR symbols_of_id <> 1"""


def replicate_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between replicate scores for each model."""
    return quality.replicate_agreement(load(spark, data_dir, "gene_effects"))


REPLICATE_AGREEMENT_SQL = """
WITH replicates AS (
    SELECT model_id, entrez_id, dependency_score - avg(dependency_score) OVER gene AS deviation,
           min(dependency_score) OVER gene <= -1 AND max(dependency_score) OVER gene > -1 AS mixed
    FROM gene_effects WHERE model_id IS NOT NULL AND entrez_id <> '' AND isfinite(dependency_score)
    WINDOW gene AS (PARTITION BY model_id, entrez_id) QUALIFY count(*) OVER gene > 1)
SELECT model_id, count(DISTINCT entrez_id) AS group_count, count(*) AS score_count,
       sqrt(sum(deviation * deviation) / (score_count - group_count)) AS pooled_sd,
       count(DISTINCT entrez_id) FILTER (mixed) AS discordant_groups
FROM replicates GROUP BY model_id"""


def screen_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each screen's missing-score rate and essential/nonessential control separation."""
    return quality.screen_quality(
        *load_all(spark, data_dir, "gene_effects", "control_genes")
    )


SCREEN_QUALITY_SQL = f"""
WITH {CONTROLS_CTE}, scores AS (
    SELECT model_id, control_class = 'essential' AS essential,
           if(isfinite(dependency_score), dependency_score, NULL) AS x
    FROM gene_effects LEFT JOIN controls USING (gene_symbol) WHERE model_id IS NOT NULL),
screens AS (
    SELECT model_id, count(*) AS row_count, 1 - count(x) / count(*) AS missing_share,
           list(x) FILTER (essential AND x IS NOT NULL) AS low,
           list(x) FILTER (NOT essential AND x IS NOT NULL) AS high
    FROM scores GROUP BY ALL)
SELECT model_id, row_count, missing_share, coalesce(len(low), 0) AS essential_count,
       coalesce(len(high), 0) AS nonessential_count, list_median(low) AS essential_median,
       list_median(high) AS nonessential_median,
       list_avg(list_transform(low, lambda a:
           list_avg(list_transform(high, lambda b: (sign(b - a) + 1) / 2)))) AS separation
FROM screens"""
