"""Plans that join gene annotations and drug interactions, and identify candidate treatments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genelean.analysis import annotation, targets
from genelean.plans.sql_parts import CELLS_CTE, DRUG_COUNTS_CTE, LINEAGE_GENES_CTE
from genelean.sources.tables import load, load_all


def annotate_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each gene effect score with its gene's catalogue entry."""
    return annotation.annotate_genes(
        *load_all(spark, data_dir, "gene_effects", "gene_annotations")
    )


ANNOTATE_GENES_SQL = """
SELECT e.*, a.entrez_id IS NOT NULL AS annotated, a.gene_symbol AS official_symbol, gene_type,
       locus.chromosome
FROM gene_effects e LEFT JOIN gene_annotations a ON a.entrez_id = nullif(e.entrez_id, '')"""


def annotate_drug_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each gene effect score with the number of drugs that target its gene."""
    effects, interactions = load_all(
        spark, data_dir, "gene_effects", "drug_interactions"
    )
    return annotation.annotate_drug_interactions(effects, interactions)


ANNOTATE_DRUG_INTERACTIONS_SQL = f"""
WITH {DRUG_COUNTS_CTE}
SELECT e.*, coalesce(drug_count, 0) AS drug_count, coalesce(approved_count, 0) AS approved_count
FROM gene_effects e LEFT JOIN drug_counts ON name = upper(trim(gene_symbol, ' '))"""


def resolve_gene_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the gene symbols in scores, drug interactions and mutation calls to catalogue ids."""
    sources = load_all(
        spark, data_dir, "gene_effects", "drug_interactions", "mutation_calls"
    )
    return annotation.resolve_gene_aliases(
        load(spark, data_dir, "gene_annotations"), *sources
    )


RESOLVE_GENE_ALIASES_SQL = """
WITH used AS (
    SELECT gene_symbol, count(*) AS row_count
    FROM (SELECT gene_symbol FROM gene_effects UNION ALL SELECT gene_symbol FROM drug_interactions
          UNION ALL SELECT gene_symbol FROM mutation_calls)
    WHERE gene_symbol IS NOT NULL GROUP BY ALL),
live AS (SELECT * FROM gene_annotations WHERE replaced_by IS NULL),
names AS (
    SELECT nullif(upper(trim(spelling, ' ')), '') AS name, kind, entrez_id AS id, official
    FROM (SELECT gene_symbol AS spelling, 'symbol' AS kind, entrez_id, gene_symbol AS official
          FROM live
          UNION ALL SELECT unnest(aliases), 'alias', entrez_id, gene_symbol FROM live)
    QUALIFY kind = max(kind) OVER (PARTITION BY name))
SELECT gene_symbol, row_count, coalesce(max(kind), 'none') AS match_kind,
       count(DISTINCT id) AS candidate_count, if(candidate_count = 1, max(id), NULL) AS entrez_id,
       if(candidate_count = 1, max(official), NULL) AS official_symbol
FROM used LEFT JOIN names ON name = upper(trim(gene_symbol, ' ')) GROUP BY gene_symbol, row_count"""


def resolve_retired_gene_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each gene id to its current id by following the replacement chain of retired ids."""
    effects, annotations = load_all(spark, data_dir, "gene_effects", "gene_annotations")
    return annotation.resolve_retired_gene_ids(effects, annotations)


RESOLVE_RETIRED_GENE_IDS_SQL = """
WITH RECURSIVE ids AS (
    SELECT entrez_id AS start, sum(scored)::BIGINT AS score_rows
    FROM (SELECT entrez_id, 1 AS scored FROM gene_effects
          UNION ALL SELECT entrez_id, 0 FROM gene_annotations)
    WHERE entrez_id <> '' GROUP BY ALL),
walks AS (
    SELECT start, start AS reached, []::VARCHAR[] AS passed FROM ids
    UNION ALL
    SELECT start, replaced_by, list_append(passed, reached)
    FROM walks JOIN gene_annotations ON entrez_id = reached
    WHERE replaced_by IS NOT NULL AND NOT list_contains(passed, reached))
SELECT start AS entrez_id, score_rows,
       CASE WHEN list_contains(passed, reached) THEN 'loop' WHEN a.entrez_id IS NULL THEN 'unknown'
            WHEN len(passed) = 0 THEN 'current' ELSE 'replaced' END AS status,
       if(status IN ('current', 'replaced'), reached, NULL) AS current_id,
       if(current_id IS NULL, NULL, len(passed))::INT AS hop_count
FROM ids JOIN walks USING (start) LEFT JOIN gene_annotations a ON a.entrez_id = reached
QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY start)"""


def druggable_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each lineage, return the genes essential in its models that a known drug targets."""
    inputs = load_all(
        spark, data_dir, "gene_effects", "model_metadata", "drug_interactions"
    )
    return targets.druggable_targets(*inputs)


DRUGGABLE_TARGETS_SQL = f"""
WITH {LINEAGE_GENES_CTE}, {DRUG_COUNTS_CTE}
SELECT * EXCLUDE (name) FROM lineage_genes JOIN drug_counts ON name = upper(trim(gene_symbol, ' '))
WHERE essential_models > 0"""


def model_drug_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five drugs per model, ranked by the number of essential genes targeted."""
    effects, interactions = load_all(
        spark, data_dir, "gene_effects", "drug_interactions"
    )
    return targets.model_drug_candidates(effects, interactions)


MODEL_DRUG_CANDIDATES_SQL = f"""
WITH {CELLS_CTE}, claims AS (
    SELECT DISTINCT nullif(upper(trim(gene_symbol, ' ')), '') AS name, drug_id
    FROM drug_interactions),
hits AS (
    SELECT model_id, drug_id, count(*) AS hit_count, min(cell_score) AS lowest_score
    FROM cells JOIN claims ON name = upper(trim(gene_symbol, ' '))
    WHERE cell_score <= -1 GROUP BY ALL)
SELECT model_id,
       row_number() OVER (PARTITION BY model_id
                          ORDER BY hit_count DESC, lowest_score, drug_id)::INT AS rank_no,
       drug_id, hit_count, lowest_score
FROM hits QUALIFY rank_no <= 5"""


def greedy_target_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily pick ten selective genes to maximise the models in which any is essential."""
    return targets.greedy_target_panel(load(spark, data_dir, "gene_effects"))
