"""Query plans for normalizing scores across screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genelean.analysis import normalization
from genelean.plans.sql_parts import CONTROLS_CTE
from genelean.sources.tables import load, load_all


def scale_scores_to_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale each model's scores so control medians are 0 (nonessential) and -1 (essential)."""
    effects_df, controls_df = load_all(spark, data_dir, "gene_effects", "control_genes")
    return normalization.scale_scores_to_controls(effects_df, controls_df)


SCALE_SCORES_TO_CONTROLS_SQL = f"""
WITH {CONTROLS_CTE}, medians AS (
    SELECT model_id, median(dependency_score) FILTER (control_class = 'essential') AS low,
           median(dependency_score) FILTER (control_class = 'nonessential') AS high
    FROM gene_effects JOIN controls USING (gene_symbol)
    WHERE isfinite(dependency_score) GROUP BY ALL)
SELECT e.*, CASE WHEN isfinite(dependency_score) AND high > low
                 THEN (dependency_score - high) / (high - low) END AS scaled_score
FROM gene_effects e LEFT JOIN medians USING (model_id)"""


def correct_arm_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the bias shared by genes on the same chromosome arm within each model."""
    effects_df, annotations_df = load_all(
        spark, data_dir, "gene_effects", "gene_annotations"
    )
    return normalization.correct_arm_bias(effects_df, annotations_df)


CORRECT_ARM_BIAS_SQL = """
WITH placed AS (
    SELECT e.*, locus.chromosome, locus.arm,
           CASE WHEN model_id IS NOT NULL AND isfinite(dependency_score) AND entrez_id <> ''
                     AND locus.chromosome IS NOT NULL AND locus.arm IS NOT NULL
                THEN dependency_score END AS usable
    FROM gene_effects e LEFT JOIN gene_annotations USING (entrez_id)),
shifts AS (
    SELECT model_id, chromosome, arm, median(residual) AS shift
    FROM (SELECT *, usable - avg(usable) OVER (PARTITION BY entrez_id) AS residual
          FROM placed WHERE usable IS NOT NULL)
    GROUP BY ALL HAVING count(DISTINCT entrez_id) >= 5)
SELECT model_id, gene_symbol, entrez_id, dependency_score, usable - shift IS NOT NULL AS corrected,
       coalesce(usable - shift, dependency_score) AS corrected_score
FROM placed LEFT JOIN shifts USING (model_id, chromosome, arm)"""


def dependency_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dependency probability per model-gene pair, calibrated on each model's controls."""
    effects_df, controls_df = load_all(spark, data_dir, "gene_effects", "control_genes")
    return normalization.dependency_probability(effects_df, controls_df)


def additive_score_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose scores into additive gene effects and per-model offsets."""
    return normalization.additive_score_effects(load(spark, data_dir, "gene_effects"))
