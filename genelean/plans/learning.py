"""Query plans for clustering, nearest-neighbour search and prediction on dependency scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genelean.analysis import learning
from genelean.sources.tables import load, load_all


def cluster_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group models into eight clusters by dependency profile."""
    return learning.cluster_models(load(spark, data_dir, "gene_effects"))


def similar_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's five nearest neighbours by dependency profile."""
    return learning.similar_models(load(spark, data_dir, "gene_effects"))


def model_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each model onto the first five principal components."""
    return learning.model_principal_components(load(spark, data_dir, "gene_effects"))


def impute_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed score matrix with held-out predictions for the observed scores."""
    return learning.impute_missing_scores(load(spark, data_dir, "gene_effects"))


def predict_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each model's lineage from its scores."""
    return learning.predict_lineage(
        *load_all(spark, data_dir, "gene_effects", "model_metadata")
    )


def classify_essential_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each gene's probability of being essential, training on the control genes."""
    effects_df, controls_df = load_all(spark, data_dir, "gene_effects", "control_genes")
    return learning.classify_essential_genes(effects_df, controls_df)
