"""Machine learning on the models' dependency profiles.

Each prediction holds out its target value or label, so the results can be used both to impute
missing data and to validate existing records.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    least,
    lit,
    stddev_pop,
)

from genelean.analysis.basics import (
    DEFAULT_SEED,
    control_classes,
    filter_finite_scores,
    lineages,
)
from genelean.analysis.score_matrix import ScoreMatrix
from genelean.functions.scores import is_essential
from genelean.operators.blocks import RowMatrix, bounded_collect, to_lists, to_matrix
from genelean.operators.discriminant import UNLABELLED, Discriminant
from genelean.operators.imputation import predict_entries
from genelean.operators.kmeans import kmeans
from genelean.operators.neighbors import nearest_neighbors
from genelean.operators.principal_axes import FEATURE_TOLERANCE, principal_axes
from genelean.workspace import checkpoint, checkpoint_measuring

_MAX_LINEAGES = 10_000


def cluster_models(
    effects: DataFrame, k: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Group models into ``k`` clusters by running k-means on their profiles."""
    profiles = ScoreMatrix.of_common_genes(effects).profiles()
    return kmeans(profiles, k, seed).withColumnRenamed("id", "model_id")


def similar_models(
    effects: DataFrame, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Find each model's ``k`` nearest neighbors by cosine similarity of their profiles."""
    neighbors = nearest_neighbors(
        ScoreMatrix.of_common_genes(effects).profiles(), k, seed
    )
    return neighbors.withColumnRenamed("id", "model_id")


def model_principal_components(effects: DataFrame, components: int = 5) -> DataFrame:
    """Project each model's profile onto the top principal components."""
    profiles = ScoreMatrix.of_common_genes(effects).profiles()
    directions, sum_squares, total_sum_squares = principal_axes(profiles, components)

    def project(values, block):
        model_idx, component_idx = np.indices((len(values), len(sum_squares))).reshape(
            2, -1
        )
        return {
            "model_id": block["id"].take(model_idx),
            "component_no": component_idx + 1,
            "coordinate": (values @ directions).ravel(),
            "variance_share": sum_squares[component_idx] / total_sum_squares,
        }

    schema = (
        "model_id string, component_no int, coordinate double, variance_share double"
    )
    return profiles.map(project, schema)


def impute_missing_scores(
    effects: DataFrame,
    seed: int = DEFAULT_SEED,
    factors: int = 32,
    genes_per_factor: int = 3,
    models_per_factor: int = 8,
) -> DataFrame:
    """Predict a score for every model and common gene, and use it to impute missing cells.

    Fit up to ``factors`` latent factors. To avoid overfitting small datasets, use at most one
    factor per ``genes_per_factor`` genes and per ``models_per_factor`` models.
    """
    matrix = ScoreMatrix.of_common_genes(effects)
    common_cells = matrix.common_cells()
    max_rank = min(
        common_cells.width // genes_per_factor, common_cells.height // models_per_factor
    )
    entries = predict_entries(
        common_cells, seed, max(min(factors, max_rank), 1)
    ).selectExpr("id", "posexplode(arrays_zip(observed, predicted)) AS (place, entry)")
    return entries.join(matrix.common_genes(), "place").selectExpr(
        "id AS model_id",
        "gene_symbol",
        "nanvl(entry.observed, NULL) AS observed_score",
        "entry.predicted AS predicted_score",
        "nanvl(entry.observed, entry.predicted) AS filled_score",
    )


def predict_lineage(
    effects: DataFrame,
    metadata: DataFrame,
    max_components: int = 64,
    models_per_component: int = 4,
) -> DataFrame:
    """Predict each model's lineage by discriminant analysis on its principal components.

    Use up to ``max_components`` components. Covariance cannot be estimated from fewer models than
    components, so small datasets use only one component per ``models_per_component`` models.
    """
    profiles = ScoreMatrix.of_common_genes(effects).profiles()
    num_components = min(
        max(profiles.height // models_per_component, 2), max_components
    )
    directions = principal_axes(profiles, num_components, FEATURE_TOLERANCE).directions
    models = checkpoint(
        profiles.map(
            lambda values, block: {
                "id": block["id"],
                "features": to_lists(values @ directions),
            },
            "id string, features array<double>",
        ).join(lineages(metadata).toDF("id", "label"), "id", "left")
    )
    class_counts = models.where("label IS NOT NULL").groupBy("label").count()
    class_counts = bounded_collect(class_counts, _MAX_LINEAGES, "lineages").sort_by(
        "label"
    )
    base_columns = ("id AS model_id", "label AS known_lineage")
    if sum(class_counts["count"].to_pylist()) < 2:
        return models.selectExpr(
            *base_columns,
            "string(NULL) AS predicted_lineage",
            "double(NULL) AS confidence",
        )

    classes = class_counts["label"].to_pylist()
    scored = _class_probabilities(models, classes, profiles.height, directions.shape[1])
    argmax = expr("int(array_position(probabilities, array_max(probabilities)))")
    return scored.withColumn(
        "predicted_lineage", element_at(lit(classes), argmax)
    ).selectExpr(
        *base_columns, "predicted_lineage", "array_max(probabilities) AS confidence"
    )


def classify_essential_genes(effects: DataFrame, control_genes: DataFrame) -> DataFrame:
    """Predict each gene's probability of being essential, training on control gene scores."""
    essential_share = avg(is_essential().cast("int"))
    features = [
        avg("dependency_score"),
        stddev_pop("dependency_score"),
        essential_share,
    ]
    classes = ["essential", "nonessential"]
    genes, metrics = checkpoint_measuring(
        filter_finite_scores(effects, "gene_symbol")
        .groupBy("gene_symbol")
        .agg(array(*features).alias("features"))
        .join(control_classes(control_genes), "gene_symbol", "left")
        .toDF("id", "features", "label"),
        genes=count("*"),
        controls=least(*(count_if(col("label") == name) for name in classes)),
    )
    base_columns = ("id AS gene_symbol", "label AS known_class")
    if metrics["controls"] < 2:
        return genes.selectExpr(*base_columns, "double(NULL) AS essential_probability")
    scored = _class_probabilities(genes, classes, metrics["genes"], len(features))
    return scored.selectExpr(*base_columns, "probabilities[0] AS essential_probability")


def _class_probabilities(
    rows: DataFrame, classes: list[str], num_rows: int, num_features: int
) -> DataFrame:
    """Return ``id``, ``label`` and leave-one-out ``probabilities`` computed from ``features``."""
    class_idx = array_position(lit(classes), col("label")) - 1
    indexed = rows.withColumn("class_no", coalesce(class_idx, lit(UNLABELLED)))
    matrix = RowMatrix(
        indexed, lambda block: to_matrix(block["features"]), num_rows, num_features
    )
    classifier = Discriminant.fit(matrix, len(classes))

    def predict_block(values, block):
        probabilities = to_lists(
            classifier.probabilities(values, block["class_no"].to_numpy())
        )
        return {
            "id": block["id"],
            "label": block["label"],
            "probabilities": probabilities,
        }

    return matrix.map(
        predict_block, "id string, label string, probabilities array<double>"
    )
