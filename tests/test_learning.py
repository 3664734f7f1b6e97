"""Test the ML analyses against brute-force references, held-out accuracy and invariants."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from genelean.analysis import learning
from genelean.sources.tables import load, load_all
from tests.helpers import (
    PLANS,
    assert_same_rows,
    load_cell_matrix,
    load_control_classes,
    load_model_lineages,
    to_pandas,
    run_sql,
    collect_tuples,
)


def common_cells(data_dir):
    cells = load_cell_matrix(data_dir)
    return cells.loc[:, 2 * cells.count() >= len(cells)]


def load_centred_profiles(data_dir):
    cells = common_cells(data_dir)
    return (cells - cells.mean()).fillna(0)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_kmeans_cost(points, k, rng):
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < k:
        sq_dists = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sq_dists / sq_dists.sum())]
        )
    cost = np.inf
    while (sq_dists := squared_distances(points, centroids)).min(axis=1).sum() < cost:
        cost, labels = sq_dists.min(axis=1).sum(), sq_dists.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return cost


def test_clustering_converges_with_low_cost(spark, data_dir):
    profiles = load_centred_profiles(data_dir)
    result = to_pandas(PLANS["cluster_models"](spark, data_dir)).sort_values("model_id")
    assert list(result.model_id) == list(profiles.index)
    assert set(result.cluster_no) == set(range(1, 9))

    points = profiles.to_numpy()
    labels = result.cluster_no.to_numpy() - 1
    sq_dists = squared_distances(points, profiles.groupby(labels).mean().to_numpy())
    np.testing.assert_allclose(
        result.distance**2, sq_dists[np.arange(len(sq_dists)), labels], atol=1e-9
    )
    assert (sq_dists.argmin(axis=1) == labels).mean() >= 0.98
    rng = np.random.default_rng(0)
    median_cost = np.median([reference_kmeans_cost(points, 8, rng) for _ in range(9)])
    assert (result.distance**2).sum() <= 1.01 * median_cost


def test_similar_models_have_high_recall(spark, data_dir):
    profiles = load_centred_profiles(data_dir)
    unit_vectors = profiles.div(np.linalg.norm(profiles, axis=1), axis=0).dropna()
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    result = to_pandas(PLANS["similar_models"](spark, data_dir)).sort_values("rank_no")
    assert set(result.model_id) == set(unit_vectors.index)
    hits = []
    for model, rows in result.groupby("model_id"):
        assert list(rows.rank_no) == [1, 2, 3, 4, 5] and rows.neighbor_id.is_unique
        assert rows.similarity.is_monotonic_decreasing
        np.testing.assert_allclose(
            rows.similarity, cosines.loc[model, rows.neighbor_id], atol=1e-9
        )
        hits += list(rows.similarity >= cosines.loc[model].nlargest(5).min() - 1e-9)
    assert np.mean(hits) >= 0.85


def test_principal_components_match_full_svd(spark, data_dir):
    profiles = load_centred_profiles(data_dir)
    _, singular_values, axes = np.linalg.svd(profiles, full_matrices=False)
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = [
        (model, index + 1, coordinate, variance_ratios[index])
        for index, axis in enumerate(axes[:5])
        for model, coordinate in (
            profiles @ axis * np.sign(axis[np.abs(axis).argmax()])
        ).items()
    ]
    assert_same_rows(
        PLANS["model_principal_components"](spark, data_dir), expected, abs_tol=1e-8
    )


def test_imputation_beats_gene_mean_baseline(spark, data_dir):
    cells = common_cells(data_dir)
    result = to_pandas(PLANS["impute_missing_scores"](spark, data_dir))
    wide = result.pivot(index="model_id", columns="gene_symbol")
    np.testing.assert_allclose(wide.observed_score, cells, atol=1e-12)
    assert np.isfinite(wide.predicted_score).all(axis=None)
    np.testing.assert_array_equal(
        wide.filled_score, wide.observed_score.fillna(wide.predicted_score)
    )
    rmse, baseline_rmse = (
        np.nanmean((cells - x) ** 2) ** 0.5
        for x in (wide.predicted_score, cells.mean())
    )
    assert rmse <= (0.9 if len(cells) >= 200 else 1.0) * baseline_rmse


def test_lineage_prediction_meets_accuracy_threshold(spark, data_dir):
    known_lineages = load_model_lineages(data_dir)
    result = to_pandas(PLANS["predict_lineage"](spark, data_dir)).sort_values(
        "model_id"
    )
    assert list(result.model_id) == list(load_cell_matrix(data_dir).index)
    assert list(result.known_lineage) == [
        known_lineages.get(model) for model in result.model_id
    ]
    assert result.confidence.between(0, 1).all()
    labelled = result.dropna(subset="known_lineage")
    assert set(result.predicted_lineage) <= set(labelled.known_lineage)
    assert (labelled.predicted_lineage == labelled.known_lineage).mean() >= 0.7


def test_predictions_stay_accurate_with_hundreds_of_common_genes(frame):
    rng = np.random.default_rng(1)
    num_models = 240
    num_genes = 400
    scores = 0.3 * rng.normal(size=(6, num_genes))[np.arange(num_models) % 6]
    scores += 0.2 * rng.normal(size=(num_models, 4)) @ rng.normal(size=(4, num_genes))
    scores += 0.5 * rng.normal(size=scores.shape)
    rows = [
        (str(m), str(g), "", x)
        for (m, g), x in np.ndenumerate(scores)
        if (m + 7 * g) % 20
    ]
    effects = frame("gene_effects", rows).coalesce(2)
    metadata = frame(
        "model_metadata", [(str(m), "", f"L{m % 6}") for m in range(num_models)]
    )

    lineages = to_pandas(learning.predict_lineage(effects, metadata))
    assert (lineages.predicted_lineage == lineages.known_lineage).mean() >= 0.7
    cells = to_pandas(learning.impute_missing_scores(effects)).dropna()
    gene_means = cells.groupby("gene_symbol").observed_score.transform("mean")
    errors = [
        (cells.observed_score - pred).std()
        for pred in (cells.predicted_score, gene_means)
    ]
    assert errors[0] <= 0.9 * errors[1]


def test_gene_classifier_auc_is_comparable_to_mean_score_baseline(spark, data_dir):
    sql = """SELECT gene_symbol, avg(dependency_score) FROM gene_effects
             WHERE isfinite(dependency_score) AND gene_symbol IS NOT NULL GROUP BY ALL"""
    means = dict(collect_tuples(run_sql(sql, data_dir)))
    classes = load_control_classes(data_dir)
    result = to_pandas(PLANS["classify_essential_genes"](spark, data_dir))
    assert sorted(result.gene_symbol) == sorted(means)
    assert list(result.known_class) == [
        classes.get(gene) for gene in result.gene_symbol
    ]
    assert result.essential_probability.between(0, 1).all()

    def compute_auc(scores):
        positives, negatives = (
            scores[result.known_class == c].to_numpy()
            for c in ("essential", "nonessential")
        )
        return (np.sign(positives[:, None] - negatives).mean() + 1) / 2

    baseline_auc = compute_auc(-result.gene_symbol.map(means))
    assert compute_auc(result.essential_probability) >= baseline_auc - 0.05


def test_observed_score_does_not_leak_into_its_own_prediction(spark, odd_dir):
    effects = load(spark, odd_dir, "gene_effects")
    is_target = expr("model_id = 'M-07' AND gene_symbol = 'G3'")
    altered = effects.withColumn(
        "dependency_score", when(is_target, 50.0).otherwise(col("dependency_score"))
    )
    before, after = (
        learning.impute_missing_scores(df).where(is_target).first()
        for df in (effects, altered)
    )
    assert after.observed_score == 50
    assert after.predicted_score == pytest.approx(before.predicted_score, abs=1e-9)


def test_model_label_does_not_leak_into_its_own_prediction(spark, odd_dir, frame):
    effects, metadata = load_all(spark, odd_dir, "gene_effects", "model_metadata")
    others = metadata.where("model_id != 'M-07'")
    variants = [
        metadata,
        others,
        others.union(frame("model_metadata", [("M-07", "", "Unique")])),
    ]
    first, *rest = (
        learning.predict_lineage(effects, labels)
        .where("model_id = 'M-07'")
        .drop("known_lineage")
        for labels in variants
    )
    for prediction in rest:
        assert_same_rows(prediction, first)


def test_gene_label_does_not_leak_into_its_own_prediction(spark, odd_dir, frame):
    effects, controls = load_all(spark, odd_dir, "gene_effects", "control_genes")
    first, *rest = (
        learning.classify_essential_genes(
            effects, controls.union(frame("control_genes", labels))
        )
        .where("gene_symbol = 'G14'")
        .drop("known_class")
        for labels in ([], [("G14", "essential")], [("G14", "nonessential")])
    )
    for prediction in rest:
        assert_same_rows(prediction, first, rel_tol=1e-7, abs_tol=0)


def test_lineage_prediction_requires_two_labelled_models(frame):
    effects = frame(
        "gene_effects", [(m, "G", "1", float(n)) for n, m in enumerate("abc")]
    )
    labels = [("a", "", "Lung"), ("b", "", "Skin")]
    two_label_df = learning.predict_lineage(effects, frame("model_metadata", labels))
    assert {row[0]: row[2] for row in collect_tuples(two_label_df)} == {
        "a": "Skin",
        "b": "Lung",
        "c": "Skin",
    }
    one_label_df = learning.predict_lineage(
        effects, frame("model_metadata", labels[:1])
    )
    assert {row[2:] for row in collect_tuples(one_label_df)} == {(None, None)}


def test_handles_models_without_common_genes(frame):
    effects = frame(
        "gene_effects", [(model, f"only {model}", "1", 1.0) for model in "abc"]
    )
    metadata = frame("model_metadata", [("a", "", "Lung"), ("b", "", "Lung")])
    assert_same_rows(
        learning.cluster_models(effects), [(model, 1, 0.0) for model in "abc"]
    )
    assert {
        row[2] for row in collect_tuples(learning.predict_lineage(effects, metadata))
    } == {"Lung"}
    for analysis in (
        learning.similar_models,
        learning.model_principal_components,
        learning.impute_missing_scores,
    ):
        assert analysis(effects).collect() == []


@pytest.mark.parametrize(
    "name", ["cluster_models", "similar_models", "impute_missing_scores"]
)
def test_results_do_not_depend_on_partitioning(spark, odd_dir, name, request):
    effects = load(spark, odd_dir, "gene_effects")
    expected = collect_tuples(getattr(learning, name)(effects))
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        getattr(learning, name)(effects.repartition(5)), expected, abs_tol=1e-9
    )
