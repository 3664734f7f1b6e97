"""Tests for the factorization machine: brute-force numerical checks and held-out accuracy."""

import zlib
from itertools import combinations

import numpy as np
import pytest

from genelean.llm import plans, quality_model
from genelean.llm.quality_model import FactorizationMachine, QualityModel, SparseRows
from tests.helpers import assert_same_rows, to_pandas, physical_plan, collect_tuples
from tests.llm.samples import document, edge_case_documents, generate_text

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture
def small_machine():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=6), rng.normal(size=(3, 6))
    )
    return model, SparseRows(
        np.array([0, 4, 5]), np.array([0, 2, 3, 5, 2]), rng.random(5)
    )


def test_linear_time_logit_matches_brute_force_pairwise_sum(small_machine):
    model, rows = small_machine
    terms = list(zip(rows.features[:4], rows.values))
    factors = model.factors.T
    pairwise = sum(
        factors[i] @ factors[j] * x * y for (i, x), (j, y) in combinations(terms, 2)
    )
    linear = model.bias[0] + sum(model.weights[i] * x for i, x in terms)
    assert model.logits(rows)[0][0] == pytest.approx(linear + pairwise)


def test_gradients_match_finite_differences(small_machine, monkeypatch):
    monkeypatch.setattr(quality_model, "_PENALTY", 0)
    (model, rows), labels = small_machine, np.array([1.0, 0.0])

    def compute_loss():
        return np.logaddexp(0, (1 - 2 * labels) * model.logits(rows)[0]).mean()

    parameters = model.bias, model.weights, model.factors
    for parameter, gradient in zip(parameters, model.gradients(rows, labels)):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir, tmp_path):
    documents_df, labels_df = (
        plans.corpus_table(spark, corpus_dir, t) for t in ("documents", "labels")
    )
    result = to_pandas(plans.classify_quality(spark, corpus_dir))
    assert len(result) == documents_df.count() and result.score.between(0, 1).all()
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result.doc_id
    ]
    assert list(result.predicted) == list(result.score >= 0.3)
    holdout = result[result.held_out].merge(to_pandas(labels_df))
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9

    altered_metadata_df = documents_df.selectExpr(
        "doc_id", "text", "'xx' AS lang", "'yy' AS source", "n_chars"
    )
    altered_metadata_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    flip_holdout_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flip_holdout_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(
        plans.classify_quality(spark, str(tmp_path)), result.itertuples(index=False)
    )


def test_learns_word_metadata_interaction(docs, frame):
    df = docs(
        document(n, ["red", "blue"][n % 2], source="ab"[n // 2 % 2]) for n in range(44)
    )
    xor_labels = [(n, (n + n // 2) % 2) for n in range(44)]
    model = QualityModel.fit(
        df, frame(LABELS_SCHEMA, xor_labels[:40]), metadata=["source"]
    )
    assert_same_rows(
        model.score(df),
        [(doc_id, float(label)) for doc_id, label in xor_labels],
        abs_tol=0.05,
    )


def test_handles_edge_case_documents_and_labels(odd_docs, frame):
    labels = [
        (1, 0),
        (2, 0),
        (4, 0),
        (6, 0),
        (7, 1),
        (8, 1),
        (9, 1),
        (9, None),
        (None, 0),
        (5, 7),
    ]
    model = QualityModel.fit(
        odd_docs, frame(LABELS_SCHEMA, labels), metadata=["n_chars"]
    )
    scores = collect_tuples(model.score(odd_docs))
    assert len(scores) == len(edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len({score for doc_id, score in scores if doc_id == 8}) == 1
    filtered_df = model.keep(odd_docs, 0.3)
    assert filtered_df.dtypes == odd_docs.dtypes and "Exchange" not in physical_plan(
        filtered_df
    )
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, score in scores if score >= 0.3],
    )


def test_scores_are_one_half_with_empty_training_set(odd_docs, frame):
    model = QualityModel.fit(odd_docs.limit(0), frame(LABELS_SCHEMA, []))
    assert {score for _, score in collect_tuples(model.score(odd_docs))} == {0.5}
    assert model.score(odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    "max_rows, max_values, expected", [(7, 10**6, 7), (100, 14 * 3, 3)]
)
def test_training_sample_respects_size_limits(
    docs, frame, max_rows, max_values, expected
):
    documents_df = docs(document(n, generate_text(n, 1)) for n in range(50))
    labels_df = frame(LABELS_SCHEMA, [(n, n % 2) for n in range(500)])
    sample = quality_model._collect_training_sample(
        documents_df, labels_df, (), max_rows, max_values, seed=0
    )
    assert sample.num_rows == expected
