"""Test block matrix operators on inputs that force tiling, sharding and multiple passes."""

import numpy as np
import pandas as pd
import pytest
from genelean.operators import kmeans, neighbors
from genelean.operators.blocks import (
    RowMatrix,
    top_k_per_row,
    bounded_collect,
    to_matrix,
)
from genelean.operators.imputation import predict_entries
from genelean.operators.principal_axes import principal_axes
from genelean.workspace import checkpoint
from tests.helpers import assert_same_rows, collect_tuples


@pytest.fixture
def distribute(frame):
    def build_row_matrix(values, num_partitions=3):
        df = frame(
            "id string, x array<double>",
            [(f"{n:05d}", x) for n, x in enumerate(values)],
        )
        checkpointed_df = checkpoint(df.repartition(num_partitions))
        return RowMatrix(
            checkpointed_df, lambda block: to_matrix(block["x"]), *np.shape(values)
        )

    return build_row_matrix


def make_low_rank_matrix(num_rows, num_cols, rank, noise_std):
    rng = np.random.default_rng(1)
    factors = rng.normal(size=(num_rows, rank)) * np.arange(rank, 0, -1)
    signal = factors @ rng.normal(size=(rank, num_cols))
    return signal + noise_std * rng.normal(size=(num_rows, num_cols))


def test_tree_aggregation_sums_all_partitions(distribute):
    values = make_low_rank_matrix(100, 3, 2, 1.0)
    sums, row_count = distribute(values, 20).sum(
        lambda block, _: (block.sum(axis=0), len(block))
    )
    np.testing.assert_allclose(sums, values.sum(axis=0))
    assert row_count == 100


def test_bounded_collect_raises_above_limit(spark):
    with pytest.raises(ValueError, match="more than 5 genes"):
        bounded_collect(spark.range(6), 5, "genes")


def test_top_k_breaks_ties_by_lowest_column_index():
    rows, columns = top_k_per_row(np.array([[1.0, 3, 1, 1], [0, 0, 5, 4]]), 2)
    assert list(zip(rows, columns)) == [(0, 0), (0, 1), (1, 2), (1, 3)]


@pytest.mark.parametrize("width", [30, 512])
def test_principal_axes_match_svd_for_matrix_wider_than_subspace(distribute, width):
    values = make_low_rank_matrix(400, width, 3, 1.0)
    result = principal_axes(distribute(values), 4)
    _, singular_values, axes = np.linalg.svd(values, full_matrices=False)
    np.testing.assert_allclose(result.squares, singular_values[:4] ** 2)
    np.testing.assert_allclose(
        np.abs(axes[:4] @ result.directions), np.eye(4), atol=1e-6
    )


def test_zero_variance_axes_are_omitted(distribute):
    assert (
        len(principal_axes(distribute(make_low_rank_matrix(50, 10, 2, 0.0)), 5).squares)
        == 2
    )


def test_imputation_recovers_masked_entries_of_wide_matrix(distribute):
    values = make_low_rank_matrix(300, 512, 3, 0.5)
    mask = np.random.default_rng(2).random(values.shape) < 0.05
    result = sorted(
        collect_tuples(
            predict_entries(distribute(np.where(mask, np.nan, values)), seed=1)
        )
    )
    errors = np.array([row[2] for row in result]) - values
    assert errors[mask].std() < 0.6
    assert errors[~mask].std() == pytest.approx(errors[mask].std(), rel=0.05)


@pytest.mark.parametrize("distinct", [3, 8])
def test_kmeans_recovers_rare_clusters_missed_by_seeding(
    distribute, monkeypatch, distinct
):
    monkeypatch.setattr(kmeans, "_SEEDING_PASSES", 1)
    monkeypatch.setattr(kmeans, "_CANDIDATES_PER_CLUSTER", 1)
    values = [[0.1, 0.3]] * 400 + [[float(n), -1.0] for n in range(1, distinct)]
    result = collect_tuples(kmeans.kmeans(distribute(values), 8, seed=1))
    assert {row[1] for row in result} == set(range(1, distinct + 1))
    assert max(row[2] for row in result) < 1e-12


def test_kmeans_raises_when_not_converged(distribute, monkeypatch):
    monkeypatch.setattr(kmeans, "_MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        kmeans.kmeans(distribute(make_low_rank_matrix(2000, 20, 1, 20.0)), 8, seed=1)


def test_neighbor_search_handles_duplicate_rows_in_split_groups(
    distribute, monkeypatch
):
    monkeypatch.setattr(neighbors, "PIECE_ROWS", 20)
    values = np.vstack(
        [
            np.tile([1.0, 2, 3, 4, 5, 6], (150, 1)),
            make_low_rank_matrix(300, 6, 3, 1.0),
            np.zeros(6),
        ]
    )
    result = sorted(
        collect_tuples(
            neighbors.nearest_neighbors(distribute(values), 3, seed=1, recall=1.0)
        )
    )
    assert len(result) == 3 * 450
    assert [int(row[2]) for row in result[:6] + result[447:450]] == [
        1,
        2,
        3,
        0,
        2,
        3,
        0,
        1,
        2,
    ]
    unit_vectors = values[:-1] / np.linalg.norm(values[:-1], axis=1, keepdims=True)
    top_similarities = -np.sort(3 * np.eye(450) - unit_vectors @ unit_vectors.T)[
        :, :3
    ].ravel()
    assert np.isclose([row[3] for row in result], top_similarities).mean() > 0.98


def test_neighbor_search_reaches_90_percent_recall_on_noisy_data(distribute):
    values = make_low_rank_matrix(6000, 32, 1, 6.0)
    unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
    top5_thresholds = [
        np.partition(unit_vectors @ vector, -6)[-6] for vector in unit_vectors
    ]
    result = collect_tuples(neighbors.nearest_neighbors(distribute(values), 5, seed=1))
    assert len(result) == 5 * 6000
    assert (
        np.mean([row[3] >= top5_thresholds[int(row[0])] - 1e-9 for row in result])
        >= 0.9
    )


def test_neighbor_search_returns_all_pairs_when_k_exceeds_row_count(distribute):
    result = neighbors.nearest_neighbors(distribute([[1.0, 0], [-1.0, 0]]), 5, seed=1)
    assert_same_rows(result, [("00000", 1, "00001", -1.0), ("00001", 1, "00000", -1.0)])
