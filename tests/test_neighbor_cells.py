"""Test neighbor search shuffle volume and its fallback when cell probing gives low recall."""

import numpy as np
import pytest

from genelean.operators import neighbors
from genelean.operators.blocks import RowMatrix, to_matrix
from genelean.workspace import checkpoint
from tests.helpers import spy_on_map_groups, collect_tuples


@pytest.fixture
def recall_of(frame):
    def measure_recall(values):
        rows = [(str(n), x) for n, x in enumerate(values)]
        df = checkpoint(frame("id string, x array<double>", rows))
        matrix = RowMatrix(df, lambda block: to_matrix(block["x"]), *values.shape)
        result = collect_tuples(neighbors.nearest_neighbors(matrix, 5, seed=1))
        assert (
            len({(row[0], row[2]) for row in result}) == len(result) == 5 * len(values)
        )
        unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
        top5_thresholds = np.partition(unit_vectors @ unit_vectors.T, -6)[:, -6]
        return np.mean(
            [row[3] >= top5_thresholds[int(row[0])] - 1e-9 for row in result]
        )

    return measure_recall


def test_each_row_is_shuffled_to_fixed_number_of_cells(recall_of, monkeypatch):
    monkeypatch.setattr(neighbors, "_MAX_STEPS", 1)
    monkeypatch.setattr(neighbors, "_CELL_ROWS", 100)
    calls = spy_on_map_groups(monkeypatch, neighbors)
    assert recall_of(np.random.default_rng(1).normal(size=(3000, 24))) >= 0.9
    ((probes_df, _, _),) = calls
    assert probes_df.selectExpr("sum(length(sketch))").first()[0] == 3000 * 20 * 24 * 2


def test_nn_descent_recovers_neighbors_missed_in_oversized_cells(
    recall_of, monkeypatch
):
    monkeypatch.setattr(neighbors, "_CELL_ROWS", 100)
    monkeypatch.setattr(neighbors, "_MAX_CELLS", 6)
    monkeypatch.setattr(neighbors, "_VISITS", 6)
    values = np.random.default_rng(1).normal(size=(1500, 12))
    assert recall_of(values) >= 0.9
    monkeypatch.setattr(neighbors, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="recall of only"):
        recall_of(values)


def test_probes_more_cells_to_avoid_nn_descent(recall_of, monkeypatch):
    monkeypatch.setattr(neighbors, "_MAX_STEPS", 1)
    monkeypatch.setattr(neighbors, "_CELL_ROWS", 30)
    calls = spy_on_map_groups(monkeypatch, neighbors)
    assert recall_of(np.random.default_rng(1).normal(size=(3000, 24))) >= 0.9
    ((probes_df, _, _),) = calls
    assert 3000 * 20 < probes_df.count() <= 3000 * 40
