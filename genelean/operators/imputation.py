"""Cross-validated imputation that predicts each matrix entry from the rest of its row.

The rows are split into folds, and each fold is predicted by a probabilistic PCA model (Tipping and
Bishop 1999) fitted to the other folds. Within a row, the target entry is excluded from the fit
using the leave-one-out identity of ridge regression. This prevents target leakage, so errors on
observed entries are an out-of-sample estimate of the errors on missing ones.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor

from genelean.operators.blocks import RowMatrix, to_lists
from genelean.operators.principal_axes import (
    FEATURE_TOLERANCE,
    Axes,
    principal_axes_per_view,
)
from genelean.operators.sampling import deterministic_uniform

_FOLDS = 8


def predict_entries(matrix: RowMatrix, seed: int, num_factors: int = 32) -> DataFrame:
    """Return ``observed`` and ``predicted`` arrays per ``id``. NaN marks missing input entries."""
    fold = floor(deterministic_uniform(seed, "id") * _FOLDS)
    matrix = replace(matrix, rows=matrix.rows.withColumn("fold", fold))
    means, loadings = np.zeros((_FOLDS, 0)), np.zeros((_FOLDS, 0, 0))
    if matrix.height and matrix.width:
        means, row_counts = _training_means(matrix)

        def centre_training_rows(values, block, fold):
            return np.nan_to_num(values[_training_masks(block)[fold]] - means[fold])

        axes = principal_axes_per_view(
            matrix, centre_training_rows, _FOLDS, num_factors, FEATURE_TOLERANCE
        )
        loadings = [
            _factor_loadings(fold_axes, num_rows)
            for fold_axes, num_rows in zip(axes, row_counts)
        ]

    def predict(values, block):
        predicted = [
            means[fold] + _predict_row(row - means[fold], loadings[fold])
            for row, fold in zip(values, block["fold"].to_numpy())
        ]
        return {
            "id": block["id"],
            "observed": to_lists(values),
            "predicted": to_lists(np.array(predicted)),
        }

    return matrix.map(
        predict, "id string, observed array<double>, predicted array<double>"
    )


def _training_masks(block) -> np.ndarray:
    """Return one boolean mask per fold, selecting the block's rows outside that fold."""
    return np.arange(_FOLDS)[:, None] != block["fold"].to_numpy()


def _training_means(matrix: RowMatrix) -> tuple[np.ndarray, np.ndarray]:
    def compute_block_stats(values, block):
        masks = _training_masks(block).astype(float)
        return (
            masks @ np.nan_to_num(values),
            masks @ ~np.isnan(values),
            masks.sum(axis=1),
        )

    sums, observed_counts, row_counts = matrix.sum(compute_block_stats)
    return sums / np.maximum(observed_counts, 1), np.maximum(row_counts, 1)


def _factor_loadings(axes: Axes, num_rows: float) -> np.ndarray:
    """Compute one fold's factor loadings, in units of the noise standard deviation."""
    components, eigenvalues, total_scatter = axes
    num_features, num_factors = components.shape
    noise = max(
        (total_scatter - eigenvalues.sum()) / max(num_features - num_factors, 1),
        1e-9 * total_scatter,
        1e-300,
    )
    # Correct the upward bias of sample eigenvalues, which grows with the column-to-row ratio.
    signal_to_noise = eigenvalues / noise - (1 + num_features / num_rows)
    return components * np.sqrt(np.maximum(signal_to_noise, 0))


def _predict_row(row: np.ndarray, loadings: np.ndarray) -> np.ndarray:
    is_observed = ~np.isnan(row)
    obs_loadings = loadings[is_observed]
    obs_values = row[is_observed]
    weights = np.linalg.solve(
        obs_loadings.T @ obs_loadings + np.eye(obs_loadings.shape[1]), obs_loadings.T
    )
    predicted = loadings @ (weights @ obs_values)
    leverage = (obs_loadings * weights.T).sum(axis=1)
    predicted[is_observed] = (predicted[is_observed] - leverage * obs_values) / (
        1 - leverage
    )
    return predicted
