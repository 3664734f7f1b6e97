"""Compute the leading eigenvectors of a scatter matrix that may be too large to materialise.

Uses the block Davidson method (Crouzeix, Philippe and Sadkane 1994). Each pass over the data
multiplies the scatter matrix by a small block of search directions. The Ritz vectors of the search
subspace are then computed, and their residuals form the next block. The same method is used for
any number of columns, and it iterates until every axis converges to within a tolerance.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from genelean.operators.blocks import RowMatrix

# Maps a block's values to the centred rows of the view with the given index.
View = Callable[[np.ndarray, pa.RecordBatch, int], np.ndarray]

# Sufficient for axes that are only used as features in a predictive model.
FEATURE_TOLERANCE = 1e-3

_OVERSAMPLING_AXES = 16
_MAX_BLOCKS = 4
_MAX_PASSES = 300
_VARIANCE_EPSILON = 1e-12


class Axes(NamedTuple):
    """Unit ``directions`` as columns, the sum of ``squares`` along each, and the ``total`` sum."""

    directions: np.ndarray
    squares: np.ndarray
    total: float


def principal_axes(matrix: RowMatrix, count: int, tolerance: float = 1e-8) -> Axes:
    """Return up to ``count`` principal axes of centred rows, by descending variance.

    Zero-variance axes are omitted. Each axis is signed so that its largest loading is positive,
    and its residual norm is at most ``tolerance`` times its eigenvalue.
    """
    return principal_axes_per_view(
        matrix, lambda values, *_: values, 1, count, tolerance
    )[0]


def principal_axes_per_view(
    matrix: RowMatrix, view_fn: View, view_count: int, count: int, tolerance: float
) -> list[Axes]:
    """Compute ``principal_axes`` for several views of the rows, sharing passes over the data.

    Each view converges independently, so its axes do not depend on rows that it excludes.
    """
    if not matrix.width:
        return [Axes(np.zeros((0, 0)), np.zeros(0), 0.0)] * view_count
    solvers = [_EigenSolver(matrix.width, count, tolerance) for _ in range(view_count)]
    for _ in range(_MAX_PASSES):
        probes = {
            i: solver.probe for i, solver in enumerate(solvers) if solver.found is None
        }
        if not probes:
            return [solver.found for solver in solvers]
        results = _multiply_scatter_matrices(matrix, view_fn, probes)
        for view_idx, product, trace in zip(probes, results[::2], results[1::2]):
            solvers[view_idx].advance(product, trace)
    raise ArithmeticError(f"The principal axes did not settle in {_MAX_PASSES} passes")


def _multiply_scatter_matrices(
    matrix: RowMatrix, view_fn: View, probes: dict[int, np.ndarray]
) -> list:
    """Return each view's ``scatter @ probe`` and scatter matrix trace, interleaved in one list."""

    def compute_partial_sums(values, block):
        results = []
        for view_idx, probe in probes.items():
            rows = view_fn(values, block, view_idx)
            results += [rows.T @ (rows @ probe), (rows**2).sum()]
        return results

    return matrix.sum(compute_partial_sums)


class _EigenSolver:
    """Block Davidson solver state for one view.

    ``probe`` holds the next search directions, and ``found`` holds the axes once converged.
    """

    def __init__(self, dimension: int, count: int, tolerance: float):
        self._count = count
        self._tolerance = tolerance
        self._block = count + _OVERSAMPLING_AXES
        self._basis = self._image = np.zeros((dimension, 0))
        self.probe = np.linalg.qr(
            np.random.default_rng(0).normal(size=(dimension, self._block))
        ).Q
        self.found: Axes | None = None

    def advance(self, product: np.ndarray, trace: float) -> None:
        basis = np.hstack([self._basis, self.probe])
        product = np.hstack([self._image, product])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        leading = slice(None, -(_MAX_BLOCKS - 1) * self._block - 1, -1)
        eigenvalues = eigenvalues[leading]
        eigenvectors = eigenvectors[:, leading]
        self._basis, self._image = basis @ eigenvectors, product @ eigenvectors

        residuals = (self._image - self._basis * eigenvalues)[:, : self._block]
        thresholds = (
            self._tolerance * eigenvalues[: self._count] + _VARIANCE_EPSILON * trace
        )
        if np.any(np.linalg.norm(residuals, axis=0)[: self._count] > thresholds):
            self.probe = np.linalg.qr(np.hstack([self._basis, residuals])).Q[
                :, len(eigenvalues) :
            ]
            return
        nonzero_idx = np.flatnonzero(
            eigenvalues[: self._count] > _VARIANCE_EPSILON * trace
        )
        max_loading_idx = np.abs(self._basis[:, nonzero_idx]).round(7).argmax(axis=0)
        signs = np.sign(self._basis[max_loading_idx, nonzero_idx])
        self.found = Axes(
            self._basis[:, nonzero_idx] * signs, eigenvalues[nonzero_idx], trace
        )
