"""Single-pass linear discriminant analysis with exact leave-one-out predictions.

Only per-class sums and one scatter matrix are collected. Removing a labelled row is a rank-one
downdate of the pooled covariance, so each row can be scored by the model that would have been
fitted without its label, with no extra pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from genelean.operators.blocks import RowMatrix

UNLABELLED = -1
# Prior weight, in rows, for shrinking the pooled covariance towards the per-feature variances.
_PRIOR_ROWS = 5.0


@dataclass(frozen=True)
class Discriminant:
    """A fitted LDA model: class ``sizes`` and class ``means`` whitened by the pooled scatter."""

    whitening: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(cls, matrix: RowMatrix, class_count: int) -> Discriminant:
        """Fit the model to rows whose ``class_no`` is a zero-based label or ``UNLABELLED``."""

        def compute_block_stats(values, block):
            membership = np.arange(class_count)[:, None] == block["class_no"].to_numpy()
            labelled = values[membership.any(axis=0)]
            moment_sums = np.array([values.sum(axis=0), (values**2).sum(axis=0)])
            return (
                membership.sum(axis=1),
                membership @ values,
                labelled.T @ labelled,
                moment_sums,
            )

        sizes, sums, gram_matrix, moment_sums = matrix.sum(compute_block_stats)
        mean, mean_square = moment_sums / matrix.height
        variances = np.maximum(mean_square - mean**2, 1e-6 * mean_square + 1e-12)
        means = sums / np.maximum(sizes, 1)[:, None]
        scatter = gram_matrix - sums.T @ means + _PRIOR_ROWS * np.diag(variances)
        whitening = np.linalg.inv(np.linalg.cholesky(scatter)).T
        return cls(whitening, means @ whitening, sizes)

    def probabilities(self, values: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return leave-one-out class probabilities for each row."""
        membership = labels[:, None] == np.arange(len(self.sizes))
        loo_sizes = self.sizes - membership
        whitened = values @ self.whitening
        # Leaving a row out scales its distance from its class mean by this factor.
        loo_scale = self.sizes / np.maximum(loo_sizes, 1)
        downdates = (whitened - membership @ self.means) * np.sqrt(
            (membership * loo_scale).sum(axis=1)
        )[:, None]

        sq_distances = (whitened**2).sum(axis=1)[:, None] - 2 * whitened @ self.means.T
        sq_distances += (self.means**2).sum(axis=1)
        projections = (whitened * downdates).sum(axis=1)[
            :, None
        ] - downdates @ self.means.T
        sq_distances += projections**2 / (1 - (downdates**2).sum(axis=1))[:, None]

        # Uncertainty in the estimated means and covariance inflates the variance of small classes
        # and makes the predictive densities Student's t rather than normal (Geisser 1964).
        variance_inflation = 1 + 1 / np.maximum(loo_sizes, 1)
        dof = loo_sizes.sum(axis=1, keepdims=True) + _PRIOR_ROWS
        log_densities = (
            -dof * np.log1p(loo_scale**2 * sq_distances / variance_inflation) / 2
        )
        log_densities -= whitened.shape[1] * np.log(variance_inflation) / 2
        with np.errstate(divide="ignore"):
            scores = np.log(loo_sizes) + log_densities
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)
