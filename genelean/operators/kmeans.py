"""K-means clustering that is deterministic for a given seed and input, regardless of partitioning.

Initialisation follows k-means|| (Bahmani et al. 2012): a few passes over the data sample candidate
centres, favouring rows far from earlier candidates. Each candidate is weighted by the number of
rows nearest to it. A single run often ends in a poor local optimum, so the candidates are clustered
several times. One pass selects the initialisation that best fits the full dataset, and Lloyd's
algorithm refines it.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from genelean.operators.blocks import RowMatrix, to_lists
from genelean.operators.sampling import deterministic_uniform

_STARTS = 16
_SEEDING_PASSES = 4
_CANDIDATES_PER_CLUSTER = 10
_MAX_PASSES = 300
_SETTLED_SHARE = 0.99


def kmeans(matrix: RowMatrix, k: int, seed: int) -> DataFrame:
    """Return each row's ``id``, one-based ``cluster_no`` and ``distance`` to its cluster mean.

    Produces ``k`` non-empty clusters, or one per distinct row if there are fewer than ``k``.
    """
    centres, means = _fit(matrix, k, seed) if matrix.height else (None, None)

    def assign_clusters(values, block):
        labels = nearest(values, centres)
        distances = np.linalg.norm(values - means[labels], axis=1)
        return {"id": block["id"], "cluster_no": labels + 1, "distance": distances}

    return matrix.map(assign_clusters, "id string, cluster_no int, distance double")


def nearest(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centre."""
    return np.argmin((centres**2).sum(axis=1) - 2 * values @ centres.T, axis=1)


def compute_cluster_totals(
    values: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of the rows nearest to each centre."""
    membership = np.arange(len(centres))[:, None] == nearest(values, centres)
    return membership @ values, membership.sum(axis=1)


def _fit(matrix: RowMatrix, k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit k-means and return the centres used for assignment and the resulting cluster means."""
    centres, means = _select_best_init(matrix, _starts(matrix, k, seed))
    for _ in range(_MAX_PASSES):
        new_centres = _add_farthest_centres(matrix, means, k)
        sums, sizes, num_unchanged = _reassign(matrix, centres, new_centres)
        if (
            len(new_centres) == len(centres)
            and num_unchanged >= _SETTLED_SHARE * matrix.height
        ):
            return centres, means
        centres, means = _drop_empty_clusters(new_centres, sums, sizes)
    raise ArithmeticError(f"The clusters did not settle in {_MAX_PASSES} passes")


def _reassign(matrix: RowMatrix, old_centres: np.ndarray, new_centres: np.ndarray):
    def compute_block_stats(values, _):
        return (
            *compute_cluster_totals(values, new_centres),
            (nearest(values, old_centres) == nearest(values, new_centres)).sum(),
        )

    return matrix.sum(compute_block_stats)


def _drop_empty_clusters(centres: np.ndarray, sums: np.ndarray, sizes: np.ndarray):
    return centres[sizes > 0], sums[sizes > 0] / sizes[sizes > 0, None]


def _starts(matrix: RowMatrix, k: int, seed: int) -> list[np.ndarray]:
    candidates = np.zeros((0, matrix.width))
    for iteration in range(_SEEDING_PASSES):
        draws_df = matrix.rows.withColumn(
            "draw", deterministic_uniform(seed, lit(iteration), "id")
        )
        new_candidates = _draw(
            replace(matrix, rows=draws_df), candidates, _CANDIDATES_PER_CLUSTER * k
        )
        candidates = np.vstack([candidates, new_candidates])
    sums, sizes = matrix.sum(
        lambda values, _: compute_cluster_totals(values, candidates)
    )
    _, points = _drop_empty_clusters(candidates, sums, sizes)
    rng = np.random.default_rng(seed)
    return [_weighted_kmeans(points, sizes[sizes > 0], k, rng) for _ in range(_STARTS)]


def _draw(matrix: RowMatrix, candidates: np.ndarray, count: int) -> np.ndarray:
    """Sample up to ``count`` rows, weighted by squared distance to the nearest of ``candidates``.

    Each row gets an exponentially distributed sort key with its weight as the rate, and the rows
    with the smallest keys are selected.
    """

    def sample_block(values, block):
        weights = np.ones(len(values))
        if len(candidates):
            weights = ((values - candidates[nearest(values, candidates)]) ** 2).sum(
                axis=1
            )
        sort_keys = (
            -np.log(block["draw"].to_numpy()[weights > 0]) / weights[weights > 0]
        )
        indices = np.argsort(sort_keys)[:count]
        return {
            "wait": sort_keys[indices],
            "row": to_lists(values[weights > 0][indices]),
        }

    samples_df = matrix.map(sample_block, "wait double, row array<double>")
    rows = samples_df.orderBy("wait").limit(count).toArrow()["row"].combine_chunks()
    return rows.flatten().to_numpy().reshape(len(rows), matrix.width)


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Seed with k-means++ (Arthur and Vassilvitskii 2007) and run Lloyd's algorithm to convergence."""
    centre_indices = []
    sq_distances = np.full(len(points), np.inf)
    while len(centre_indices) < k and sq_distances.any():
        sampling_weights = weights * sq_distances if centre_indices else weights
        centre_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sq_distances = np.minimum(
            sq_distances, ((points - points[centre_indices[-1]]) ** 2).sum(axis=1)
        )
    means, cost = points[centre_indices], np.inf
    while True:
        labels, prev_cost = nearest(points, means), cost
        cost = weights @ ((points - means[labels]) ** 2).sum(axis=1)
        if not cost < prev_cost:
            return means
        weighted_membership = (np.arange(len(means))[:, None] == labels) * weights
        _, means = _drop_empty_clusters(
            means, weighted_membership @ points, weighted_membership.sum(axis=1)
        )


def _select_best_init(
    matrix: RowMatrix, inits: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    totals = matrix.sum(
        lambda values, _: [
            total
            for centres in inits
            for total in compute_cluster_totals(values, centres)
        ]
    )

    def score_init(candidate):
        _, sums, sizes = candidate
        return np.float32(((sums**2).sum(axis=1) / np.maximum(sizes, 1)).sum())

    return _drop_empty_clusters(
        *max(zip(inits, totals[::2], totals[1::2]), key=score_init)
    )


def _add_farthest_centres(matrix: RowMatrix, centres: np.ndarray, k: int) -> np.ndarray:
    """Add the farthest rows as centres until there are ``k`` or every row coincides with a centre."""
    if len(centres) >= k:
        return centres

    def find_farthest_row(values, _):
        sq_distances = ((values - centres[nearest(values, centres)]) ** 2).sum(axis=1)
        return {
            "gap": [sq_distances.max()],
            "row": to_lists(values[[sq_distances.argmax()]]),
        }

    candidates_df = matrix.map(find_farthest_row, "gap double, row array<double>")
    max_sq_distance, row = candidates_df.orderBy(desc("gap"), "row").first()
    if max_sq_distance <= 1e-14 * np.dot(row, row):
        return centres
    return _add_farthest_centres(matrix, np.vstack([centres, row]), k)
