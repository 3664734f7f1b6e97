"""Learned, balanced partitioning of a vector space that keeps nearest neighbors together.

Based on Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor
search" (2020): the k-NN graph of a bounded sample is split into balanced partitions, and a softmax
classifier is trained to assign all other vectors to them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from genelean.llm.training import minimise_with_adam
from genelean.operators.blocks import top_k_per_row

_GRAPH_NEIGHBORS = 10
_GRAPH_BLOCK_ROWS = 256
_MAX_IMBALANCE = 1.05
_WALK_STEPS, _REFINEMENTS = 30, 6
_STEPS, _BATCH_ROWS, _RATE = 300, 512, 0.3


@dataclass(frozen=True)
class PartitionRouter:
    """A softmax classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int, seed: int) -> PartitionRouter:
        """Train a router to predict the partitions of each sampled unit vector and its neighbors."""
        rng = np.random.default_rng(seed)
        graph = neighbor_graph(sample)
        neighbor_labels = balanced_partition(graph, num_partitions, rng)[graph]
        router = cls(
            np.zeros((sample.shape[1], num_partitions)), np.zeros(num_partitions)
        )
        mean = sample.mean(axis=0)
        scale = max(math.sqrt(sample.var(axis=0).sum()), 1e-6)

        def compute_gradients() -> list[np.ndarray]:
            batch = rng.integers(len(sample), size=_BATCH_ROWS)
            inputs = (sample[batch] - mean) / scale
            targets = (
                _count_labels_per_row(neighbor_labels[batch], num_partitions)
                / neighbor_labels.shape[1]
            )
            errors = (router.probabilities(inputs) - targets) / _BATCH_ROWS
            return [inputs.T @ errors, errors.sum(axis=0)]

        minimise_with_adam(
            [router.weights, router.biases], compute_gradients, _STEPS, _RATE
        )
        return cls(
            router.weights / scale, router.biases - mean @ router.weights / scale
        )

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's probability distribution over partitions."""
        logits = vectors @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self.probabilities(vectors).argmax(axis=1)

    def routes(self, vectors: np.ndarray, top_k: int | None = None) -> np.ndarray:
        """Return each vector's ``top_k`` partitions (all if None) by descending probability."""
        if top_k == 1:
            return self.homes(vectors)[:, None]
        return np.argsort(-self.probabilities(vectors), axis=1, kind="stable")[
            :, :top_k
        ]


def neighbor_graph(sample: np.ndarray) -> np.ndarray:
    """Return the indices of each unit vector's nearest neighbors, including itself."""
    starts = range(0, len(sample), _GRAPH_BLOCK_ROWS)
    blocks = (sample[start : start + _GRAPH_BLOCK_ROWS] @ sample.T for start in starts)
    neighbors = [
        top_k_per_row(similarities, _GRAPH_NEIGHBORS + 1)[1] for similarities in blocks
    ]
    return np.concatenate(neighbors).reshape(len(sample), -1)


def balanced_partition(
    graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to partitions, cutting few edges and keeping sizes at most 5% above the mean.

    Recursive spectral bisection gives the initial assignment. Each node then moves to the partition
    it has the most edges to, provided both partitions stay within their size limits.
    """
    src = np.arange(len(graph)).repeat(graph.shape[1])
    dst = graph.ravel()
    edges = np.concatenate([[src, dst], [dst, src]], axis=1)
    edges = edges[:, edges[0] != edges[1]]
    labels = _spectral_bisect(edges, len(graph), num_partitions, rng)
    sizes = np.bincount(labels, minlength=num_partitions)
    max_size = math.ceil(_MAX_IMBALANCE * sizes.mean())
    min_size = math.floor(sizes.mean() / _MAX_IMBALANCE)
    degrees = np.bincount(edges[0], minlength=len(graph))
    neighbors = np.split(
        edges[1, edges[0].argsort(kind="stable")], degrees.cumsum()[:-1]
    )
    for _ in range(_REFINEMENTS):
        for node in rng.permutation(len(graph)):
            current = labels[node]
            edge_counts = np.bincount(labels[neighbors[node]], minlength=num_partitions)
            best = np.argmax(edge_counts * (sizes < max_size))
            if (
                edge_counts[best] > edge_counts[current]
                and sizes[best] < max_size
                and sizes[current] > min_size
            ):
                labels[node] = best
                sizes[current] -= 1
                sizes[best] += 1
    return labels


def _spectral_bisect(
    edges: np.ndarray, num_nodes: int, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Recursively bisect the graph along the slowest-decaying eigenvector of a lazy random walk.

    Each side receives nodes in proportion to its number of partitions.
    """
    labels = np.zeros(num_nodes, np.int64)
    if num_partitions == 1:
        return labels
    degrees = np.maximum(np.bincount(edges[0], minlength=num_nodes), 1)
    eigenvector = rng.normal(size=num_nodes)
    for _ in range(_WALK_STEPS):
        eigenvector += np.bincount(edges[0], eigenvector[edges[1]], num_nodes) / degrees
        eigenvector = (eigenvector - eigenvector.mean()) / (eigenvector.std() or 1)
    is_left = (
        eigenvector.argsort(kind="stable").argsort()
        < num_nodes * (num_partitions // 2) // num_partitions
    )
    for mask, offset, count in (
        (is_left, 0, num_partitions // 2),
        (~is_left, num_partitions // 2, num_partitions - num_partitions // 2),
    ):
        subgraph_edges = (mask.cumsum() - 1)[edges[:, mask[edges].all(axis=0)]]
        labels[mask] = offset + _spectral_bisect(subgraph_edges, mask.sum(), count, rng)
    return labels


def _count_labels_per_row(labels: np.ndarray, num_classes: int) -> np.ndarray:
    flat_indices = np.arange(len(labels))[:, None] * num_classes + labels
    return np.bincount(
        flat_indices.ravel(), minlength=len(labels) * num_classes
    ).reshape(-1, num_classes)
