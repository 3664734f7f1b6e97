"""Connected components for skewed graphs, where one component or node may have most edges."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, least

from genelean.operators.graphs import symmetrize_edges
from genelean.operators.joins import lookup
from genelean.workspace import checkpoint, checkpoint_measuring

LINKS_PER_TASK = 1_000_000


def component_roots(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's minimum node.

    ``edges`` has the non-null long columns ``node`` and ``neighbor``. Each iteration repartitions
    the edges evenly and reduces each partition to star graphs. If stars still overlap, a large-star
    and a small-star step (Kiveris et al. 2014) follow, which bounds the number of iterations even
    for long chains.
    """
    while True:
        edges, metrics = checkpoint_measuring(edges, count=count("*"))
        n_partitions = max(1, math.ceil(metrics["count"] / edges_per_task))
        stars = checkpoint(
            edges.repartition(n_partitions).mapInArrow(
                _find_local_components, "node long, neighbor long"
            )
        )
        if n_partitions == 1 or not _stars_overlap(stars):
            return stars.withColumnRenamed("neighbor", "root")
        edges = _small_star(_large_star(stars))


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Connect each node to the minimum node reachable through this partition's edges."""
    endpoints = [np.stack([batch["node"], batch["neighbor"]]) for batch in batches]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    parents = np.arange(len(nodes))
    active_edges = node_indices.reshape(2, -1)
    while active_edges.size:
        np.minimum.at(parents, active_edges.max(axis=0), active_edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        active_edges = parents[active_edges]
        active_edges = active_edges[:, active_edges[0] != active_edges[1]]
    is_leaf = parents != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "neighbor": nodes[parents[is_leaf]]})


def _stars_overlap(stars: DataFrame) -> bool:
    """Return whether any star has a leaf with more than one edge."""
    by_node = symmetrize_edges(stars).groupBy("node")
    shared = by_node.agg(expr("count(*) > 1 AND any(neighbor < node) AS shared")).where(
        "shared"
    )
    return not shared.isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    symmetric_edges = symmetrize_edges(edges)
    hubs = symmetric_edges.groupBy("node").agg(
        least("node", F.min("neighbor")).alias("hub")
    )
    joined = lookup(symmetric_edges.where("neighbor > node"), hubs, "node", "inner")
    return checkpoint(joined.selectExpr("neighbor AS node", "hub AS neighbor"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    hubs = edges.groupBy("node").agg(F.min("neighbor").alias("hub"))
    joined = lookup(edges, hubs, "node", "inner")
    return joined.selectExpr(
        "if(neighbor = hub, node, neighbor) AS node", "hub AS neighbor"
    )
