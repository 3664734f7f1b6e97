"""Graph algorithms for gene networks.

Nodes come from a bounded vocabulary, so any node's adjacency list fits in a single task. The full
edge set may have hundreds of millions of rows and always stays distributed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr

from genelean.operators.blocks import (
    bounded_collect,
    flatten_lists,
    map_blocks,
    owners,
    sum_blocks,
)
from genelean.operators.joins import lookup
from genelean.operators.solvers import conjugate_gradients
from genelean.workspace import checkpoint, checkpoint_measuring

_MAX_NODES = 1_000_000


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return each undirected ``(node, neighbor)`` edge in both directions."""
    return edges_df.selectExpr(
        "stack(2, node, neighbor, neighbor, node) AS (node, neighbor)"
    )


def compute_node_degrees(edges_df: DataFrame) -> DataFrame:
    """Return node degrees as ``(node, link_count)``. Each undirected edge must be listed once."""
    return (
        symmetrize_edges(edges_df).groupBy("node").agg(count("*").alias("link_count"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node with an edge; a component's ID is its minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected components in
    MapReduce and beyond" (2014), which flatten even a long chain in a logarithmic number of steps.
    """
    min_neighbor_sql = "min(neighbor) OVER (PARTITION BY node)"
    fingerprint = None
    while True:
        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star_df = (
            symmetrize_edges(edges_df)
            .selectExpr("*", f"least(node, {min_neighbor_sql}) AS hub")
            .where("neighbor > node")
            .selectExpr("neighbor AS node", "hub AS neighbor")
        )
        # Small star: do the same with the node itself and its smaller neighbours.
        small_star_df = large_star_df.selectExpr(
            "*", f"{min_neighbor_sql} AS hub"
        ).selectExpr("if(neighbor = hub, node, neighbor) AS node", "hub AS neighbor")
        prev_fingerprint = fingerprint
        edges_df, fingerprint = checkpoint_measuring(
            small_star_df.distinct(),
            links=count("*"),
            digest=expr("bit_xor(xxhash64(node, neighbor))"),
        )
        if fingerprint == prev_fingerprint:
            membership_sql = (
                "stack(2, node, neighbor, neighbor, neighbor) AS (node, component)"
            )
            return edges_df.selectExpr(membership_sql).distinct()


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank as ``(node, link_count, score)``, with scores summing to 1.

    Each undirected edge must be listed once. Edges are shuffled only once, into adjacency lists.
    Each iteration transfers just one value per node: its score contribution to each neighbour.
    """
    adjacency_df = checkpoint(
        symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(collect_list("neighbor").alias("neighbors"))
    )
    degrees_df = adjacency_df.selectExpr(
        "node", "bigint(size(neighbors)) AS link_count"
    )
    degrees_table = bounded_collect(degrees_df, _MAX_NODES, "linked nodes")
    nodes = degrees_table["node"].combine_chunks()
    degrees = degrees_table["link_count"].to_numpy()

    def get_node_indices(node_ids: pa.Array) -> np.ndarray:
        return pc.index_in(node_ids, nodes).to_numpy()

    def index_edges(block):
        dst_indices = get_node_indices(block["node"])[owners(block["neighbors"])]
        yield {
            "receivers": [dst_indices],
            "givers": [get_node_indices(block["neighbors"].flatten())],
        }

    indexed_edges_df = checkpoint(
        map_blocks(adjacency_df, index_edges, "receivers array<int>, givers array<int>")
    )

    def apply_system_matrix(contributions: np.ndarray) -> np.ndarray:
        """Return each node's score minus the damped contributions from its neighbours."""

        def sum_incoming(block):
            edge_contributions = contributions[flatten_lists(block["givers"])]
            return [
                np.bincount(
                    flatten_lists(block["receivers"]),
                    edge_contributions,
                    len(contributions),
                )
            ]

        return (
            degrees * contributions
            - damping * sum_blocks(indexed_edges_df, sum_incoming)[0]
        )

    restart = np.full(len(nodes), 1 - damping)
    scores = (
        degrees
        * conjugate_gradients(apply_system_matrix, restart, degrees, tolerance)
        / len(nodes)
    )

    def add_scores(block):
        indices = get_node_indices(block["node"])
        yield {
            "node": block["node"],
            "link_count": degrees[indices],
            "score": scores[indices],
        }

    return map_blocks(
        degrees_df,
        add_scores,
        f"{degrees_df.schema.toNullable().toDDL()}, score double",
    )


def resolve_pointer_chains(pointers_df: DataFrame) -> DataFrame:
    """Follow ``(node, successor)`` rows, one per node, to the end of each chain.

    Returns ``node``, ``outcome``, ``target`` and ``hops``. The outcome is ``end`` if the chain
    reaches a ``target`` whose successor is null, ``dangling`` if it references a missing node, and
    ``loop`` otherwise. Pointer jumping doubles the distance covered in each iteration. If an
    iteration resolves no chains, all remaining chains lead to cycles.
    """
    chains_df = pointers_df.selectExpr(
        "node",
        "if(successor IS NULL, 'end', NULL) AS outcome",
        "coalesce(successor, node) AS target",
        "if(successor IS NULL, 0L, 1L) AS hops",
    )
    prev_unresolved_count = None
    while True:
        chains_df, metrics = checkpoint_measuring(
            chains_df, open=expr("count_if(outcome IS NULL)")
        )
        if metrics["open"] in (0, prev_unresolved_count):
            return chains_df.fillna({"outcome": "loop"})
        prev_unresolved_count = metrics["open"]
        successors_df = chains_df.selectExpr(
            "node AS target", "struct(outcome, target, hops) AS ahead"
        )
        advanced_df = lookup(
            chains_df.where("outcome IS NULL"), successors_df, "target"
        ).selectExpr(
            "node",
            "if(ahead IS NULL, 'dangling', ahead.outcome) AS outcome",
            "ahead.target",
            "hops + ahead.hops AS hops",
        )
        chains_df = (
            chains_df.where("outcome IS NOT NULL")
            .unionByName(advanced_df)
            .hint("rebalance")
        )
