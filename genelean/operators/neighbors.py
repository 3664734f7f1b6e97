"""Approximate nearest neighbours by cosine similarity, using an IVF index and NN-descent.

The search runs on sketches: half-precision projections of the rows onto the principal axes. Each
row is assigned to the cell of its nearest centroid and probes a bounded number of nearby cells,
which yields initial candidates at a bounded shuffle cost. An exact search for a sample of query
rows provides the ground truth used to choose the probe count. Until that sample reaches the target
recall, all candidate lists are refined by NN-descent (Dong, Charikar and Li 2011), which compares a
row's forward and reverse neighbours pairwise. Full vectors are joined only to compute the exact
cosine similarities of the final candidates.
"""

from __future__ import annotations

import hashlib
import logging
import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    first,
    flatten,
    xxhash64,
)

from genelean.operators.blocks import (
    RowMatrix,
    top_k_per_row,
    flatten_lists,
    from_binary,
    map_blocks,
    map_groups,
    owners,
    to_binary,
    to_lists,
    to_matrix,
)
from genelean.operators.joins import LookupTable, lookup
from genelean.operators.principal_axes import principal_axes
from genelean.operators.ranking import top_k_per_group
from genelean.operators.sampling import deterministic_uniform
from genelean.session import get_task_slots
from genelean.workspace import checkpoint, checkpoint_measuring, create_local_dataframe

PIECE_ROWS = 512

# In-task comparisons are far cheaper than shuffling, so cells are large and each row probes few.
_CELL_ROWS = 8192
_VISITS = 20
# Up to this limit, extra probes shuffle less data than the NN-descent iteration they avoid.
_MOST_VISITS = 40
# Fraction of the allowed recall loss that may come from unprobed cells.
_MISSED_BY_CELLS = 0.75
_MAX_CELLS = 4096
# Size of the centroid training sample: rows per cell, and a cap on the total number of values.
_SAMPLE_PER_CELL, _SAMPLE_VALUES = 128, 1 << 24
_FITTING_STEPS = 10
_COSINES_AT_ONCE = 1 << 20
_NODES_PER_TASK = 5000
# Long lists for a few hubs take far fewer iterations and shuffled rows than short lists for all.
_LIST_LENGTH = 64
_ROWS_PER_HUB = 4
_FIRST_OFFERS, _OFFERS_PER_HUB = 12, 6
_TRIAL_ROWS = 256
# More accurate sketches need fewer final candidates, each of which shuffles a full vector.
_FIRST_AXES = 128
_AXES_TOLERANCE = 0.1
# Maximum fraction of the cosine similarity variance in the axes that a sketch drops.
_SKETCH_LOSS = 0.02
_LEAST_GAIN = 0.02
_MAX_STEPS = 40
_LISTS = "node long, neighbors array<long>, closeness array<float>"
_MOST_SIMILAR_FIRST = ("-similarity", "neighbor_id")

_log = logging.getLogger(__name__)


def nearest_neighbors(
    matrix: RowMatrix, k: int, seed: int, recall: float = 0.92
) -> DataFrame:
    """Return ``id``, ``rank_no``, ``neighbor_id`` and ``similarity``, excluding all-zero rows.

    Finds about ``recall`` of the true top ``k``. Every row gets ``k`` neighbours, or all the
    other rows if there are fewer. Identical rows are deduplicated before the search.
    """
    order_by = [expr(column) for column in _MOST_SIMILAR_FIRST]
    normalized_df = matrix.map(
        _unit_vectors, "id string, digest binary, vector array<double>"
    )
    # Ties are broken by id, so only the first k + 1 duplicates of a row can be neighbours.
    nodes, metrics = checkpoint_measuring(
        top_k_per_group(normalized_df, ["digest"], ["id"], k + 1)
        .groupBy("digest")
        .agg(collect_list("id").alias("ids"), first("vector").alias("vector"))
        .withColumn("node", xxhash64("digest")),
        rows=F.count("*"),
    )
    if not metrics["rows"]:
        schema = "id string, rank_no int, neighbor_id string, similarity double"
        return create_local_dataframe(nodes.sparkSession, schema)

    index = RowMatrix(
        nodes, lambda block: to_matrix(block["vector"]), metrics["rows"], matrix.width
    )
    tasks = max(get_task_slots(nodes.sparkSession), index.height // _NODES_PER_TASK)
    similarities = _compute_exact_similarities(
        nodes, _find_candidate_neighbors(index, k, seed, recall, tasks), tasks
    )
    top_neighbors = top_k_per_group(similarities, ["digest"], order_by, k + 1)
    candidates = lookup(
        normalized_df.select("id", "digest"),
        top_neighbors.drop("rank_no"),
        "digest",
        "inner",
    )
    ranked_df = top_k_per_group(
        candidates.where("id != neighbor_id"), ["id"], order_by, k
    )
    return ranked_df.select("id", "rank_no", "neighbor_id", "similarity")


def _unit_vectors(values: np.ndarray, block: pa.RecordBatch):
    is_nonzero = values.any(axis=1)
    digests = [
        hashlib.blake2b(row.tobytes(), digest_size=16).digest()
        for row in values[is_nonzero]
    ]
    norms = np.maximum(
        np.linalg.norm(values[is_nonzero], axis=1, keepdims=True), 1e-300
    )
    vectors = to_lists(values[is_nonzero] / norms)
    return {"id": block["id"].filter(is_nonzero), "digest": digests, "vector": vectors}


def _find_candidate_neighbors(
    index: RowMatrix, k: int, seed: int, recall: float, tasks: int
) -> DataFrame:
    """Return ``(node, neighbor)`` candidates up to the rank at which the sample hits ``recall``."""
    sketches = LookupTable(_build_sketches(index), "node")
    ground_truth = _find_exact_neighbors(index, k, seed)
    max_candidates = max(_LIST_LENGTH, 2 * k)
    comparison_counter = index.rows.sparkSession.sparkContext.accumulator(0)
    centroids = _fit_centroids(sketches.table, index.height, seed)
    probe_count = _estimate_probe_count(
        sketches.table, centroids, ground_truth, 1 - _MISSED_BY_CELLS * (1 - recall)
    )
    probes = _assign_probe_cells(
        sketches.table, centroids, max(min(probe_count, _MOST_VISITS), _VISITS, k + 1)
    )
    candidates = _generate_cell_candidates(
        probes, max(_FIRST_OFFERS, 2 * k), tasks, comparison_counter
    )
    achieved_recall = 0.0
    for iteration in range(_MAX_STEPS):
        top_candidates = checkpoint(
            _select_top_candidates(candidates, max_candidates, tasks)
        )
        edges = top_candidates.selectExpr(
            "node", "posexplode(neighbors)", "closeness"
        ).selectExpr(
            "node",
            "col AS neighbor",
            "closeness[pos] AS closeness",
            "pos + 1 AS rank_no",
        )
        ground_truth_ranks = ground_truth.join(
            edges, ["node", "neighbor"], "left"
        ).toArrow()["rank_no"]
        sorted_ranks = np.sort(
            np.nan_to_num(ground_truth_ranks.to_numpy().astype(float), nan=np.inf)
        )
        rank_cutoff = (
            sorted_ranks[math.ceil(recall * len(sorted_ranks)) - 1]
            if len(sorted_ranks)
            else k
        )
        if rank_cutoff < np.inf:
            _log.info(
                "Neighbours took %d comparisons per row",
                comparison_counter.value / index.height,
            )
            return edges.where(col("rank_no") <= max(rank_cutoff, k) + 1).select(
                "node", "neighbor"
            )
        if np.isfinite(sorted_ranks).mean() < achieved_recall + _LEAST_GAIN:
            max_candidates = min(2 * max_candidates, max(max_candidates, PIECE_ROWS))
        members = sketches.join(
            _build_hub_groups(edges, max_candidates, iteration), "inner"
        )
        candidate_count = _OFFERS_PER_HUB * max_candidates // _LIST_LENGTH
        achieved_recall = np.isfinite(sorted_ranks).mean()
        candidates = _generate_hub_candidates(
            members, candidate_count, tasks, comparison_counter
        ).union(top_candidates)
    raise ArithmeticError(
        f"The neighbour lists reach a recall of only {achieved_recall:.2f}"
    )


def _build_sketches(index: RowMatrix) -> DataFrame:
    """Project the rows onto their principal axes and return ``(node, sketch)``.

    Each axis contributes its squared eigenvalue to the variance of the cosine similarities.
    """
    axis_count = _FIRST_AXES
    while True:
        directions, eigenvalues, trace = principal_axes(
            index, axis_count, _AXES_TOLERANCE
        )
        if (
            eigenvalues[-1] * (trace - eigenvalues.sum())
            <= _SKETCH_LOSS * (eigenvalues**2).sum()
        ):
            break
        axis_count *= 2

    def project(values, block):
        projected = (values @ directions).astype(np.float16)
        return {"node": block["node"], "sketch": to_binary(projected)}

    return index.map(project, "node long, sketch binary")


def _decode_sketches(sketches: pa.Array) -> np.ndarray:
    return from_binary(sketches, np.float16).astype(np.float32)


def _find_exact_neighbors(index: RowMatrix, k: int, seed: int) -> DataFrame:
    """Return ground-truth ``(node, neighbor)`` pairs for sampled rows, in one brute-force pass."""
    sample = (
        index.rows.orderBy(deterministic_uniform(seed, "node"))
        .limit(_TRIAL_ROWS)
        .toArrow()
    )
    queries = to_matrix(sample["vector"].combine_chunks())
    query_nodes = sample["node"].to_numpy()

    def find_top_k_in_block(values, block):
        cosines = (queries @ values.T).round(12)
        query_idx, row_idx = top_k_per_row(cosines, k + 1)
        neighbors = block["node"].take(row_idx)
        return {
            "node": query_nodes[query_idx],
            "neighbor": neighbors,
            "cosine": cosines[query_idx, row_idx],
        }

    candidates = index.map(
        find_top_k_in_block, "node long, neighbor long, cosine double"
    )
    non_self_pairs = candidates.where("node != neighbor")
    top_neighbors = top_k_per_group(
        non_self_pairs, ["node"], [desc("cosine"), "neighbor"], k
    )
    return checkpoint(top_neighbors.select("node", "neighbor"))


def _find_top_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and similarities of each query's ``count`` nearest ``candidates``."""
    count = min(count, len(candidates))
    batch_size = max(_COSINES_AT_ONCE // len(candidates), 1)
    indices, similarities = [], []
    for start in range(0, len(queries), batch_size):
        cosines = queries[start : start + batch_size] @ candidates.T
        indices.append(np.argpartition(cosines, -count, axis=1)[:, -count:].copy())
        similarities.append(np.take_along_axis(cosines, indices[-1], axis=1))
    return np.vstack(indices), np.vstack(similarities)


def _fit_centroids(sketches: DataFrame, row_count: int, seed: int) -> np.ndarray:
    """Fit centroids by spherical k-means on a bounded sample, dropping empty clusters."""
    cell_count = min(
        math.ceil(max(math.sqrt(row_count) / 5, row_count / _CELL_ROWS)), _MAX_CELLS
    )
    sketch_dim = _decode_sketches(sketches.limit(1).toArrow()["sketch"]).shape[1]
    sample_size = min(cell_count * _SAMPLE_PER_CELL, _SAMPLE_VALUES // sketch_dim)
    sample = _decode_sketches(
        sketches.orderBy(deterministic_uniform(seed + 1, "node"))
        .limit(sample_size)
        .toArrow()["sketch"]
    )
    centroids = sample[:cell_count]
    for _ in range(_FITTING_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_top_k_nearest(sample, centroids, 1)[0].ravel(), sample)
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-30
        )
    return centroids[np.unique(_find_top_k_nearest(sample, centroids, 1)[0])]


def _estimate_probe_count(
    sketches: DataFrame,
    centroids: np.ndarray,
    ground_truth: DataFrame,
    target_recall: float,
) -> int:
    """Estimate how many cells a row must probe to reach ``target_recall`` on the ground truth."""
    endpoints = ground_truth.selectExpr(
        "struct(node, neighbor) AS pair", "explode(array(node, neighbor))"
    )
    pair_sketches = sketches.join(broadcast(endpoints.toDF("pair", "node")), "node")
    pair_sketches = pair_sketches.selectExpr(
        "node != pair.node AS is_neighbor", "pair.*", "sketch"
    ).toArrow()
    if not pair_sketches.num_rows:
        return 1
    pair_sketches = pair_sketches.sort_by(
        [(name, "ascending") for name in ("is_neighbor", "node", "neighbor")]
    )
    query_scores, neighbor_scores = np.split(
        _decode_sketches(pair_sketches["sketch"]) @ centroids.T, 2
    )
    target_cell_scores = np.take_along_axis(
        query_scores, neighbor_scores.argmax(axis=1, keepdims=True), axis=1
    )
    return int(
        np.quantile(
            (query_scores >= target_cell_scores).sum(axis=1),
            target_recall,
            method="inverted_cdf",
        )
    )


def _assign_probe_cells(
    sketches: DataFrame, centroids: np.ndarray, count: int
) -> DataFrame:
    """Return ``(group, node, sketch, at_home)`` for each row and its ``count`` nearest cells.

    To limit skew, an oversized cell is split into random shards and each row probes only one;
    NN-descent recovers the missed neighbours. A shard with too many queries is salted, with its
    indexed rows replicated for every salt.
    """

    def assign_cells(block):
        cells, similarities = _find_top_k_nearest(
            _decode_sketches(block["sketch"]), centroids, count
        )
        cells = np.take_along_axis(cells, np.argsort(-similarities, axis=1), axis=1)
        yield {
            "node": block["node"],
            "sketch": block["sketch"],
            "cells": to_lists(cells),
        }

    assignments = checkpoint(
        map_blocks(sketches, assign_cells, "node long, sketch binary, cells array<int>")
    )
    probes = assignments.selectExpr(
        "node", "sketch", "posexplode(cells) AS (pos, cell)"
    )
    split_counts = probes.groupBy("cell").agg(
        expr(f"count_if(pos = 0) div {2 * _CELL_ROWS} + 1 AS pieces"),
        expr(f"count(*) div {2 * _CELL_ROWS * count} + 1 AS groups"),
    )
    salt_count_sql = "ceil(groups / pieces)"
    salts_sql = f"if(pos = 0, sequence(0L, {salt_count_sql} - 1), array(pmod(node, {salt_count_sql})))"
    group_key_sql = "xxhash64(cell, pmod(xxhash64(cell, node), pieces), shift) AS group"
    return (
        probes.join(broadcast(split_counts), "cell")
        .selectExpr("*", f"explode({salts_sql}) AS shift")
        .selectExpr(group_key_sql, "node", "sketch", "pos = 0 AS at_home")
    )


def _generate_cell_candidates(
    probes: DataFrame, candidate_count: int, tasks: int, comparison_counter: Accumulator
) -> DataFrame:
    """For each row that probes a cell, return the nearest rows indexed in that cell."""

    def search_cell(_, batches):
        group = pa.concat_batches(list(batches)).sort_by("node")
        indexed_rows = group.filter(group["at_home"])
        if indexed_rows.num_rows:
            vectors = _decode_sketches(indexed_rows["sketch"])
            nodes = indexed_rows["node"].to_numpy()
            for start in range(0, group.num_rows, _CELL_ROWS):
                queries = group.slice(start, _CELL_ROWS)
                indices, similarities = _find_top_k_nearest(
                    _decode_sketches(queries["sketch"]), vectors, candidate_count + 1
                )
                yield _to_candidate_arrays(
                    queries["node"], nodes[indices], similarities
                )
            comparison_counter.add(group.num_rows * indexed_rows.num_rows)

    return map_groups(probes, ["group"], search_cell, _LISTS, tasks)


def _to_candidate_arrays(
    nodes: pa.Array, neighbors: np.ndarray, closeness: np.ndarray
) -> dict[str, pa.Array]:
    return {
        "node": nodes,
        "neighbors": to_lists(neighbors),
        "closeness": to_lists(closeness),
    }


def _build_hub_groups(
    edges: DataFrame, max_candidates: int, iteration: int
) -> DataFrame:
    """Return ``(group, node)`` with one group for each of this iteration's hubs.

    A group contains the hub, its forward neighbours and its nearest reverse neighbours.
    """
    is_hub = f"pmod({{}}, {_ROWS_PER_HUB}) = {iteration % _ROWS_PER_HUB}".format
    nearest_first = [desc("closeness"), "node"]
    reverse_edges = top_k_per_group(
        edges.where(is_hub("neighbor")), ["neighbor"], nearest_first, max_candidates
    )
    forward_edges = edges.where(is_hub("node")).selectExpr(
        "node", "explode(array(node, neighbor))"
    )
    return (
        reverse_edges.selectExpr("neighbor AS group", "node")
        .union(forward_edges)
        .distinct()
    )


def _generate_hub_candidates(
    members: DataFrame,
    candidate_count: int,
    tasks: int,
    comparison_counter: Accumulator,
) -> DataFrame:
    """Return each member's nearest neighbours within its hub group."""

    def search_groups(block):
        flat_members = block["members"].flatten()
        nodes = flat_members.field("node")
        vectors = _decode_sketches(flat_members.field("sketch"))
        offsets = block["members"].offsets.to_numpy()
        results = []
        for start, end in pairwise(offsets - offsets[0]):
            indices, similarities = _find_top_k_nearest(
                vectors[start:end], vectors[start:end], candidate_count + 1
            )
            results.append(
                _to_candidate_arrays(
                    nodes[start:end], nodes[start:end].to_numpy()[indices], similarities
                )
            )
            comparison_counter.add(int(end - start) ** 2)
        yield {
            name: pa.concat_arrays([result[name] for result in results])
            for name in results[0]
        }

    groups = (
        members.repartition(tasks, "group")
        .groupBy("group")
        .agg(expr("sort_array(collect_list(struct(node, sketch))) AS members"))
    )
    return map_blocks(groups, search_groups, _LISTS)


def _select_top_candidates(
    candidates: DataFrame, max_candidates: int, tasks: int
) -> DataFrame:
    """Return one row per node with its top ``max_candidates`` neighbours, most similar first.

    Duplicates and self-matches are removed.
    """

    def deduplicate_and_rank(block):
        row_idx = owners(block["neighbors"])
        neighbors = flatten_lists(block["neighbors"])
        similarities = flatten_lists(block["closeness"])
        non_self_idx = np.flatnonzero(neighbors != block["node"].to_numpy()[row_idx])
        unique_neighbors, neighbor_idx = np.unique(
            neighbors[non_self_idx], return_inverse=True
        )
        pair_keys, pair_idx = np.unique(
            row_idx[non_self_idx] * len(unique_neighbors) + neighbor_idx,
            return_inverse=True,
        )
        max_similarities = np.full(len(pair_keys), -np.inf, np.float32)
        np.maximum.at(max_similarities, pair_idx, similarities[non_self_idx])
        offsets = np.searchsorted(
            pair_keys, np.arange(block.num_rows + 1) * len(unique_neighbors)
        )
        top_indices = [
            start
            + np.argsort(-max_similarities[start:end], kind="stable")[:max_candidates]
            for start, end in pairwise(offsets)
        ]
        yield {
            "node": block["node"],
            "neighbors": [
                unique_neighbors[pair_keys[indices] % len(unique_neighbors)]
                for indices in top_indices
            ],
            "closeness": [max_similarities[indices] for indices in top_indices],
        }

    # Both arrays are collected from the same rows in one aggregation, so they stay aligned.
    agg_exprs = (
        flatten(collect_list(name)).alias(name) for name in ("neighbors", "closeness")
    )
    grouped_df = candidates.repartition(tasks, "node").groupBy("node").agg(*agg_exprs)
    return map_blocks(grouped_df, deduplicate_and_rank, _LISTS)


def _compute_exact_similarities(
    nodes: DataFrame, candidates: DataFrame, tasks: int
) -> DataFrame:
    """Return ``(digest, neighbor_id, similarity)`` for each row's candidates and duplicates."""
    neighbor_struct_sql = "struct(ids, vector) AS other"
    candidate_vectors = lookup(
        candidates,
        nodes.selectExpr("node AS neighbor", neighbor_struct_sql),
        "neighbor",
    )
    dot_sql = "aggregate(zip_with(vector, other.vector, (a, b) -> a * b), 0D, (total, x) -> total + x)"
    return (
        candidate_vectors.repartition(tasks, "node")
        .join(nodes.repartition(tasks, "node").hint("merge"), "node")
        .select("digest", "vector", "other")
        .union(nodes.selectExpr("digest", "vector", neighbor_struct_sql))
        .selectExpr("digest", "other.ids", f"round({dot_sql}, 12) AS similarity")
        .selectExpr("digest", "explode(ids) AS neighbor_id", "similarity")
    )
