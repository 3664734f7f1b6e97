"""Approximate nearest neighbour search by cosine similarity over learned partitions.

Each row is indexed in its most probable partition according to the router. A query probes its most
probable partitions, and their rows are ranked by exact cosine similarity. The number of probes is
calibrated at build time by running a brute-force search for a sample of the indexed rows.

Rows are excluded, as both candidates and queries, if their id is null or their vector is null, zero,
contains a null or non-finite component, or differs from the most common dimension. Ties are broken
by the smaller id. Rows that share an id are deduplicated, keeping the highest similarity. Other
columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    explode,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from genelean.llm.partition_router import PartitionRouter
from genelean.operators.blocks import BLOCK_ROWS, map_blocks, sum_blocks, to_matrix
from genelean.operators.joins import LookupTable
from genelean.session import get_task_slots
from genelean.workspace import checkpoint_measuring

SAMPLE_ROWS = 8192
CALIBRATION_QUERIES = 256

_SAMPLE_ROWS_PER_PARTITION = 8
# Per-task memory limits: vector components per tile, and cosine similarities computed per batch.
_TILE_VALUES = 1 << 22
_COSINES_AT_ONCE = 1 << 21
_PAIRS_AT_ONCE = 1 << 18
_PAIRS = "query_id long, vec_id long, score double"
_NEAREST_FIRST = [
    ("query_id", "ascending"),
    ("score", "descending"),
    ("vec_id", "ascending"),
]


@dataclass(frozen=True)
class VectorIndex:
    """Top-``k`` index that searches ``probes`` partitions; ``recall`` is measured in calibration."""

    rows: DataFrame
    k: int
    router: PartitionRouter | None = None
    sizes: np.ndarray | None = None
    probes: int = 0
    recall: float = 1.0

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        target_recall: float = 0.98,
        sample_rows: int = SAMPLE_ROWS,
        seed: int = 0,
    ) -> VectorIndex:
        """Index ``(vec_id, embedding)`` rows, fitting the router on at most ``sample_rows`` of them.

        The partition count is the square root of the row count, capped at 1/8 of the sample size.
        """
        valid_df = _filter_valid_vectors(vectors)
        dim = valid_df.agg(mode(F.size("vector"), deterministic=True)).first()[0]
        # Among identical vectors, only the first k other than the query's own row can be returned.
        duplicate_window = Window.partitionBy(xxhash64("vector"), "vector").orderBy(
            "id"
        )
        deduped_df = _deduplicate_vectors(
            valid_df.where(F.size("vector") == dim), vectors
        )
        ranked_df = deduped_df.withColumn("n", dense_rank().over(duplicate_window))
        rows, metrics = checkpoint_measuring(
            ranked_df.where(f"n <= {k + 1}").drop("n"), n=F.count("*")
        )
        if not metrics["n"]:
            return cls(rows, k)

        holdout_size = min(CALIBRATION_QUERIES, metrics["n"] // 3)
        sample = draw_rows(rows, metrics["n"], sample_rows + holdout_size, seed)
        train_vectors = _units(sample[holdout_size:]).astype(np.float32)
        num_partitions = max(
            min(
                math.isqrt(metrics["n"]),
                len(train_vectors) // _SAMPLE_ROWS_PER_PARTITION,
            ),
            1,
        )
        router = PartitionRouter.fit(train_vectors, num_partitions, seed)

        def count_partition_rows(block):
            return [np.bincount(router.homes(_units(block)), minlength=num_partitions)]

        recalls = _recall_by_probes(
            rows, router, sample.take(np.arange(holdout_size)), k
        )
        probes = int(np.argmax(recalls >= min(target_recall, 1))) + 1
        return cls(
            rows,
            k,
            router,
            sum_blocks(rows, count_partition_rows)[0],
            probes,
            recalls[probes - 1],
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for ``(vec_id, embedding)`` queries.

        A query never matches its own id. Indexed rows are assigned to tiles of bounded size: large
        partitions are split, and small adjacent ones share a tile. A query is shuffled to each tile
        once, however many of the tile's partitions it probes. A task loads one tile at a time and
        streams that tile's queries against it. If a query's partitions are nearly empty, it probes
        additional ones to get enough candidates.
        """
        router, k, sizes = self.router, self.k, self.sizes
        if router is None:
            return _top_k_per_query(
                self.rows.selectExpr("id AS query_id", "id AS vec_id", "0D AS score"), k
            )
        dim = len(router.weights)
        tasks = get_task_slots(queries.sparkSession)
        first_tiles, tile_counts = assign_tiles(
            sizes, max(_TILE_VALUES // dim, 1), tasks
        )
        first_tile, num_tiles = (
            lit(values)[col("routes")[0]] for values in (first_tiles, tile_counts)
        )

        def with_routes(rows: DataFrame, probes: int, min_candidates: int) -> DataFrame:
            def route_block(block):
                routes = router.routes(
                    _units(block), None if min_candidates else probes
                )
                preceding_rows = sizes[routes].cumsum(axis=1) - sizes[routes]
                probe_mask = (np.arange(routes.shape[1]) < probes) | (
                    preceding_rows < min_candidates
                )
                tile_routes = _group_routes_by_tile(routes, probe_mask, first_tiles)
                yield {
                    "id": block["id"],
                    "vector": block["vector"],
                    "stops": tile_routes,
                }

            schema = f"{rows.schema.toNullable().toDDL()}, stops array<array<int>>"
            routed_df = map_blocks(rows, route_block, schema)
            return routed_df.select("id", "vector", explode("stops").alias("routes"))

        candidates_df = with_routes(self.rows, 1, min_candidates=0).withColumns(
            {
                "tile": first_tile + pmod(F.hash("id", "vector"), num_tiles),
                "is_query": lit(False),
            }
        )
        valid_queries_df = _deduplicate_vectors(
            _filter_valid_vectors(queries).where(F.size("vector") == dim), queries
        )
        exploded_tiles = explode(sequence(first_tile, first_tile + num_tiles - 1))
        routed_queries_df = with_routes(
            valid_queries_df, self.probes, min_candidates=4 * (k + 1)
        ).withColumns({"tile": exploded_tiles, "is_query": lit(True)})
        tiled_df = (
            candidates_df.unionByName(routed_queries_df)
            .repartitionById(tasks, "tile")
            .sortWithinPartitions("tile", "is_query")
        )
        return _top_k_per_query(
            tiled_df.mapInArrow(lambda batches: _search_tiles(batches, k), _PAIRS), k
        )


def draw_rows(
    rows: DataFrame, count: int, sample_size: int, seed: int
) -> pa.RecordBatch:
    """Sample the ``sample_size`` rows with the lowest hashes out of ``count``, ordered by hash.

    With only a limit, every task would send that many rows to a single task. The scan therefore
    filters on a hash threshold, which is raised in the rare case that too few rows pass.
    """
    row_hash = xxhash64("id", "vector", lit(seed))
    sample_size = min(sample_size, count)
    expected_rows = sample_size + 6 * math.isqrt(sample_size)
    while True:
        threshold = min((expected_rows << 64) // count, (1 << 64) - 1) - (1 << 63)
        sample = (
            rows.where(row_hash <= threshold)
            .orderBy(row_hash)
            .limit(sample_size)
            .toArrow()
        )
        if sample.num_rows == sample_size or expected_rows >= count:
            return pa.concat_batches(sample.to_batches())
        expected_rows *= 4


def assign_tiles(
    sizes: np.ndarray, capacity: int, tasks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first tile id and the tile count of each partition.

    A partition with more than ``capacity`` rows gets dedicated tiles. Smaller ones are packed into
    a shared tile, up to that size or one task's share of all rows. Bisection assigns adjacent ids
    to nearby partitions.
    """
    tile_counts = np.maximum(-(-sizes // capacity), 1).astype(np.int32)
    shared_capacity = min(capacity, math.ceil(sizes.sum() / tasks))
    first_tiles = np.empty_like(tile_counts)
    next_tile = 0
    remaining = -1
    for partition, size in enumerate(sizes):
        if size <= remaining:
            first_tiles[partition], remaining = next_tile - 1, remaining - size
        else:
            first_tiles[partition], next_tile, remaining = (
                next_tile,
                next_tile + tile_counts[partition],
                shared_capacity - size,
            )
    return first_tiles, tile_counts


def _group_routes_by_tile(
    routes: np.ndarray, probe_mask: np.ndarray, first_tiles: np.ndarray
) -> pa.ListArray:
    """For each row, group the partitions selected by ``probe_mask`` by their first tile."""
    row_indices = np.nonzero(probe_mask)[0]
    partitions = routes[probe_mask].astype(np.int32)
    partitions = partitions[np.lexsort((partitions, row_indices))]
    is_group_start = np.diff(row_indices, prepend=-1) | np.diff(
        first_tiles[partitions], prepend=-1
    )
    starts = np.flatnonzero(is_group_start)
    groups = pa.ListArray.from_arrays(np.append(starts, len(row_indices)), partitions)
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices[starts], range(len(routes) + 1)), groups
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    rows = vectors.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    return rows.where(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")


def _deduplicate_vectors(rows: DataFrame, source_df: DataFrame) -> DataFrame:
    """Deduplicate ``rows`` to avoid skew, as duplicates all land in the same window and tile.

    Ids are counted without reading the vectors, and only rows with duplicate ids are shuffled.
    """
    id_counts_df = source_df.groupBy(col("vec_id").cast("long").alias("id")).count()
    duplicate_ids = LookupTable(id_counts_df.where("count > 1").drop("count"), "id")
    if not duplicate_ids.measured["rows"]:
        return rows
    return duplicate_ids.join(rows, "left_anti").union(
        duplicate_ids.join(rows, "left_semi").distinct()
    )


def _rescale_vectors(block: pa.RecordBatch) -> np.ndarray:
    """Return the vectors as doubles, each scaled by a power of two so squaring cannot overflow."""
    vectors = to_matrix(block["vector"]).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _units(block: pa.RecordBatch) -> np.ndarray:
    vectors = _rescale_vectors(block)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _recall_by_probes(
    rows: DataFrame, router: PartitionRouter, queries: pa.RecordBatch, k: int
) -> np.ndarray:
    """Return recall against a brute-force search for each probe count, starting at one."""
    num_partitions = len(router.biases)

    def search_brute_force(block):
        query_idx, candidate_idx, scores = _Candidates(block, k).nearest(queries)
        probe_ranks = router.routes(_units(queries)).argsort(axis=1)
        yield {
            "query": query_idx,
            "vec_id": block["id"].take(candidate_idx),
            "score": scores,
            "turn": probe_ranks[query_idx, router.homes(_units(block))[candidate_idx]],
        }

    cumulative_hits = np.zeros(num_partitions)
    if queries.num_rows:
        pairs_df = map_blocks(
            rows, search_brute_force, "query long, vec_id long, score double, turn long"
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        )
        ground_truth = (
            pairs_df.withColumn("place", rank)
            .where(f"place <= {k}")
            .select("turn")
            .toArrow()
        )
        cumulative_hits = np.bincount(
            ground_truth["turn"].to_numpy(), minlength=num_partitions
        ).cumsum()
    return (
        cumulative_hits / cumulative_hits[-1]
        if cumulative_hits[-1]
        else np.arange(1, num_partitions + 1) / num_partitions
    )


def _search_tiles(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Search each tile. The input must be sorted by tile, with indexed rows before queries."""
    loaded_tile_id, tile = None, None
    for (tile_id, is_query), slices in groupby(
        _split_batches_by_tile(batches), key=itemgetter(0)
    ):
        if not is_query:
            loaded_tile_id, tile = tile_id, _Tile(
                pa.concat_batches([rows for _, rows in slices]), k
            )
        elif tile_id == loaded_tile_id:
            yield from chain.from_iterable(
                tile.answers(queries) for _, queries in slices
            )


def _split_batches_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Yield ``((tile, is_query), slice)`` for each run of rows in a batch that share that key."""
    for batch in batches:
        group_keys = batch["tile"].to_numpy() * 2 + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(group_keys)) + 1, len(group_keys)]
        ):
            yield divmod(int(group_keys[start]), 2), batch[start:end]


class _Tile:
    """A few partitions, or one shard of a large one. Queries only search partitions they probe."""

    def __init__(self, rows: pa.RecordBatch, k: int):
        partition_ids = rows["routes"].flatten().to_numpy()
        self._parts = {
            p: _Candidates(rows.filter(partition_ids == p), k)
            for p in np.unique(partition_ids)
        }
        self._k = k

    def answers(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield ``(query_id, vec_id, score)`` for each query's top ``k`` ids across the tile."""
        batch_size = max(_PAIRS_AT_ONCE // (self._k * len(self._parts)), 1)
        for block in (
            queries[start : start + batch_size]
            for start in range(0, len(queries), batch_size)
        ):
            routes, vectors = block["routes"], block.select(["id", "vector"])
            probed_partitions = routes.flatten().to_numpy()
            query_idx = np.arange(len(block)).repeat(routes.value_lengths())
            result_batches = [
                pairs
                for partition, candidates in self._parts.items()
                for pairs in candidates.answers(
                    vectors.take(query_idx[probed_partitions == partition])
                )
            ]
            if result_batches:
                yield from self._merge(
                    pa.Table.from_batches(result_batches)
                ).to_batches()

    def _merge(self, pairs: pa.Table) -> pa.Table:
        grouped = pairs.group_by(["query_id", "vec_id"], use_threads=False)
        deduped = grouped.aggregate([("score", "max")]).rename_columns(
            {"score_max": "score"}
        )
        ranked = deduped.sort_by(_NEAREST_FIRST)
        query_ids = ranked["query_id"].to_numpy()
        return ranked.filter(
            np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < self._k
        )


class _Candidates:
    """A set of indexed vectors, preprocessed for scoring against queries.

    Rounding in a matrix product varies by position, so it is only used to shortlist candidates.
    These are then rescored pair by pair in double precision, so identical vectors tie exactly.
    """

    def __init__(self, rows: pa.RecordBatch, k: int):
        self._ids = rows["id"].to_numpy()
        self._vectors = _rescale_vectors(rows)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._units = (self._vectors / self._norms[:, None]).astype(np.float32)
        self._slack = 2 * (self._units.shape[1] + 2) * np.finfo(np.float32).eps
        num_duplicate_ids = len(self._ids) - len(np.unique(self._ids))
        self._depth = min(k + num_duplicate_ids, len(self._ids))

    def answers(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield ``(query_id, vec_id, score)``, processing the queries in bounded batches."""
        batch_size = max(_COSINES_AT_ONCE // len(self._ids), 1)
        for block in (
            queries[start : start + batch_size]
            for start in range(0, len(queries), batch_size)
        ):
            query_idx, candidate_idx, scores = self.nearest(block)
            columns = [block["id"].take(query_idx), self._ids[candidate_idx], scores]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def nearest(
        self, queries: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, candidate indices and cosine similarities of the best matches.

        The matches cover each query's top ``k`` distinct ids, excluding its own.
        """
        vectors = _rescale_vectors(queries)
        norms = np.linalg.norm(vectors, axis=1)
        approx_scores = (vectors / norms[:, None]).astype(np.float32) @ self._units.T
        approx_scores[queries["id"].to_numpy()[:, None] == self._ids] = -np.inf
        threshold = np.partition(approx_scores, -self._depth, axis=1)[:, [-self._depth]]
        query_idx, candidate_idx = np.nonzero(
            approx_scores >= np.maximum(threshold, -1) - self._slack
        )

        chunks = np.array_split(
            np.arange(len(candidate_idx)), 1 + len(candidate_idx) // BLOCK_ROWS
        )
        dot_products = [
            (vectors[query_idx[chunk]] * self._vectors[candidate_idx[chunk]]).sum(
                axis=1
            )
            for chunk in chunks
        ]
        scores = np.concatenate(dot_products) / (
            norms[query_idx] * self._norms[candidate_idx]
        )
        order = np.lexsort((self._ids[candidate_idx], -scores, query_idx))
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < self._depth
        ]
        return query_idx[top_idx], candidate_idx[top_idx], scores[top_idx]


def _top_k_per_query(pairs_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        pairs_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )
