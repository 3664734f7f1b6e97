"""Tests for learned index recall against brute-force search, and for partition balance."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from genelean.llm import plans, vector_search
from genelean.llm.partition_router import balanced_partition, neighbor_graph
from genelean.llm.vector_search import VectorIndex, draw_rows, assign_tiles
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.samples import with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_unit_vectors(num_vectors, num_clusters, seed):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(num_clusters, 16))[np.arange(num_vectors) % num_clusters]
    points += 0.3 * rng.normal(size=points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def check_and_measure_recall(result_df, rows):
    """Check top-5 ranks and scores for query IDs divisible by 50 and return recall@5."""
    ids, vectors = (np.array(column) for column in zip(*sorted(rows)))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results = np.array(sorted(collect_tuples(result_df))).reshape(-1, 5, 4)
    hits = []
    for idx, top_k in zip(np.flatnonzero(ids % 50 == 0), results, strict=True):
        cosines = np.where(
            ids == ids[idx], -2, (unit_vectors * unit_vectors[idx]).sum(axis=1)
        )
        assert top_k[:, :2].tolist() == [[ids[idx], rank] for rank in range(1, 6)]
        assert (np.diff(top_k[:, 3]) <= 0).all()
        np.testing.assert_allclose(
            top_k[:, 3], cosines[np.searchsorted(ids, top_k[:, 2])], atol=1e-14
        )
        hits += list(np.isin(top_k[:, 2], ids[np.argsort(-cosines, kind="stable")[:5]]))
    return np.mean(hits)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_corpus_embeddings(spark, data_root, scale):
    data_dir = str(data_root / scale)
    rows = collect_tuples(
        plans.corpus_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    assert (
        check_and_measure_recall(plans.nearest_embeddings(spark, data_dir), rows) >= 0.9
    )


def test_clustered_vectors_need_few_probes_even_in_split_partitions(frame, monkeypatch):
    monkeypatch.setattr(vector_search, "_TILE_VALUES", 40 * 16)
    rows = list(enumerate(make_clustered_unit_vectors(6000, 37, seed=1).tolist()))
    vectors_df = frame(EMBEDDINGS_SCHEMA, rows)
    index = VectorIndex.build(vectors_df, k=5, sample_rows=2000)
    assert index.sizes.sum() == 6000 and index.probes <= len(index.sizes) / 8
    assert (
        check_and_measure_recall(
            index.search(vectors_df.where("vec_id % 50 = 0")), rows
        )
        >= 0.95
    )


@pytest.mark.parametrize("different_rows", [5000, 3])
def test_scan_prefilter_does_not_change_sample(spark, different_rows):
    df = spark.range(5000).selectExpr(
        f"id % {different_rows} AS id", "array(1D) AS vector"
    )
    expected_df = df.orderBy(xxhash64("id", "vector", lit(7))).limit(20)
    assert (
        draw_rows(df, 5000, 20, seed=7).to_pylist() == expected_df.toArrow().to_pylist()
    )


def test_assign_tiles_packs_small_partitions_and_splits_large_ones():
    sizes = np.array([4, 6, 1, 25, 0, 10, 3])
    first_tiles, tile_counts = assign_tiles(sizes, capacity=10, tasks=1)
    assert (first_tiles.tolist(), tile_counts.tolist()) == (
        [0, 0, 1, 2, 5, 5, 6],
        [1, 1, 1, 3, 1, 1, 1],
    )
    first_tiles, _ = assign_tiles(np.full(6, 5), capacity=100, tasks=3)
    assert first_tiles.tolist() == [0, 0, 1, 1, 2, 2]


def test_tile_size_does_not_change_neighbors(frame, monkeypatch):
    unit_vectors = make_clustered_unit_vectors(1500, 200, seed=5).tolist()
    vectors_df = frame(
        EMBEDDINGS_SCHEMA, [(i % 1000, vec) for i, vec in enumerate(unit_vectors)]
    )
    index = VectorIndex.build(vectors_df, k=5, target_recall=0.8)
    shared_tile_results = sorted(collect_tuples(index.search(vectors_df)))
    monkeypatch.setattr(vector_search, "_TILE_VALUES", 20 * 16)
    assert sorted(collect_tuples(index.search(vectors_df))) == shared_tile_results
    assert len(shared_tile_results) == 1000 * 5


def test_search_returns_k_neighbors_when_partition_is_smaller_than_k(frame):
    vectors_df = frame(
        EMBEDDINGS_SCHEMA,
        enumerate(make_clustered_unit_vectors(300, 7, seed=4).tolist()),
    )
    index = VectorIndex.build(vectors_df, k=30, target_recall=0)
    assert index.probes == 1 and index.sizes.min() < 30
    assert index.search(vectors_df).count() == 300 * 30


def test_search_breaks_ties_by_smallest_id(frame):
    unit_vectors = make_clustered_unit_vectors(900, 9, seed=2)
    unit_vectors[::3] = unit_vectors[0]
    vectors_df = frame(EMBEDDINGS_SCHEMA, enumerate(unit_vectors.tolist()))
    result_df = VectorIndex.build(vectors_df, k=5).search(
        vectors_df.where("vec_id IN (0, 600)")
    )
    assert [row[2] for row in sorted(collect_tuples(result_df))] == [
        3,
        6,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]


def test_index_deduplicates_heavily_repeated_row(frame):
    rows = list(enumerate(make_clustered_unit_vectors(600, 6, seed=3).tolist()))
    vectors_df = frame(EMBEDDINGS_SCHEMA, rows + rows[:1] * 300)
    index = VectorIndex.build(vectors_df, k=5)
    assert index.sizes.sum() == len(rows)
    assert (
        check_and_measure_recall(
            index.search(vectors_df.where("vec_id % 50 = 0")), rows
        )
        >= 0.9
    )


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [3e-300, 4e-300]),
        (2, [3e-300, 4e-300]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 50)]
    vectors_df = with_clashing_columns(frame(EMBEDDINGS_SCHEMA, rows))
    result_df = VectorIndex.build(vectors_df, k=5).search(
        vectors_df.where("vec_id % 50 = 0")
    )
    assert_same_rows(result_df, [(0, 1, 2, 0.6), (0, 2, 1, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_empty_result_without_candidates(frame, rows):
    result_df = VectorIndex.build(frame(EMBEDDINGS_SCHEMA, rows), k=5).search(
        frame(EMBEDDINGS_SCHEMA, rows)
    )
    assert result_df.collect() == []
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]


def test_graph_partitions_are_balanced_and_preserve_clusters():
    graph = neighbor_graph(make_clustered_unit_vectors(1200, 12, seed=3))
    labels = balanced_partition(graph, 6, np.random.default_rng(0))
    assert 190 <= np.bincount(labels).min() and np.bincount(labels).max() <= 210
    assert (labels[graph] == labels[:, None]).mean() > 0.9
