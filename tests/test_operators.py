"""Test relational operators against brute-force results on skewed and edge-case inputs."""

import math
import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from genelean.operators import distribution, graphs, ordered
from genelean.operators.bootstrap import bootstrap_means
from genelean.operators.comparison import welch_t_one_vs_rest, with_q_values
from genelean.operators.joins import LookupTable, lookup
from genelean.operators.quantiles import order_statistics, quantile_position
from genelean.operators.sampling import sample_exactly
from genelean.session import BROADCAST_BYTES_KEY
from tests.helpers import assert_same_rows, physical_plan, settings, collect_tuples


def largest_partition_share(df):
    sizes = [row[1] for row in collect_tuples(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(frame, as_if_large, how):
    keys = ["hot"] * 300 + [None] * 200 + ["unknown"] * 100 + ["a", "b", "c"]
    fact_df = frame("key string, n int", [(key, n % 7) for n, key in enumerate(keys)])
    labels = [("a", None), (None, "z"), *(("hot", str(n)) for n in range(40))]
    labels += [("b", "copy")] * 90
    lookup_df = frame("key string, label string", labels)
    assert_same_rows(
        lookup(fact_df, lookup_df, "key", how), fact_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot", ["1", "NULL"])
def test_salting_spreads_duplicate_hot_key_rows(spark, frame, as_if_large, hot):
    fact_df = spark.range(6000, numPartitions=60).selectExpr(
        f"if(id % 10 = 0, id, {hot}) AS key"
    )
    joined_df = lookup(fact_df, frame("key bigint, label string", [(1, "hot")]), "key")
    assert largest_partition_share(joined_df) < 0.6


def test_large_anti_join_shuffles_only_candidate_matches(spark, monkeypatch):
    fact_df = spark.range(20_000).selectExpr("nullif(int(id), 1) AS key")
    lookup_df = spark.range(0, 20_000, 20).toDF("key")
    shuffled_counts = []
    original_join = LookupTable._shuffled_join

    def spy_join(self, df, *args):
        shuffled_counts.append(df.count())
        return original_join(self, df, *args)

    monkeypatch.setattr(LookupTable, "_shuffled_join", spy_join)
    with settings(spark, {BROADCAST_BYTES_KEY: "5000"}):
        assert_same_rows(
            lookup(fact_df, lookup_df, "key", "left_anti"),
            fact_df.join(lookup_df, "key", "anti"),
        )
    assert 1000 <= shuffled_counts[0] < 1300


def test_lookup_is_broadcast_only_within_size_threshold(spark, frame):
    schema = "key int, words array<string>, more struct<text: string>"
    with settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        assert LookupTable(
            frame(schema, [(1, ["a"], {"text": "b"}), (2, None, None)]), "key"
        ).is_small
        for row in [(1, ["a" * 600] * 2, None), (1, None, {"text": "b" * 1001})]:
            plan = physical_plan(
                lookup(frame("key int", [(1,)]), frame(schema, [row]), "key")
            )
            assert "Broadcast" not in plan


def test_window_functions_span_slices_of_split_group(frame, as_if_large):
    rng = random.Random(1)
    rows = [
        (key, n, rng.randrange(50))
        for n, key in enumerate([None] * 150 + ["hot"] * 300 + ["z"])
    ]
    groups = [list(group) for _, group in groupby(rows, key=lambda row: row[0])]
    df = frame("key string, n int, x bigint", rng.sample(rows, len(rows)))

    def build_expected(window_fn):
        return [
            (*row, *window_values)
            for group in groups
            for row, window_values in zip(group, window_fn([r[2] for r in group]))
        ]

    sums_df = ordered.with_running_sums(df, ["key"], ["n"], ["x"])
    assert_same_rows(
        sums_df, build_expected(lambda xs: [(acc, sum(xs)) for acc in accumulate(xs)])
    )
    min_df = ordered.with_running_min(df, ["key"], ["n"], "x")
    assert_same_rows(min_df, build_expected(lambda xs: zip(accumulate(xs, min))))
    lag_df = ordered.with_lag(df, ["key"], ["n"], ["x"])
    assert_same_rows(lag_df, build_expected(lambda xs: zip([None, *xs])))


def test_order_statistics_are_exact_for_any_distribution(frame, as_if_large):
    rng = np.random.default_rng(2)
    groups = {
        "one": [3.0],
        "small": [1.0, 2.0, 2.0, 7.5],
        "normal": rng.normal(size=1001),
        "constant": [0.1] * 100,
        "mostly tied": [-1.0] * 300 + list(rng.normal(size=100)),
        "signed zeros": [0.0, -0.0] * 40,
        "needle": [1e300, -1e300, *(1 + rng.random(200) * 1e-12)],
        "wider than a double": [1.7e308, -1.7e308, *rng.normal(size=60)],
        "denormal": [0.0, 5e-324] * 30 + [0.0],
    }
    df = frame(
        "key string, x double", [(key, x) for key, xs in groups.items() for x in xs]
    )
    quantiles = [0.25, 0.5, 0.9]
    result = order_statistics(
        df,
        ["key"],
        "x",
        {f"q{i}": quantile_position(p) for i, p in enumerate(quantiles)},
    )
    expected = [
        (key, len(xs), *np.quantile(xs, quantiles)) for key, xs in groups.items()
    ]
    assert_same_rows(result, expected, rel_tol=1e-14, abs_tol=0)


@pytest.mark.parametrize(
    "values",
    [
        [3.0],
        [0.0, -0.0, 5e-324, -5e-324] * 30 + [1.0],
        [1.7e308, -1.7e308, *(1 + np.arange(200) * 1e-14)],
        [sign * 2.0**power for sign in (-1, 1) for power in range(-1070, 1020, 7)],
    ],
)
def test_global_order_statistics_are_exact_at_any_magnitude(frame, as_if_large, values):
    quantiles = [0.25, 0.5, 0.9]
    positions = {f"q{i}": quantile_position(p) for i, p in enumerate(quantiles)}
    result = order_statistics(frame("x double", zip(values)), [], "x", positions)
    assert_same_rows(
        result,
        [(len(values), *np.quantile(values, quantiles))],
        rel_tol=1e-12,
        abs_tol=0,
    )


@pytest.mark.parametrize("bins", [None, 7])
def test_histogram_matches_numpy(frame, bins):
    values = np.append(np.random.default_rng(3).normal(size=2000), 9.0)
    counts, edges = np.histogram(values, bins or "auto")
    result = distribution.histogram(frame("x double", zip(values)), "x", bins)
    assert_same_rows(result, zip(range(len(counts)), edges, edges[1:], counts))


def test_constant_values_yield_single_bin_and_empty_density(frame):
    df = frame("x double", [(0.1,)] * 3)
    assert collect_tuples(distribution.histogram(df, "x")) == [(0, 0.1, 0.1, 3)]
    assert distribution.estimate_kernel_density(df, [], "x").isEmpty()


def test_kernel_density_is_accurate_in_low_density_regions(frame):
    values = np.append(np.random.default_rng(4).normal(size=3000), 18.0)
    grid = np.linspace(values.min(), 18, 200)
    h = values.std(ddof=1) * len(values) ** -0.2
    expected = (
        np.exp(-(((grid[:, None] - values) / h) ** 2) / 2).mean(axis=1)
        / h
        / math.tau**0.5
    )
    result = distribution.estimate_kernel_density(
        frame("x double", zip(values)), [], "x"
    )
    assert expected.min() < 1e-200
    assert_same_rows(result, zip(range(200), grid, expected), rel_tol=1e-8, abs_tol=0)


def test_sampling_is_reproducible_and_unbiased_with_duplicates(frame):
    rows = [
        row for n in range(6000) for row in (("copy", 0), ("pair", n // 2), (None, n))
    ]
    df = frame("kind string, n int", rows)
    sample = collect_tuples(sample_exactly(df, 3000, seed=1))
    assert len(sample) == 3000 and Counter(sample) <= Counter(rows)
    assert all(
        900 < count < 1100 for count in Counter(kind for kind, _ in sample).values()
    )
    assert_same_rows(sample_exactly(df.repartition(7), 3000, seed=1), sample)
    assert Counter(collect_tuples(sample_exactly(df, 3000, seed=2))) != Counter(sample)
    assert sample_exactly(df, 17_999, seed=1).count() == 17_999


def test_parquet_sampling_is_unbiased_without_shuffle(spark, tmp_path):
    spark.range(20_000).selectExpr("if(id % 2 = 0, 0, id) AS n").write.parquet(
        f"{tmp_path}/rows"
    )
    parquet_df = spark.read.parquet(f"{tmp_path}/rows").where("n >= 0")
    sample = sample_exactly(parquet_df, 2000, seed=1)
    assert "Exchange" not in physical_plan(sample)
    counts = Counter(collect_tuples(sample))
    assert (
        counts.total() == 2000
        and 900 < counts.pop((0,)) < 1100
        and set(counts.values()) == {1}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_same_rows(sample_exactly(parquet_df, 2000, seed=1), sample)


def test_welch_t_skips_zero_variance_and_undersized_comparisons(frame):
    samples = {"flat": ([0.1] * 3, [0.1] * 4), "split": ([-1.0] * 3, [0.3] * 4)}
    samples |= {
        "nearly": ([-1.0] * 3, [0.5, 0.5, 0.5001]),
        "few": ([1.0, 2.0], [1.0, 2.0, 3.0]),
    }
    rows = [
        (key, groups, x)
        for key, sample_pair in samples.items()
        for groups, xs in zip((["p"], []), sample_pair)
        for x in xs
    ]
    result = welch_t_one_vs_rest(
        frame("key string, parts array<string>, x double", rows), "key", "parts", "x"
    )
    assert_same_rows(
        result, [("nearly", "p", 3, 3, -1.0, 1.5001 / 3, -45001.0, 2.0)], rel_tol=1e-6
    )


@pytest.mark.parametrize("inside", [[1e17, 0.0, 1.0], [1e17] * 3])
def test_extreme_in_group_value_does_not_affect_out_group_statistics(frame, inside):
    rows = [("g", ["p"], x) for x in inside] + [
        ("g", [], x) for x in (-1.0, -1.05, -1.1)
    ]
    df = frame("key string, parts array<string>, x double", rows)
    result = welch_t_one_vs_rest(df, "key", "parts", "x").first()
    assert result.out_avg == pytest.approx(-1.05, rel=1e-12)
    std_error = math.sqrt((np.var(inside, ddof=1) + 0.05**2) / 3)
    assert result.t_value == pytest.approx((np.mean(inside) + 1.05) / std_error)


def test_tied_p_values_get_same_q_value(frame, as_if_large):
    df = frame(
        "n int, p_value double", enumerate([0.01] * 50 + [0.02] * 10 + [0.9] * 40)
    )
    result = with_q_values(df, ["n"]).drop("n").distinct()
    assert_same_rows(result, [(0.01, 0.02), (0.02, 0.02 * 100 / 60), (0.9, 0.9)])


def test_sharded_bootstrap_matches_normal_confidence_interval(frame, as_if_large):
    values = np.random.default_rng(5).normal(size=2500)
    df = frame(
        "key string, n int, x double", [("hot", n, x) for n, x in enumerate(values)]
    )
    ((_, count, mean, low, high),) = collect_tuples(
        bootstrap_means(df, "key", "x", 1000, 20, seed=1)
    )
    assert (count, mean) == (2500, pytest.approx(values.mean()))
    assert (mean - low, high - mean) == pytest.approx((1.96 / 50, 1.96 / 50), rel=0.15)


def test_bootstrap_interval_does_not_depend_on_sharding(frame, request):
    df = frame(
        "key string, n int, x double", [("hot", n, math.sqrt(n)) for n in range(500)]
    )
    unsharded = collect_tuples(bootstrap_means(df, "key", "x", 250, 20, seed=1))
    request.getfixturevalue("as_if_large")
    assert_same_rows(bootstrap_means(df, "key", "x", 250, 20, seed=1), unsharded)


def test_connected_components_of_long_chain_and_star(frame):
    chain = random.Random(6).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(900, 950)),
        (501, 500),
    ]
    result = graphs.connected_components(frame("node int, neighbor int", edges))
    component_ids = {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys([999, *range(900, 950)], 900),
    }
    assert dict(collect_tuples(result)) == {**component_ids, 500: 500, 501: 500}


def test_page_rank_is_accurate_on_slow_converging_star_graph(frame):
    result = graphs.page_rank(
        frame("node int, neighbor int", [(0, leaf) for leaf in range(1, 100)])
    )
    hub_rank = (1 + 0.85 * 99) / 1.85 / 100
    expected = [
        (0, 99, hub_rank),
        *((leaf, 1, (1 - hub_rank) / 99) for leaf in range(1, 100)),
    ]
    assert_same_rows(result, expected, rel_tol=1e-8)
