"""Check statistical plans that SQL cannot express against brute-force NumPy and pandas results."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from genelean.analysis import exploration
from genelean.plans.sql_parts import LINEAGES_CTE
from genelean.sources.tables import load
from tests.helpers import (
    PLANS,
    assert_same_rows,
    load_cell_matrix,
    load_control_classes,
    load_model_lineages,
    to_pandas,
    run_sql,
    collect_tuples,
)

QUADRATURE = np.polynomial.legendre.leggauss(600)


def load_finite_scores(data_dir):
    sql = f"""WITH {LINEAGES_CTE} FROM gene_effects LEFT JOIN lineages USING (model_id)
              WHERE isfinite(dependency_score)"""
    return run_sql(sql, data_dir).to_pandas().fillna({"lineage": "none"})


def student_tail(t, dof):
    """Return the two-sided Student's t p-value by quadrature, using t = sqrt(dof) / tan(angle)."""
    max_angle = math.atan2(math.sqrt(dof), abs(t))
    nodes, weights = QUADRATURE
    area = max_angle / 2 * weights @ np.sin((nodes + 1) * max_angle / 2) ** (dof - 1)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.pi**0.5
    return 2 * area * scale


def test_lineage_selective_genes(spark, data_dir):
    cells = load_cell_matrix(data_dir)
    lineage = cells.index.map(load_model_lineages(data_dir))
    t_tests = []
    for name in lineage.dropna().unique():
        groups = cells[lineage == name], cells[lineage.notna() & (lineage != name)]
        stats = [
            [g.count(), g.mean(), g.var() / g.count(), g.max() > g.min()]
            for g in groups
        ]
        for gene, n, a, v, varies, m, b, w, rest_varies in zip(
            cells, *stats[0], *stats[1]
        ):
            if min(n, m) >= 3 and (varies or rest_varies):
                t = (a - b) / math.sqrt(v + w)
                p = student_tail(t, (v + w) ** 2 / (v**2 / (n - 1) + w**2 / (m - 1)))
                t_tests.append((name, gene, n, m, a, b, t, p if p >= 1e-300 else 0.0))
    t_tests.sort(key=lambda row: -row[-1])
    adjusted = [
        row[-1] * len(t_tests) / (len(t_tests) - i) for i, row in enumerate(t_tests)
    ]
    expected = [
        (*row, min(q, 1.0)) for row, q in zip(t_tests, np.minimum.accumulate(adjusted))
    ]
    assert_same_rows(
        PLANS["lineage_selective_genes"](spark, data_dir), expected, rel_tol=1e-7
    )


def test_greedy_target_panel(spark, data_dir):
    cells = load_cell_matrix(data_dir)
    coverage = (cells <= -1).loc[:, (cells <= -1).sum() * 2 <= cells.count()]
    expected, covered_count = [], 0
    while len(expected) < 10 and coverage.any(axis=None):
        gains = coverage.sum()
        covered_count += gains.max()
        expected.append((len(expected) + 1, gains.idxmax(), gains.max(), covered_count))
        coverage = coverage[~coverage[gains.idxmax()]]
    assert_same_rows(PLANS["greedy_target_panel"](spark, data_dir), expected)


def test_mutation_effect_regression(spark, data_dir):
    calls = run_sql(
        "FROM mutation_calls WHERE sample_kind = 'model'", data_dir
    ).to_pandas()
    damaging = calls[calls.variant_class.notna() & (calls.variant_class != "silent")]
    carriers = damaging.groupby("gene_symbol").sample_id.agg(set)
    carriers = carriers[carriers.map(len) * 20 >= calls.sample_id.nunique()]
    cells = load_cell_matrix(data_dir)
    cells = cells[cells.index.isin(calls.sample_id)]
    features = np.array([cells.index.isin(models) for models in carriers], float).T
    expected = []
    for gene, column in cells.loc[:, cells.count() >= 20].items():
        x, y = features[column.notna()], column.dropna().to_numpy()
        centred = x - x.mean(axis=0)
        slopes = np.linalg.solve(
            centred.T @ centred + np.eye(len(carriers)), centred.T @ y
        )
        intercept = y.mean() - x.mean(axis=0) @ slopes
        expected += [
            (gene, name, len(y), intercept, b)
            for name, b in zip(carriers.index, slopes)
        ]
    result = collect_tuples(PLANS["mutation_effect_regression"](spark, data_dir))
    assert_same_rows(result, expected, abs_tol=1e-10)
    assert all(row[-1] == 0 for row in result if row[1] == "EVERY")


def test_additive_effects_satisfy_normal_equations(spark, data_dir):
    cells = load_cell_matrix(data_dir)
    cells -= cells.stack().mean()
    result = to_pandas(PLANS["additive_score_effects"](spark, data_dir))
    by_kind = {
        kind: rows.set_index("entity_id")
        for kind, rows in result.groupby("entity_kind")
    }
    for kind, other_kind, matrix in (
        ("model", "gene", cells),
        ("gene", "model", cells.T),
    ):
        actual = by_kind[kind].sort_index()
        assert list(actual.index) == list(matrix.index)
        assert list(actual.cell_count) == list(matrix.count(axis=1))
        expected = (matrix - by_kind[other_kind].effect).sum(axis=1) / (
            matrix.count(axis=1) + 1
        )
        np.testing.assert_allclose(actual.effect, expected, atol=1e-5)


def test_dependency_probability(spark, data_dir):
    cells = load_cell_matrix(data_dir)
    classes = cells.columns.map(load_control_classes(data_dir))
    result = dict(
        iter(
            to_pandas(PLANS["dependency_probability"](spark, data_dir)).groupby(
                "model_id"
            )
        )
    )
    grid = np.linspace(0.01, 0.99, 1961)[:, None]
    calibrated_models = set()
    for model, row in cells.iterrows():
        low, high = (
            row[classes == name].dropna() for name in ("essential", "nonessential")
        )
        if min(len(low), len(high)) < 5 or low.mean() >= high.mean():
            continue
        calibrated_models.add(model)
        sum_squares = ((low - low.mean()) ** 2).sum() + (
            (high - high.mean()) ** 2
        ).sum()
        variance = sum_squares / (len(low) + len(high) - 2)
        x = row.dropna().to_numpy()
        ratio = np.exp(
            ((x - high.mean()) ** 2 - (x - low.mean()) ** 2) / (2 * variance)
        )
        actual = result[model].sort_values("gene_symbol")
        (weight,) = set(actual.essential_weight)
        assert weight == pytest.approx(
            grid[np.log(grid * ratio + 1 - grid).sum(1).argmax(), 0], abs=5e-4
        )
        np.testing.assert_allclose(actual.cell_score, x, atol=1e-12)
        np.testing.assert_allclose(
            actual.probability, weight * ratio / (weight * ratio + 1 - weight)
        )
    assert calibrated_models and calibrated_models == set(result)


def test_bootstrap_intervals_are_close_to_reference_quantiles(spark, data_dir):
    cells = load_cell_matrix(data_dir)
    cells = cells.loc[:, cells.count() >= 20]
    result = sorted(collect_tuples(PLANS["bootstrap_gene_means"](spark, data_dir)))
    assert_same_rows(
        [row[:3] for row in result], zip(cells, cells.count(), cells.mean())
    )
    rng = np.random.default_rng(0)
    within_tolerance = []
    for gene, count, _, low, high in result:
        values = cells[gene].dropna().to_numpy()
        assert values.min() - 1e-12 <= low <= high <= values.max() + 1e-12
        expected = np.quantile(
            rng.choice(values, (3000, count)).mean(axis=1), [0.025, 0.975]
        )
        within_tolerance.append(
            np.abs(expected - [low, high]).max()
            <= 0.6 * values.std(ddof=1) / count**0.5 + 1e-12
        )
    assert np.mean(within_tolerance) >= 0.9


def test_approximate_quantiles_are_observed_scores_within_rank_tolerance(
    spark, data_dir
):
    scores = (
        load_finite_scores(data_dir).groupby("gene_symbol").dependency_score.agg(sorted)
    )
    result = sorted(collect_tuples(PLANS["approx_gene_quantiles"](spark, data_dir)))
    assert [row[:2] for row in result] == list(scores.map(len).items())
    for gene, n, *quantiles in result:
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(scores[gene])
        levels = np.array([0.05, 0.25, 0.5, 0.75, 0.95])
        assert all(
            np.searchsorted(scores[gene], quantiles, "left") <= (levels + 0.01) * n + 1
        )
        assert all(
            np.searchsorted(scores[gene], quantiles, "right") >= (levels - 0.01) * n - 1
        )


def test_approximate_density_is_close_to_exact_kde(spark, data_dir):
    scores = load_finite_scores(data_dir).groupby("lineage").dependency_score
    result = to_pandas(PLANS["approx_score_density"](spark, data_dir)).fillna(
        {"lineage": "none"}
    )
    assert set(result.lineage) == {name for name, x in scores if x.nunique() > 1}
    for name, curve in result.sort_values("point_no").groupby("lineage"):
        x = scores.get_group(name).to_numpy()
        grid, h = np.linspace(x.min(), x.max(), 200), x.std(ddof=1) * len(x) ** -0.2
        kernels = np.array(
            [np.exp(-(((point - x) / h) ** 2) / 2).mean() for point in grid]
        )
        expected = kernels / h / math.tau**0.5
        np.testing.assert_allclose(curve.grid_score, grid, atol=1e-12)
        np.testing.assert_allclose(curve.density, expected, atol=0.001 * expected.max())
        assert (curve.density >= 0).all()


def test_approximate_coverage_is_close_to_exact_counts(spark, data_dir):
    scores = load_finite_scores(data_dir).dropna(subset=["model_id", "gene_symbol"])
    scores["pair"] = list(zip(scores.model_id, scores.gene_symbol))
    groups = scores.groupby("lineage")
    result = to_pandas(PLANS["approx_lineage_coverage"](spark, data_dir))
    result = result.fillna({"lineage": "none"}).set_index("lineage").sort_index()
    pd.testing.assert_series_equal(result.score_count, groups.size(), check_names=False)
    exact = groups[["model_id", "gene_symbol", "pair"]].nunique()
    np.testing.assert_allclose(
        result[["model_count", "gene_count", "pair_count"]], exact, rtol=0.03
    )


def test_duplicate_rows_do_not_change_coverage_estimates(spark, data_root):
    effects, metadata = (
        load(spark, str(data_root / "sf0.01"), name)
        for name in ("gene_effects", "model_metadata")
    )
    baseline, with_duplicates = (
        exploration.approx_lineage_coverage(df, metadata).drop("score_count")
        for df in (effects, effects.union(effects).repartition(5))
    )
    assert_same_rows(baseline, with_duplicates)


@pytest.mark.parametrize("name", ["limit_scores", "sample_scores"])
def test_plot_rows_are_subset_of_source_table(spark, data_dir, name):
    result = PLANS[name](spark, data_dir)
    condition = "isfinite(dependency_score)" if name == "sample_scores" else "true"
    sql = f"SELECT {', '.join(result.columns)} FROM gene_effects WHERE {condition}"

    def count_rows(rows):
        return Counter(
            tuple("NaN" if value != value else value for value in row) for row in rows
        )

    source = count_rows(collect_tuples(run_sql(sql, data_dir)))
    sampled = count_rows(collect_tuples(result))
    assert sampled <= source
    assert sampled.total() == min(50_000, source.total())
