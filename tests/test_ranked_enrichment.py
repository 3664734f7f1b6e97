"""Test ranked pathway enrichment: label sampling, p-values on synthetic data and shuffle size."""

import numpy as np
import pandas as pd
import pytest

from genelean.analysis import ranked_enrichment
from genelean.analysis.ranked_enrichment import (
    _sample_label_counts,
    ranked_pathway_enrichment,
)
from tests.helpers import (
    assert_same_rows,
    spy_on_map_groups,
    to_pandas,
    collect_tuples,
)


def test_sampled_label_counts_match_global_permutation_distribution():
    totals = np.array([30, 10, 0, 20])
    set_sizes = np.array([25, 0, 5, 18, 12])
    counts = np.array(
        [
            [_sample_label_counts(totals, set_sizes, n, [seed]) for n in range(5)]
            for seed in range(400)
        ]
    )
    assert (counts.sum(axis=1) == totals).all() and (
        counts.sum(axis=2) == set_sizes
    ).all()
    np.testing.assert_allclose(
        counts.mean(axis=0), np.outer(set_sizes, totals) / 60, atol=0.3
    )
    assert counts[:, 0, 0].var() == pytest.approx(25 / 4 * 35 / 59, rel=0.2)


@pytest.fixture
def planted(frame):
    """Build 60 models in 3 lineages with 30 pathways; only lineage L0 depends on pathway P0."""
    rng = np.random.default_rng(1)
    # Genes within a pathway are correlated, so a gene-permutation test would give false positives.
    scores = rng.normal(size=(60, 300)) + np.repeat(
        rng.normal(size=(60, 30)), 10, axis=1
    )
    scores[::3, :10] -= 4
    effects = [
        (str(m), "", str(g), x) for (m, g), x in pd.DataFrame(scores).stack().items()
    ]
    return (
        frame("gene_effects", effects),
        frame("model_metadata", [(str(m), "", f"L{m % 3}") for m in range(60)]),
        frame(
            "gene_annotations",
            [(str(g), "", [], "", None, [f"P{g // 10}"]) for g in range(300)],
        ),
    )


def test_detects_enriched_pathway_with_calibrated_null_p_values(planted, request):
    result = to_pandas(ranked_pathway_enrichment(*planted))
    top_hit = result.sort_values("enrichment_score").iloc[-1]
    assert (top_hit.lineage, top_hit.pathway, top_hit.leading_genes) == ("L0", "P0", 10)
    assert top_hit.p_value < 1 / 200 and top_hit.normalized_score > 2
    null_p_values = result[result.pathway != "P0"].p_value
    assert 0.4 < null_p_values.mean() < 0.65 and (null_p_values <= 0.05).mean() < 0.12

    request.getfixturevalue("as_if_large")
    assert_same_rows(
        ranked_pathway_enrichment(*planted),
        result.itertuples(index=False),
        abs_tol=1e-7,
    )


def test_small_panel_labels_are_not_replicated_to_every_stripe(frame, monkeypatch):
    rng = np.random.default_rng(2)
    screens = [range(400)] * 12 + [range(0, 400, 21)] * 200
    effects = [
        (str(m), "", str(g), rng.normal())
        for m, genes in enumerate(screens)
        for g in genes
    ]
    tables = (
        frame("gene_effects", effects),
        frame("model_metadata", [(str(m), "", f"L{m % 2}") for m in range(212)]),
        frame(
            "gene_annotations",
            [(str(g), "", [], "", None, [f"P{g % 9}"]) for g in range(400)],
        ),
    )
    expected = collect_tuples(
        ranked_pathway_enrichment(*tables, permutations=19, further_permutations=0)
    )

    monkeypatch.setattr(ranked_enrichment, "_SUMS_PER_TASK", 20 * 3 * 20)
    calls = spy_on_map_groups(monkeypatch, ranked_enrichment)
    result = ranked_pathway_enrichment(*tables, permutations=19, further_permutations=0)
    assert len(expected) == 2 * 9
    assert_same_rows(result, expected)
    (shuffled_df,) = (df for df, keys, _ in calls if "stripe" in keys)
    assert shuffled_df.count() == 12 * 20 + 200


def test_shuffles_at_most_five_bytes_per_gene_lineage_and_permutation(
    planted, monkeypatch
):
    calls = spy_on_map_groups(monkeypatch, ranked_enrichment)
    ranked_pathway_enrichment(*planted, permutations=19, further_permutations=0)
    (shuffled_df,) = (
        df.drop("filled") for df, keys, _ in calls if keys == ["labelling"]
    )
    num_bytes = sum(
        len(value)
        for row in collect_tuples(shuffled_df)
        for value in row
        if isinstance(value, bytes)
    )
    assert 0 < num_bytes <= 5 * 300 * 3 * 20


@pytest.mark.parametrize(
    "numbers", [[], [0, 0], [-1, 0, 256, 2**31, -(2**40), 2**62, 0]]
)
def test_integer_packing_round_trips(numbers):
    packed = ranked_enrichment._pack_integers(np.array(numbers, float))
    assert ranked_enrichment._unpack_integers(packed, len(numbers)).tolist() == numbers
