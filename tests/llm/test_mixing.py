"""Tests for source mixing: target redistribution and Pareto sampling probabilities and sizes."""

from collections import Counter

import numpy as np
import pytest

from genelean.llm import plans
from genelean.llm.mixing import SourceMix, named_weights
from genelean.operators.sampling import deterministic_uniform
from tests.helpers import assert_same_rows, to_pandas, physical_plan, collect_tuples
from tests.llm.samples import document, edge_case_documents, texts_by_id


def make_sized_document(doc_id, num_words, source):
    return document(doc_id, "w " * num_words, source=source)


def summarize_by_source(allocation_df):
    groups = to_pandas(allocation_df).groupby("source", dropna=False)
    return groups.agg(
        words=("size", "sum"),
        source_size=("source_size", "max"),
        target=("target", "max"),
        taken=("taken", "sum"),
        longest=("size", "max"),
        copies=("copies", "max"),
    )


def test_sampled_source_sizes_are_close_to_targets(spark, corpus_dir):
    result = plans.mix_sources(spark, corpus_dir)
    sizes = [
        (doc_id, len(text.encode().split()))
        for doc_id, text in texts_by_id(spark, corpus_dir).items()
    ]
    assert_same_rows(result.select("doc_id", "size"), sizes)
    sources = summarize_by_source(result)
    weights = np.resize([5, 2, 1], len(sources))
    caps = 3 * sources.words.to_numpy()
    targets = sources.words.sum() * weights / weights.sum()
    while (excess := np.maximum(targets - caps, 0).sum()) > 0:
        uncapped_weights = weights * (targets < caps)
        targets = (
            np.minimum(targets, caps)
            + excess * uncapped_weights / uncapped_weights.sum()
        )
    np.testing.assert_allclose(sources.target, targets)
    assert (sources.source_size == sources.words).all() and sources.copies.max() <= 3
    assert ((sources.taken - sources.target).abs() <= sources.longest / 2).all()
    np.testing.assert_allclose(sources.taken, sources.target, rtol=0.02)


def test_sampling_continues_past_oversized_document(docs):
    rows = [make_sized_document(n, 10 if n < 100 else 3000, "web") for n in range(103)]
    mix = SourceMix(named_weights({"web": 1}), budget_share=0.05, length_bias=1)
    assert collect_tuples(mix.allocate(docs(rows)).groupBy().sum("taken")) == [(500,)]


def test_large_shortfall_is_filled_from_all_remaining_documents(docs):
    # A long document ends the first pass early, and every long one exceeds the 2,000-word target.
    rows = [make_sized_document(n, 1 if n < 3000 else 5000, "web") for n in range(3025)]
    mix = SourceMix(named_weights({"web": 1}), budget_share=1 / 64, length_bias=0)
    assert collect_tuples(mix.allocate(docs(rows)).groupBy("target").sum("taken")) == [
        (2000.0, 2000)
    ]


def test_duplicates_are_partially_sampled_regardless_of_partitioning(docs, request):
    df = docs(document(1, "w " * 10, lang=f"l{n % 7}") for n in range(1000))
    mix = SourceMix(named_weights({"web": 1}), budget_share=1.3007)
    assert Counter(collect_tuples(mix.allocate(df).select("copies"))) == {
        (1,): 699,
        (2,): 301,
    }
    mixed_df = mix.resample(df)
    expected = collect_tuples(mixed_df)
    assert len(expected) == 1301 and " Exchange " not in physical_plan(mixed_df)
    request.getfixturevalue("as_if_large")
    assert_same_rows(mix.resample(df.repartition(5)), expected)


def test_sample_matches_sequential_greedy_selection(docs, as_if_large):
    distinct_rows = [
        make_sized_document(n, 1 + n * n % 97 if n % 9 else 4000, f"s{n % 2}")
        for n in range(900)
    ]
    df = docs(distinct_rows + distinct_rows[1:9] * 200)
    mix = SourceMix(named_weights({}, default=1), budget_share=0.25, length_bias=0)
    result = to_pandas(mix.allocate(df))
    draws = dict(
        collect_tuples(
            df.select("doc_id", deterministic_uniform(mix.seed, "doc_id", "text"))
        )
    )
    for _, source in result.groupby("source"):
        remaining_budget = source.target.max()
        expected = Counter()
        skipped = []
        for draw, doc_id, size in sorted(
            zip(source.doc_id.map(draws), source.doc_id, source["size"])
        ):
            if size <= remaining_budget:
                remaining_budget -= size
                expected[doc_id] += 1
            else:
                skipped.append((size, draw, doc_id))
        size, _, doc_id = min(skipped)
        expected[doc_id] += int(size < 2 * remaining_budget)
        assert Counter(source.groupby("doc_id").copies.sum().to_dict()) == expected


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(docs):
    # Sources sort by code point with nulls last, so the weights are B 5, a 2, é 1 and null 5.
    rows = [
        make_sized_document(1, 10, "B"),
        make_sized_document(2, 70, "a"),
        make_sized_document(3, 0, "a"),
    ]
    rows += [
        make_sized_document(n, 10, "é" if n < 60 else None) for n in range(10, 102)
    ]
    result = plans.SOURCE_MIX.allocate(docs(rows))
    expected = [
        ("B", 30.0, 30),
        ("a", 210.0, 210),
        ("é", 760 / 6, 130),
        (None, 3800 / 6, 630),
    ]
    assert_same_rows(result.groupBy("source", "target").sum("taken"), expected)


@pytest.mark.parametrize(
    "length_bias, chances",
    [(0, [0.5, 0.5, 0.5]), (0.5, [1 / 6, 1 / 3, 1]), (1, [1 / 11, 6 / 17, 1])],
)
def test_sampling_rates_match_inclusion_probabilities(docs, length_bias, chances):
    sizes = [1] * 4000 + [4] * 4000 + [40] * 200
    mix = SourceMix(
        named_weights({"web": 1}), budget_share=1.5, length_bias=length_bias
    )
    result = to_pandas(
        mix.allocate(
            docs(make_sized_document(n, size, "web") for n, size in enumerate(sizes))
        )
    )
    assert (
        set(result.copies) == {1, 2}
        and abs(result.taken.sum() - 1.5 * sum(sizes)) <= 20
    )
    sampling_rates = (result.copies - 1).groupby(result["size"]).mean()
    assert (np.abs(sampling_rates - chances) <= [0.03, 0.04, 0.1]).all()


def test_allocation_is_independent_of_partitioning(docs, request):
    df = docs(
        make_sized_document(n, n % 17, "hot" if n % 3 else f"s{n % 9}")
        for n in range(600)
    )
    expected = collect_tuples(plans.SOURCE_MIX.allocate(df))
    request.getfixturevalue("as_if_large")
    assert_same_rows(plans.SOURCE_MIX.allocate(df.repartition(5)), expected)


def test_resamples_edge_cases_as_allocated_without_shuffle(odd_docs):
    allocations = collect_tuples(
        plans.SOURCE_MIX.allocate(odd_docs).select("doc_id", "copies")
    )
    assert len(allocations) == len(edge_case_documents())
    mixed_df = plans.SOURCE_MIX.resample(odd_docs)
    assert mixed_df.dtypes == odd_docs.dtypes and " Exchange " not in physical_plan(
        mixed_df
    )
    expected = Counter(
        (doc_id,) for doc_id, copies in allocations for _ in range(copies)
    )
    assert Counter(collect_tuples(mixed_df.select("doc_id"))) == expected


def test_samples_nothing_for_empty_input_empty_text_or_zero_weight(docs):
    assert plans.SOURCE_MIX.allocate(docs([])).collect() == []
    df = docs([make_sized_document(1, 0, "a"), make_sized_document(2, 5, "b")])
    result = SourceMix(named_weights({"a": 1})).allocate(df)
    assert_same_rows(result.select("target", "taken"), [(0.0, 0), (0.0, 0)])
