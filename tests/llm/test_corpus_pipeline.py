"""End-to-end pipeline tests, checking that each stage consumes the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from genelean.llm import plans
from tests.helpers import to_pandas, collect_tuples
from tests.llm.samples import document, edge_case_documents, with_clashing_columns


def run_stages(spark, data_dir, output_dir):
    """Run the pipeline and return each stage's row counts by ``doc_id`` and the final DataFrame."""
    encoded_df = corpus_pipeline.run(spark, str(data_dir), str(output_dir))
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    documents_df = plans.corpus_table(spark, str(data_dir), "documents")
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs[:-1])
    return [
        Counter(doc_id for (doc_id,) in collect_tuples(df.select("doc_id")))
        for df in stage_dfs
    ], encoded_df


def test_drops_injected_docs_at_expected_stage_and_keeps_clean_docs(
    spark, docs, corpus_dir, tmp_path
):
    documents_df, labels_df = (
        plans.corpus_table(spark, corpus_dir, t) for t in ("documents", "labels")
    )
    high_quality = to_pandas(
        documents_df.join(labels_df.where("quality = 1"), "doc_id")
    ).sort_values("n_chars")
    original = high_quality.iloc[-1]
    # Synthetic low-quality texts, plus an exact and a near duplicate of a high-quality document.
    noisy_text = " | ".join(
        word for word in original.text.split()[:200] if len(word) > 5
    )
    texts = ["buy now " * 100, noisy_text, original.text, original.text + " More."]
    injected_docs = [
        document(10**6 + n, text, original.lang) for n, text in enumerate(texts)
    ]
    edge_cases = [
        (None if doc_id is None else doc_id + 2 * 10**6, *rest)
        for doc_id, *rest in edge_case_documents()
    ]
    corpus_df = with_clashing_columns(
        documents_df.union(docs(injected_docs + edge_cases))
    )
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    stage_counts, encoded_df = run_stages(spark, tmp_path, tmp_path / "out")
    rule_filtered, classified, deduplicated, mixed, tokenized = stage_counts
    assert (
        deduplicated <= classified <= rule_filtered and max(deduplicated.values()) <= 2
    )
    assert [
        [10**6 + n in ids for n in range(4)]
        for ids in (rule_filtered, classified, deduplicated)
    ] == [
        [False, True, True, True],
        [False, False, True, True],
        [False, False, False, False],
    ]
    assert high_quality.doc_id.isin(classified).mean() > 0.95
    assert (
        set(mixed) < set(deduplicated)
        and 1 < max(mixed[doc_id] for doc_id in high_quality.doc_id) <= 3
    )
    assert (
        tokenized == mixed
        and encoded_df.where("n_tokens = 0 OR n_tokens != size(ids)").isEmpty()
    )


@pytest.mark.parametrize("rows", [[], [document(1, None)]])
def test_corpus_without_usable_text_produces_no_tokens(
    spark, docs, frame, tmp_path, rows
):
    docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    frame("doc_id long, quality int", []).write.parquet(f"{tmp_path}/labels.parquet")
    stage_counts, encoded_df = run_stages(spark, tmp_path, tmp_path / "out")
    assert not any(stage_counts) and encoded_df.columns == ["doc_id", "n_tokens", "ids"]
