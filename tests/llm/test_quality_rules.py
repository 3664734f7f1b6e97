"""Tests for quality rules: base counts against SQL, tokenizer fertility and outlier detection."""

import base64
import math
import random
from collections import Counter

import pytest
import sentencepiece

from genelean.llm import plans
from genelean.llm.quality_rules import COUNT_COLUMNS, QualityRules
from genelean.llm.texts import vocabulary_path
from tests.helpers import assert_same_rows, to_pandas, collect_tuples
from tests.llm.samples import document, generate_text

BASE_COLUMNS = ["doc_id", *COUNT_COLUMNS, "base_failed"]
TO_GEORGIAN = {
    letter: letter - ord("a") + 0x10D0 for letter in range(ord("a"), ord("z") + 1)
}


def test_base_counts_match_sql_and_high_quality_docs_are_kept(spark, corpus_dir, duck):
    documents_df, labels_df = (
        plans.corpus_table(spark, corpus_dir, t) for t in ("documents", "labels")
    )
    result = plans.apply_quality_rules(spark, corpus_dir)
    expected = duck(plans.BASE_QUALITY_COUNTS_SQL, documents=documents_df)
    assert_same_rows(result.select(BASE_COLUMNS), expected)
    labelled = to_pandas(result.join(labels_df, "doc_id"))
    assert not labelled.kept[labelled.base_failed].any()
    assert labelled.kept[(labelled.quality == 1) & ~labelled.base_failed].mean() > 0.99


def test_handles_edge_cases_and_empty_input(odd_docs, duck):
    rules = plans.quality_rules()
    expected = duck(
        plans.BASE_QUALITY_COUNTS_SQL, documents=odd_docs.select("doc_id", "text")
    )
    assert_same_rows(rules.judge(odd_docs.drop("lang")).select(BASE_COLUMNS), expected)
    filtered_df = rules.keep(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert_same_rows(filtered_df.select("doc_id"), zip([5, 7, 8, 8, 9, 9, None]))
    assert rules.keep(odd_docs.limit(0)).collect() == []


def test_base_counts_match_hand_computed_values(docs):
    five_gram = "a b c d e"
    filler = " ".join(f"w{n}" for n in range(40))
    texts = [
        f"{five_gram}\n{five_gram}\n\n\n#é|",
        "x " * 6,
        five_gram,
        f"{five_gram} {filler} {five_gram}",
        "x " * 5,
    ]
    result = plans.quality_rules().judge(
        docs(map(document, range(5), texts)).coalesce(1)
    )
    assert sorted(collect_tuples(result.select(BASE_COLUMNS))) == [
        (0, 11, 13, 2, 1, 10, True),
        (1, 6, 6, 0, 0, 6, True),
        (2, 5, 5, 0, 0, 0, True),
        (3, 50, 120, 0, 0, 10, False),
        (4, 5, 5, 0, 0, 0, True),
    ]


def test_fertility_metrics_match_per_word_tokenization(docs):
    path = vocabulary_path("piece_bpe_32k.model")
    text = "Привет мир, привет \U0001f9ec world"
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(path))
    tokens = [token for word in text.split() for token in tokenizer.encode(word)]
    probabilities = [count / len(tokens) for count in Counter(tokens).values()]
    metrics = QualityRules([path]).judge(docs([document(1, text)])).first()
    assert (metrics.script, metrics.n_tokens) == ("Cyrillic", len(tokens))
    assert metrics.chars_per_token == pytest.approx(
        len(text.replace(" ", "")) / len(tokens)
    )
    assert metrics.byte_fallback_share == pytest.approx(4 / len(tokens))
    assert metrics.token_entropy == pytest.approx(
        -sum(p * math.log2(p) for p in probabilities)
    )


def test_outlier_bounds_are_per_language_and_robust_to_junk(docs):
    rng = random.Random(1)
    base64_text = " ".join(
        base64.b64encode(rng.randbytes(9)).decode() for _ in range(200)
    )
    clean_docs = [document(n, generate_text(n)) for n in range(40)]
    clean_docs += [
        document(n, generate_text(n).translate(TO_GEORGIAN), "ka")
        for n in range(40, 80)
    ]
    clean_docs += [
        document(80, generate_text(80), "rare"),
        document(81, generate_text(81), None),
    ]
    # Synthetic junk: mojibake, repetitive text and near duplicates of base64 data.
    mojibake = generate_text(90).translate(TO_GEORGIAN).encode().decode("latin-1")
    repetitive_text = " ".join("ha" * rng.randint(3, 30) for _ in range(200))
    junk_docs = [document(90, mojibake), document(91, repetitive_text)]
    junk_docs += [document(n, f"{base64_text} {n}") for n in range(100, 200)]

    result = plans.quality_rules().judge(docs(clean_docs + junk_docs).coalesce(2))
    reasons = dict(
        collect_tuples(result.where("NOT kept").select("doc_id", "out_of_band"))
    )
    assert set(reasons) == {row[0] for row in junk_docs}
    assert "byte_fallback_share" in reasons[90] and "token_entropy" in reasons[91]
    assert reasons[100] == ["chars_per_token"]


def test_outlier_bounds_depend_on_document_length(docs):
    lengths = [20, 60, 150, 400, 3000]
    clean_docs = [document(n, generate_text(n, lengths[n % 5])) for n in range(200)]
    clean_docs += [
        document(200, generate_text(200, 12)),
        document(201, generate_text(201, 30_000)),
    ]
    # Synthetic junk: a long menu whose entropy is at least that of a short clean text.
    menu_doc = document(300, " | ".join(generate_text(300, 2000).split()))

    result = to_pandas(
        plans.quality_rules().judge(docs([*clean_docs, menu_doc]).coalesce(2))
    )
    rejected = result[~result.kept]
    assert (
        rejected.doc_id.tolist() == [300]
        and "token_entropy" in rejected.out_of_band.iloc[0]
    )
    assert rejected.token_entropy.iloc[0] > result.token_entropy[result.kept].min()


def test_rejects_short_junk_among_docs_of_similar_length(docs):
    rng = random.Random(2)
    clean_docs = [document(n, generate_text(n, 12 + n % 60)) for n in range(300)]
    # Synthetic junk: twelve words of random consonants per document.
    words = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(60)]
    junk_docs = [document(300 + n, " ".join(words[n::5])) for n in range(5)]

    result = plans.quality_rules().judge(docs(clean_docs + junk_docs).coalesce(2))
    assert_same_rows(result.where("NOT kept").select("doc_id"), zip(range(300, 305)))
