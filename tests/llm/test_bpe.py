"""Tests for BPE encoding and decoding against the tokenizers library and brute-force merging."""

import hashlib
import json
import random
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from genelean.llm import bpe, plans
from genelean.llm.texts import vocabulary_path
from tests.helpers import assert_same_rows, physical_plan, collect_tuples
from tests.llm.samples import edge_case_documents, texts_by_id

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        "'",
        "aaaaaaa",
    ),
    *(" ", "  ", "\n", "\xa0", "\x1c", "\x85", "Σ", "İ", "é", "́", "12", "!", "the"),
]


@cache
def both_ways(name):
    path = vocabulary_path(name)
    return bpe.Codec(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))


def round_trip_with_library(name, text):
    tokenizer = both_ways(name)[1]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def round_trip_with_codec(name, text):
    codec = both_ways(name)[0]
    ids = codec.encode(pa.array([text]))
    return ids[0].as_py(), codec.decode(ids)[0].as_py()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(pieces=st.lists(st.text(max_size=5) | st.sampled_from(EDGE_CASE_FRAGMENTS)))
def test_round_trip_matches_library_for_arbitrary_text(name, pieces):
    assert round_trip_with_codec(name, "".join(pieces)) == round_trip_with_library(
        name, "".join(pieces)
    )


def test_pretokenization_matches_library_for_common_characters():
    splitter = both_ways(TOKENIZER_FILES[0])[0]._splitter
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x20000)])
    common_chars = [c for c in characters if not splitter._is_recent(c)]
    text = "".join(f"a{c}{c}! {c}1 " for c in common_chars)
    assert splitter.split(text) == splitter._split_by_library(text)


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_brute_force_bpe(seed):
    rng = random.Random(seed)
    vocab, merges = ["a", "b"], []
    while len(merges) < 25:
        pair = [rng.choice(vocab[:10]), rng.choice(vocab[:10])]
        if "".join(pair) not in vocab:
            vocab.append("".join(pair))
            merges.append(pair)
    encoder = bpe.PrefixEncoder(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
    for _ in range(200):
        word = "".join(tokens := rng.choices("aab", k=rng.randint(1, 30)))
        while candidates := [
            (ranks[p], i) for i, p in enumerate(pairwise(tokens)) if p in ranks
        ]:
            rank, position = min(candidates)
            tokens[position : position + 2] = ["".join(merges[rank])]
        assert [vocab[token_id] for token_id in encoder.encode(word)] == tokens


def test_corpus_digests_match_library(spark, corpus_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    round_trips = {
        doc_id: round_trip_with_library(TOKENIZER_FILES[0], text)
        for doc_id, text in texts_by_id(spark, corpus_dir).items()
    }
    expected = [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        for doc_id, (ids, decoded) in round_trips.items()
    ]
    result = plans.encode_and_decode(spark, corpus_dir)
    assert_same_rows(result, expected)
    assert "Exchange" not in physical_plan(result)


def test_round_trip_is_lossless_for_edge_cases(odd_docs):
    path = vocabulary_path(TOKENIZER_FILES[1])
    decoded_df = bpe.decode_documents(bpe.encode_documents(odd_docs, path), path)
    assert_same_rows(
        decoded_df, [(row[0], row[1] or "") for row in edge_case_documents()]
    )
    assert bpe.encode_documents(odd_docs.limit(0), path).collect() == []


def test_null_and_unknown_ids_are_skipped(frame):
    df = frame("doc_id long, ids array<int>", [(1, None), (2, [0, None, -1, 10**6, 1])])
    decoded_df = bpe.decode_documents(df.coalesce(1), plans.tokenizer_file())
    assert collect_tuples(decoded_df) == [(1, ""), (2, '! "')]


def test_rejects_unsupported_tokenizer_config(odd_docs, tmp_path):
    config = json.loads(plans.tokenizer_file().read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not supported.*dropout"):
        bpe.encode_documents(odd_docs, tmp_path / "dropout.json")
