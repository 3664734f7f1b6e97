"""Tests for text batching, word splitting and the word cache."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from genelean.llm import texts


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0abé世")))
def test_word_splitting_matches_regex(block):
    words = texts.EncodedWords.of(pa.array(["skipped", *block])[1:])
    expected = [re.findall(texts.WORD, text) for text in block]
    assert words.distinct.take(words.codes).to_pylist() == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    lengths = [len(word) for word in words.distinct.to_pylist()]
    assert words.total(lengths).tolist() == [
        len("".join(doc_words)) for doc_words in expected
    ]


def test_blocks_cover_all_texts_and_isolate_oversized_text(monkeypatch):
    monkeypatch.setattr(texts, "_BLOCK_BYTES", 10)
    spans = texts.block_ranges(pa.array(["abcd", "", "efghij", "k", "l" * 30, "m"]))
    assert [(span.start, span.stop) for span in spans] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]


def test_full_cache_retains_earliest_entries(monkeypatch):
    monkeypatch.setattr(texts, "_CACHE_BYTES", 2000)
    cache, cache_misses = texts.WordCache(), []

    def compute(words):
        cache_misses.extend(words)
        return [word.encode() for word in words]

    for number in [*range(100), 50]:
        actual = cache.lookup(["the", str(number), "the"], compute)
        assert actual == [b"the", b"%d" % number, b"the"]
    assert (cache_misses.count("the"), cache_misses.count("50")) == (1, 2)


def test_vocabulary_path_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert str(texts.vocabulary_path("a.json", "folder")) == "folder/a.json"
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        texts.vocabulary_path("a.json")
