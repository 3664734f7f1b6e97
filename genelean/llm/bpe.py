"""Byte-pair encoding (BPE) using dynamic programming over prefixes, plus decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning BPE would encode the pair's text as those same two tokens (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). Each prefix of a word thus has only one possible last token.
An Aho-Corasick automaton finds the tokens that are suffixes of each prefix, the compatibility check
selects the valid one, and backtracking from the end of the word recovers the encoding.

The tokenizer file is a byte-level BPE in the JSON format of the ``tokenizers`` library. The merges
are never passed to that library.

Null text is treated as empty and produces no tokens. Texts are never truncated. Each input row
produces one output row, including duplicate rows and null ids. Other columns are ignored.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col

from genelean.llm.pretokenizer import (
    WordSplitter,
    to_byte_symbols,
    get_pretokenizer_steps,
)
from genelean.llm.rows import doc_id
from genelean.llm.texts import (
    WordCache,
    map_texts,
    once_per_worker,
    unpack_lists,
    sanitize_text,
)
from genelean.operators.blocks import map_blocks

Pair = tuple[int, int]

# Unsupported tokenizer settings that would change the token ids.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_documents(
    docs: DataFrame, tokenizer_file: str | Path, decode: bool = False
) -> DataFrame:
    """Tokenize documents into ``(doc_id, n_tokens, ids)``, plus ``decoded`` if ``decode`` is set.

    Special tokens are not added, but any that appear literally in a text are encoded as such.
    """
    get_codec = _broadcast_codec(docs, tokenizer_file)

    def encode_batch(texts: pa.Array):
        ids = get_codec().encode(texts)
        decoded = {"decoded": get_codec().decode(ids)} if decode else {}
        return {
            "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
            "ids": ids,
            **decoded,
        }

    schema = "n_tokens long, ids array<int>" + (", decoded string" if decode else "")
    return map_texts(docs.select(doc_id(), sanitize_text()), encode_batch, schema)


def decode_documents(df: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Decode ``(doc_id, ids)`` into ``(doc_id, decoded)``, keeping special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    get_codec = _broadcast_codec(df, tokenizer_file)
    ids = coalesce(array_compact(col("ids").cast("array<int>")), F.array()).alias("ids")

    def decode_batch(batch):
        yield {"doc_id": batch["doc_id"], "decoded": get_codec().decode(batch["ids"])}

    return map_blocks(
        df.select(doc_id(), ids), decode_batch, "doc_id long, decoded string"
    )


class AhoCorasickAutomaton:
    """An Aho-Corasick automaton whose state is the longest input suffix that is a token prefix.

    ``matches[state]`` lists the tokens ending at that state as ``(index, length)``, longest first.
    A symbol missing from ``moves[state]`` is retried at the failure link, ``fallbacks[state]``.
    State 0 is the root.
    """

    def __init__(self, patterns: Sequence[str]):
        token_indices = {pattern: index for index, pattern in enumerate(patterns)}
        prefixes = {
            pattern[:end] for pattern in patterns for end in range(1, len(pattern) + 1)
        }
        states = {"": 0}
        self.moves = [{}]
        self.fallbacks = [0]
        self.matches = [()]
        for prefix in sorted(prefixes, key=len):
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            exact_match = (
                ((token_indices[prefix], len(prefix)),)
                if prefix in token_indices
                else ()
            )
            states[prefix] = self.moves[states[prefix[:-1]]][prefix[-1]] = len(
                self.moves
            )
            self.moves.append({})
            self.fallbacks.append(states[suffix])
            self.matches.append(exact_match + self.matches[states[suffix]])


class PrefixEncoder:
    """Encodes a single word. Internal token indices list base symbols, then merges by rank."""

    # Offset that maps each end-of-word symbol to its own private-use code point.
    _WORD_END = 0xF0000

    def __init__(
        self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str = ""
    ):
        self._marks_ends = bool(suffix)
        tokens = [token for token in vocabulary if len(token.removesuffix(suffix)) == 1]
        patterns = [
            token if len(token) == 1 else self._ended(token[0]) for token in tokens
        ]
        token_indices = {token: index for index, token in enumerate(tokens)}
        halves: list[Pair | None] = [None] * len(tokens)
        merged: dict[Pair, int] = {}
        is_compatible = partial(_is_compatible_pair, merged, halves)
        for left, right in merges:
            pair = token_indices.get(left), token_indices.get(right)
            # Skip unreachable merges, which are always preempted by earlier ones.
            if None not in pair and is_compatible(*pair):
                token_indices[left + right] = merged[pair] = len(tokens)
                tokens.append(left + right)
                patterns.append(patterns[pair[0]] + patterns[pair[1]])
                halves.append(pair)
        self._ids = [vocabulary[token] for token in tokens]
        self._lengths = [len(pattern) for pattern in patterns]
        self._automaton = AhoCorasickAutomaton(patterns)
        self._fits = lru_cache(1 << 16)(is_compatible)

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a non-empty word."""
        moves = self._automaton.moves
        matches = self._automaton.matches
        is_compatible = self._fits
        last_tokens, state = [], 0
        for symbol in self._ended(word) if self._marks_ends else word:
            while symbol not in moves[state]:
                if state == 0:
                    raise ValueError(f"The vocabulary lacks a symbol of {word[:50]!r}")
                state = self._automaton.fallbacks[state]
            state = moves[state][symbol]
            for token, length in matches[state]:
                if length > len(last_tokens) or is_compatible(
                    last_tokens[-length], token
                ):
                    last_tokens.append(token)
                    break
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(self._ids[last_tokens[end]])
            end -= self._lengths[last_tokens[end]]
        return ids[::-1]

    def _ended(self, word: str) -> str:
        return word[:-1] + chr(self._WORD_END + ord(word[-1]))


def _is_compatible_pair(
    merged: dict[Pair, int], halves: list[Pair | None], left: int, right: int
) -> bool:
    """Undo both tokens' merges, latest first, checking that no cross-boundary merge precedes them."""
    rank_limit = math.inf
    while merged.get((left, right), math.inf) >= rank_limit:
        latest_merge = halves[max(left, right)]
        if latest_merge is None:
            return True
        if left > right:
            rank_limit, left = left, latest_merge[1]
        else:
            # Equal-rank merges apply left to right, so the boundary merge precedes the right token.
            rank_limit, right = right + 1, latest_merge[0]
    return False


class Codec:
    """Encodes and decodes batches of texts according to a tokenizer file."""

    def __init__(self, description: str):
        settings = _parse_supported_settings(description)
        model = settings["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._encoder = PrefixEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._splitter = WordSplitter(settings)
        self._decoder = self._splitter.library.decoder
        self._special = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokens = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special).items()
        }
        self._names = pa.array(
            [tokens.get(i) for i in range(max(tokens) + 2)], pa.string()
        )
        self._words = WordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return unpack_lists([self._encode_text(text) for text in texts.to_pylist()])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids. If no decoder is configured, join the tokens with spaces."""
        unknown_id = len(self._names) - 1
        flat_ids = ids.flatten().to_numpy().view("uint32").clip(max=unknown_id)
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        tokens = pa.ListArray.from_arrays(offsets, self._names.take(flat_ids))
        if self._decoder is None and not tokens.values.null_count:
            return pc.binary_join(tokens, " ")
        join = self._decoder.decode if self._decoder else " ".join
        return pa.array(
            [join(row.values.drop_null().to_pylist()) for row in tokens], pa.string()
        )

    def _encode_text(self, text: str) -> bytes:
        packed = []
        for part in self._at_special.split(text):
            if part in self._special:
                packed.append(array("i", [self._special[part]]).tobytes())
            elif part:
                packed += self._words.lookup(
                    self._splitter.split(part), self._encode_words
                )
        return b"".join(packed)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [
            array("i", self._encoder.encode(to_byte_symbols(word))).tobytes()
            for word in words
        ]


def _broadcast_codec(df: DataFrame, tokenizer_file: str | Path) -> Callable[[], Codec]:
    description = Path(tokenizer_file).read_text(encoding="utf-8")
    _parse_supported_settings(description)
    return once_per_worker(df.sparkSession, Codec, description)


def _parse_supported_settings(description: str) -> dict:
    settings = json.loads(description)
    model = settings["model"]
    steps = get_pretokenizer_steps(settings)
    if model.get("type") != "BPE" or not steps or steps[-1]["type"] != "ByteLevel":
        raise ValueError("The tokenizer file does not describe a byte-level BPE")
    unsupported = [option for option in _MODEL_OPTIONS if model.get(option)]
    unsupported += [
        o
        for o in _ADDED_TOKEN_OPTIONS
        if any(t.get(o) for t in settings["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"The tokenizer file uses settings that are not supported: {unsupported}"
        )
    return settings
