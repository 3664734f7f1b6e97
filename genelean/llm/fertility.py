"""Tokenizer fertility metrics computed with public vocabularies.

Prose produces long tokens, while low-quality text produces short fragments and byte fallbacks.

Words are tokenized independently, so text layout has no effect and a word already cached on a
worker costs one lookup. Tokenization time is superlinear in word length, so words longer than
1,000 characters are tokenized in consecutive chunks of that size.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Mapping
from functools import cache

import numpy as np
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken

from genelean.llm.pretokenizer import BYTE_LEVEL_PATTERN
from genelean.llm.texts import WordCache, EncodedWords, as_list, unpack_lists
from genelean.operators.blocks import flatten_lists

MEASURES = ("chars_per_token", "byte_fallback_share", "token_entropy")

# Unicode names of widely used scripts. A text with no words in any of them is labeled "Other".
SCRIPTS = (
    *(
        "Latin",
        "Cyrillic",
        "Greek",
        "Armenian",
        "Georgian",
        "Hebrew",
        "Arabic",
        "Ethiopic",
    ),
    *(
        "Devanagari",
        "Bengali",
        "Tamil",
        "Telugu",
        "Thai",
        "Han",
        "Hiragana",
        "Katakana",
        "Hangul",
    ),
)
_SCRIPT_PATTERN = regex.compile(
    "|".join(rf"(\p{{Script={script}}})" for script in SCRIPTS)
)

_PIECE_CHARS = 1000

# A function that encodes words as token ids, and a mask of the ids that are partial characters.
Vocabulary = tuple[Callable[[list[str]], list[list[int]]], np.ndarray]


class FertilityMeter:
    """Measures text batches with SentencePiece ``.model`` and ``.tiktoken`` files keyed by name."""

    def __init__(self, files: Mapping[str, bytes]):
        vocabularies = [
            (
                _load_tiktoken(content)
                if name.endswith(".tiktoken")
                else _load_sentencepiece(content)
            )
            for name, content in files.items()
        ]
        self._encoders, fallback_masks = zip(*vocabularies)
        # The vocabularies share one id space, each with its own offset.
        self._starts = np.cumsum([0, *map(len, fallback_masks)]).tolist()
        self._vocabulary_of = np.repeat(np.arange(len(files)), np.diff(self._starts))
        self._is_fallback = np.concatenate(fallback_masks)
        self._known = WordCache()
        self._script_number = cache(_script_number)

    def measure(
        self, words: EncodedWords, word_chars: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return each text's ``script``, plus ``n_tokens`` and ``MEASURES`` averaged over all files.

        Entropy is in bits, based on each text's token counts. Metrics are zero if it has no words.
        """
        features = unpack_lists(
            self._known.lookup(as_list(words.distinct), self._describe)
        )
        tokens = pc.list_slice(features, 1).take(words.codes)
        id_count = self._starts[-1]
        shape = len(words.counts), len(self._encoders)
        text_offsets = (
            np.arange(shape[0], dtype=np.min_scalar_type(shape[0] * id_count))
            * id_count
        )
        offsets = text_offsets.repeat(
            words.total(pc.list_value_length(features)) - words.counts
        )
        keys, counts = np.unique(
            offsets + flatten_lists(tokens).view(np.uint32), return_counts=True
        )
        text_indices, ids = np.divmod(keys.astype(np.int64), id_count)
        group_ids = text_indices * shape[1] + self._vocabulary_of[ids]

        def sum_by_group(values: np.ndarray) -> np.ndarray:
            return np.bincount(group_ids, values, shape[0] * shape[1]).reshape(shape)

        n_tokens = sum_by_group(counts)
        token_probs = counts / n_tokens.ravel()[group_ids]
        return {
            "script": _dominant_scripts(words, pc.list_element(features, 0).to_numpy()),
            "n_tokens": n_tokens.mean(axis=1),
            "chars_per_token": (word_chars[:, None] / np.maximum(n_tokens, 1)).mean(
                axis=1
            ),
            "byte_fallback_share": sum_by_group(
                token_probs * self._is_fallback[ids]
            ).mean(axis=1),
            "token_entropy": sum_by_group(token_probs * np.log2(1 / token_probs)).mean(
                axis=1
            ),
        }

    def _describe(self, words: list[str]) -> list[bytes]:
        """Pack each word's first-character script id and its token ids from every vocabulary."""
        buffers = [array("i", [self._script_number(word[0])]) for word in words]
        chunks, chunk_buffers = [], []
        for word, buffer in zip(words, buffers):
            for start in range(0, len(word), _PIECE_CHARS):
                chunks.append(word[start : start + _PIECE_CHARS])
                chunk_buffers.append(buffer)
        for offset, encode in zip(self._starts, self._encoders):
            for buffer, tokens in zip(chunk_buffers, encode(chunks)):
                buffer.fromlist(
                    [offset + token for token in tokens] if offset else tokens
                )
        return list(map(array.tobytes, buffers))


def _script_number(character: str) -> int:
    match = _SCRIPT_PATTERN.match(character)
    return match.lastindex if match else 0


def _dominant_scripts(words: EncodedWords, script_ids: np.ndarray) -> np.ndarray:
    """Return each text's most frequent script by word count, breaking ties by ``SCRIPTS`` order."""
    names = np.array(["Other", *SCRIPTS])
    bins = words.owners * len(names) + script_ids[words.codes]
    counts = np.bincount(bins, minlength=len(words.counts) * len(names)).reshape(
        -1, len(names)
    )
    counts[:, 0] = 0
    return names[counts.argmax(axis=1)]


def _load_sentencepiece(content: bytes) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    is_fallback = np.zeros(len(model), bool)
    # A model without byte pieces returns its unknown token, which counts as the fallback instead.
    is_fallback[model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])] = True
    return lambda words: model.encode(words, num_threads=1), is_fallback


def _load_tiktoken(content: bytes) -> Vocabulary:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        is_fallback[rank] = token.decode(errors="ignore").encode() != token
    return (
        lambda words: [model.encode_ordinary(" " + word) for word in words],
        is_fallback,
    )
