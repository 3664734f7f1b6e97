"""Text normalization and pre-tokenization for BPE, as configured by a tokenizer file.

Common steps use Python string functions, which are many times faster than the ``tokenizers``
library because it tracks an offset for every byte. The library is the fallback for other steps, and
for text with characters recent enough that the two Unicode tables may disagree.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import cache, partial

import regex
from tokenizers import Tokenizer

# Byte-level alphabet: printable Latin-1 bytes map to themselves, all others to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_SYMBOL = {
    byte: 0x100 + i
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in _BYTE_TO_SYMBOL.items()}

# Split pattern of the byte-level pre-tokenizer, also used with the public BPE rank files.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def to_byte_symbols(word: str) -> str:
    """Map a word's UTF-8 bytes to the byte-level alphabet."""
    return word.encode().decode("latin-1").translate(_BYTE_TO_SYMBOL)


def get_pretokenizer_steps(config: dict) -> list[dict]:
    """Return the pre-tokenizer steps from a tokenizer config."""
    return _get_steps(config["pre_tokenizer"], "pretokenizers")


class WordSplitter:
    """Splits text into words for a tokenizer whose last pre-tokenizer step is byte-level."""

    def __init__(self, config: dict):
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self.library = Tokenizer.from_str(json.dumps(config | empty_model))
        self._is_recent = cache(_is_recent)
        self._pattern = _split_pattern(get_pretokenizer_steps(config))
        drops_whitespace = self._pattern and self._pattern.findall(" a\t1\n. ") == [
            "a",
            "1",
            ".",
        ]
        self._normalizers = [
            _get_normalizer(step["type"])
            for step in _get_steps(config["normalizer"], "normalizers")
            if not (drops_whitespace and step == _COLLAPSE_WHITESPACE)
        ]
        self._is_usual = self._pattern and all(self._normalizers)

    def split(self, text: str) -> list[str]:
        """Normalize the text and split it into words."""
        if not self._is_usual or (
            not text.isascii() and any(map(self._is_recent, set(text)))
        ):
            return self._split_by_library(text)
        for normalize in self._normalizers:
            text = normalize(text)
        return self._pattern.findall(text, concurrent=False)

    def _split_by_library(self, text: str) -> list[str]:
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        words = self.library.pre_tokenizer.pre_tokenize_str(text)
        return [
            symbols.translate(_SYMBOL_TO_BYTE).encode("latin-1").decode()
            for symbols, _ in words
        ]


def _get_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _get_normalizer(step_type: str) -> Callable[[str], str] | None:
    if step_type == "Lowercase":
        # Match tokenizers, which lowercases per character and ignores the final-sigma rule.
        return lambda text: text.replace("Σ", "σ").lower()
    return (
        partial(unicodedata.normalize, step_type)
        if step_type in ("NFC", "NFD")
        else None
    )


def _split_pattern(steps: list[dict]) -> regex.Pattern | None:
    match steps:
        case [{"use_regex": True, "add_prefix_space": False}]:
            return regex.compile(BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"use_regex": False, "add_prefix_space": False},
        ]:
            return regex.compile(pattern)
    return None


def _is_recent(character: str) -> bool:
    """Return whether the character was unassigned in Unicode 3.2.

    Symbols and punctuation are excluded because they split the same way as unassigned characters.
    """
    is_symbol_or_punct = unicodedata.category(character)[0] in "SP"
    return unicodedata.ucd_3_2_0.category(character) == "Cn" and not is_symbol_or_punct
