"""License notice detection using conditional compression.

Spark prefilters on cue words in the full text, and the words around each cue form a candidate
block. Each block is compressed with each template as a raw zstandard dictionary. If the block
contains the template, the saving is roughly the template's own compressed size. Long blocks obscure
the saving from short templates, so a template-sized window around each cue is also compressed.
Templates are ranked by their best saving, and the candidates are diffed against the block word by
word, since compression cannot distinguish version 2 from 3. An exact match is always a candidate.

Matching ignores case, punctuation and line breaks. Null or empty text has no findings. Each input
row produces one output row, including duplicates and null ids. Other columns are ignored, and empty
input produces an empty result. No shuffle is required.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from genelean.llm.license_templates import TEMPLATES
from genelean.llm.rows import doc_id
from genelean.llm.texts import map_texts, once_per_worker, sanitize_text

# Every template must contain at least one of these word stems.
CUE_PATTERN = "licen[cs]|released|distribut|copyright|reserved|permission"
# Maps interchangeable words in notices to a canonical form.
_SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "v": "version",
}
# Words that change what a notice grants.
_QUALIFIER_PATTERN = re.compile(
    r"not?|never|non\w*|only|without|lesser|affero|nc|nd|sa|no\w+s|sharealike"
)
# A trailing phrase that negates what follows: "is not", "may never be", "isn't", "no longer".
_NEGATION_PATTERN = re.compile(
    r"\b(not|never|cannot|no\s+longer|\w+n['’]t)(?:\s+(?:be|been|being|yet))*(?:[ \t]+|\r?\n)\Z",
    re.IGNORECASE,
)
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_SLACK_WORDS = 4
# Minimum fraction of a template's words that a finding must contain.
_MIN_QUOTED_FRACTION = 0.75

_FINDING_SCHEMA = """struct<license: string, start: long, end: long, saved_bytes: int, similarity: double,
    missing: array<string>, added: array<string>, confirmed: boolean>"""


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    cue_pattern: str = CUE_PATTERN,
    min_saving: float = 0.3,
    min_similarity: float = 0.9,
) -> DataFrame:
    """Scan documents for license notices and return ``(doc_id, licenses, findings)``.

    ``licenses`` contains the sorted, distinct license names of the confirmed findings.

    A template is a candidate if it matches exactly or saves at least ``min_saving`` of its own
    compressed size. Each finding records its code point span and the ``missing`` and ``added``
    words. It is ``confirmed`` if it reaches ``min_similarity`` and no version, negation or license
    term differs. Unconfirmed findings are modified notices that need manual review. A negation
    directly before a notice ("is not released under ...") is included in the finding as added
    words. When findings overlap, only the highest-scoring one is kept.
    """
    template_lists = {name: list(variants) for name, variants in templates.items()}
    scanner_args = template_lists, cue_pattern, min_saving, min_similarity
    # Fail fast on the driver for invalid templates, rather than in every task.
    LicenseScanner(*scanner_args)
    get_scanner = once_per_worker(docs.sparkSession, LicenseScanner, *scanner_args)

    def scan_batch(texts: pa.Array):
        return {"findings": [get_scanner().scan(text) for text in texts.to_pylist()]}

    texts_df = docs.select(doc_id(), sanitize_text())
    candidate_text = when(
        col("text").rlike(f"(?i){cue_pattern}"), col("text")
    ).otherwise("")
    findings_df = map_texts(
        texts_df.withColumn("text", candidate_text),
        scan_batch,
        f"findings array<{_FINDING_SCHEMA}>",
    )
    licenses_expr = "sort_array(array_distinct(filter(findings, f -> f.confirmed).license)) AS licenses"
    return findings_df.selectExpr("doc_id", licenses_expr, "findings")


@dataclass(frozen=True)
class _Template:
    license: str
    words: list[str]
    compressor: zstandard.ZstdCompressor
    own_bytes: int
    cued: list[int]


class LicenseScanner:
    """Detects license notices in a single text."""

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        cue_pattern: str,
        min_saving: float,
        min_similarity: float,
    ):
        self._cue = re.compile(cue_pattern, re.IGNORECASE)
        self._min_saving = min_saving
        self._min_similarity = min_similarity
        # Use a dummy dictionary so the baseline has the same settings as the template compressors.
        self._baseline = _create_compressor(bytes(16))
        frame_bytes = len(self._baseline.compress(_encode_padded([])))
        self._templates, self._reach = [], 0
        for name, variants in templates.items():
            for words in (_words(variant)[0] for variant in variants):
                cue_indices = self._cued(words)
                if not cue_indices:
                    raise ValueError(f"A template of {name} holds none of the cues")
                max_cue_distance = max(
                    min(abs(i - cue) for cue in cue_indices) for i in range(len(words))
                )
                self._reach = max(self._reach, max_cue_distance + _SLACK_WORDS)
                size = len(self._baseline.compress(_encode_padded(words))) - frame_bytes
                compressor = _create_compressor(_encode_padded(words))
                self._templates.append(
                    _Template(name, words, compressor, size, cue_indices)
                )
        self._longest = (
            max(len(template.words) for template in self._templates) + self._reach
        )

    def scan(self, text: str) -> list[dict]:
        """Return the findings in the text, sorted by start offset."""
        words, offsets = _words(text)
        candidates = []
        for block in self._blocks(words):
            for saved_bytes, template in self._winners(words[block]):
                for start, end, diff in self._occurrences(template, words, block):
                    score = end - start - 2 * len(diff["added"]) - len(diff["missing"])
                    span = {"start": offsets[2 * start], "end": offsets[2 * end - 1]}
                    finding = (
                        {"license": template.license, "saved_bytes": saved_bytes}
                        | span
                        | diff
                    )
                    candidates.append(
                        ((score, diff["confirmed"], saved_bytes), start, end, finding)
                    )
        covered, findings = bytearray(len(words)), []
        for _, start, end, finding in sorted(
            candidates, key=lambda item: item[0], reverse=True
        ):
            if not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                context_start = offsets[2 * max(start - _SLACK_WORDS, 0)]
                findings.append(_apply_negation(finding, text, context_start))
        return sorted(findings, key=lambda finding: finding["start"])

    def _cued(self, words: list[str]) -> list[int]:
        cue_words = {word for word in set(words) if self._cue.search(word)}
        return [i for i, word in enumerate(words) if word in cue_words]

    def _blocks(self, words: list[str]) -> Iterator[slice]:
        """Yield word ranges around cues, splitting long ones with a notice-length overlap."""
        spans: list[list[int]] = []
        for cue in self._cued(words):
            if not spans or cue - self._reach > spans[-1][1]:
                spans.append([max(cue - self._reach, 0), 0])
            spans[-1][1] = min(cue + self._reach + 1, len(words))
        for start, end in spans:
            for block_start in range(
                start, max(end - self._longest, start + 1), self._longest
            ):
                yield slice(block_start, min(block_start + 2 * self._longest, end))

    def _winners(self, block: list[str]) -> list[tuple[int, _Template]]:
        content = _encode_padded(block)
        unique_words = set(block)
        cue_indices = self._cued(block)
        baseline_size = cache(lambda chunk: len(self._baseline.compress(chunk)))
        candidates = []
        for t in self._templates:
            if sum(
                word in unique_words for word in t.words
            ) < _MIN_QUOTED_FRACTION * len(t.words):
                continue
            chunks = {content, *_cue_windows(t, block, cue_indices)}
            saved_bytes = max(
                baseline_size(chunk) - len(t.compressor.compress(chunk))
                for chunk in chunks
            )
            is_exact_match = f" {' '.join(t.words)} ".encode() in content
            if is_exact_match or saved_bytes >= self._min_saving * t.own_bytes:
                candidates.append((saved_bytes, t))
        return sorted(
            candidates, key=lambda item: item[0] / item[1].own_bytes, reverse=True
        )

    def _occurrences(
        self, template: _Template, words: list[str], block: slice
    ) -> Iterator[tuple[int, int, dict]]:
        """Yield ``(start, end, diff)`` for each fuzzy match of the template in the block."""
        expected = template.words
        pending = [(block.start, block.stop)]
        while pending:
            low, high = pending.pop()
            anchor = SequenceMatcher(
                None, words[low:high], expected, False
            ).find_longest_match()
            if anchor.size < 2:
                continue
            aligned_start = low + anchor.a - anchor.b
            slack = _SLACK_WORDS + len(expected) // 10
            window_start = max(aligned_start - slack, low)
            window = words[
                window_start : min(aligned_start + len(expected) + slack, high)
            ]
            runs = SequenceMatcher(None, window, expected, False).get_matching_blocks()[
                :-1
            ]
            start, end = (
                window_start + runs[0].a,
                window_start + runs[-1].a + runs[-1].size,
            )
            alignment = {
                window_start + run.a + i: run.b + i
                for run in runs
                for i in range(run.size)
            }
            added = [words[i] for i in range(start, end) if i not in alignment]
            missing = [
                expected[i]
                for i in sorted(set(range(len(expected))) - set(alignment.values()))
            ]
            similarity = 2 * len(alignment) / (len(expected) + end - start)
            if len(alignment) >= _MIN_QUOTED_FRACTION * len(expected):
                version_mismatch = any(word[0].isdigit() for word in missing)
                same_terms = not version_mismatch and not any(
                    map(_QUALIFIER_PATTERN.fullmatch, missing + added)
                )
                confirmed = same_terms and similarity >= self._min_similarity
                diff = {"missing": missing, "added": added, "confirmed": confirmed}
                yield start, end, {"similarity": similarity} | diff
            pending += [(low, start), (end, high)]


def _cue_windows(
    template: _Template, block: list[str], cue_indices: list[int]
) -> Iterator[bytes]:
    """Yield an encoded window around each cue, wide enough for any template match containing it."""
    before = template.cued[-1] + _SLACK_WORDS
    after = len(template.words) - template.cued[0] + _SLACK_WORDS
    return (
        _encode_padded(block[max(cue - before, 0) : cue + after]) for cue in cue_indices
    )


def _apply_negation(finding: dict, text: str, context_start: int) -> dict:
    """Extend the finding and mark it unconfirmed if a negation directly precedes it.

    Only the text between ``context_start`` and the finding is searched.
    """
    negation = _NEGATION_PATTERN.search(text, context_start, finding["start"])
    if negation is None:
        return finding
    added = negation[0].lower().split() + finding["added"]
    return finding | {"start": negation.start(), "added": added, "confirmed": False}


def _words(text: str) -> tuple[list[str], array]:
    """Return the normalized words and a flat array of their interleaved start and end offsets."""
    words, offsets = [], array("q")
    for match in _WORD_PATTERN.finditer(text):
        word = sys.intern(match[0].lower())
        words.append(_SYNONYMS.get(word, word))
        offsets.extend(match.span())
    return words, offsets


def _encode_padded(words: list[str]) -> bytes:
    """Encode words with padding so zstandard can match at both ends of a block or dictionary."""
    return f"        {' '.join(words)}        ".encode()


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor that leaves literals uncompressed, so only matches reduce the size."""
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=5, hash_log=14
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)
