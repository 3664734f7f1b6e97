"""Rule-based quality filtering using base counts and tolerance bands on tokenisation metrics.

Typical values vary by language, and entropy also grows with length, so the bands are estimated from
the corpus itself. Each document is compared with the most specific group that has enough texts:
(language, script, length class), then (language, script), then script alone. If none of these is
large enough, only the fixed limits apply.

Null or blank text has no words and fails the base rules. Rows with a null or missing ``lang`` are
evaluated by script. Texts are never truncated. Every row gets a verdict, duplicate rows get the
same one, and null ids are preserved. Other columns are ignored, and empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    percentile,
    struct,
    when,
)

from genelean.llm.fertility import MEASURES, FertilityMeter
from genelean.llm.rows import remove_rows, row_key
from genelean.llm.texts import EncodedWords, map_texts, once_per_worker, sanitize_text
from genelean.operators.joins import LookupTable
from genelean.workspace import checkpoint

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAM_SIZE = 5
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
# Grouping columns, ordered from most to least specific.
_GROUPING_SETS = (("script", "lang", "length_class"), ("script", "lang"), ("script",))
# Entropy grows quickly with length up to roughly this token count.
_MIN_STABLE_TOKENS = 256
# A key or phone number can skew a short text's metrics. When compared with texts of all lengths, a
# text with this many tokens gets bands twice as wide.
_SHORT_TOKENS = 128
# A length class's spread already includes that noise, but its shortest texts vary slightly more.
_MAX_WIDENING_IN_CLASS = 1.25
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class Band:
    """A SQL expression ``value``, its hard limits, and minimum margins below and above the median."""

    value: str
    limits: tuple[float, float]
    margins: tuple[float, float]


# Margins are wider in the direction of good text: long tokens, low byte fallback, high entropy.
BANDS = {
    "chars_per_token": Band("chars_per_token", (0.25, 12.0), (0.3, 3.0)),
    "byte_fallback_share": Band("byte_fallback_share", (0.0, 1.0), (1.0, 0.05)),
    "token_entropy": Band(
        f"token_entropy / log2(greatest(least(n_tokens, {_MIN_STABLE_TOKENS}), 2))",
        (0.3, 2.0),
        (0.07, 1.0),
    ),
}


@dataclass(frozen=True)
class QualityRules:
    """A rule-based quality filter, configured with vocabulary files and thresholds.

    Each band extends ``deviations`` robust standard deviations from its group's median. A group
    needs at least ``min_group_texts`` distinct texts that pass the base rules.
    """

    vocabularies: Sequence[str | Path]
    min_words: int = 10
    max_repeat_percent: int = 20
    deviations: float = 4.0
    min_group_texts: int = 20

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and diagnostics per row.

        The diagnostics are ``script``, ``n_tokens``, the fertility metrics, and ``out_of_band``,
        which lists the metrics that fall outside their band.
        """
        columns = [
            *COUNT_COLUMNS,
            "base_failed",
            "kept",
            "script",
            "n_tokens",
            *MEASURES,
            "out_of_band",
        ]
        return self._verdicts(docs).select("key.doc_id", *columns)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, preserving all columns."""
        rejected = self._verdicts(docs).where("NOT kept")
        return remove_rows(docs, rejected.selectExpr("key", "false AS keep_one"))

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        is_repetitive = f"100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        base_failed = expr(f"n_words < {self.min_words} OR {is_repetitive}")
        length_class = floor(log2(col("n_tokens") + 1))
        derived_columns = {"base_failed": base_failed, "length_class": length_class}
        rows = checkpoint(self._measure(docs).withColumns(derived_columns))
        baselines = LookupTable(self._norms(rows.where("NOT base_failed")), "group")
        baseline_columns = [f"norm_by_{grouping[-1]}" for grouping in _GROUPING_SETS]
        for name, group in zip(baseline_columns, _group_keys()):
            rows = baselines.join(rows.withColumn("group", group)).withColumnRenamed(
                "norm", name
            )
        violations = [when(self._is_outside(name), lit(name)) for name in BANDS]
        return (
            rows.withColumn("norm", coalesce(*baseline_columns))
            .withColumn("out_of_band", array_compact(array(*violations)))
            .withColumn("kept", expr("NOT base_failed AND size(out_of_band) = 0"))
        )

    def _measure(self, docs: DataFrame) -> DataFrame:
        if not self.vocabularies:
            raise ValueError("Fertility is measured with at least one vocabulary file")
        files = {str(path): Path(path).read_bytes() for path in self.vocabularies}
        get_meter = once_per_worker(docs.sparkSession, FertilityMeter, files)

        def compute_metrics(texts: pa.Array):
            words = EncodedWords.of(texts)
            starts, hashes = _hash_ngrams(words)
            counts = _base_counts(texts, words)
            counts["n_repeat_words"] = _words_in_repeated_ngrams(words, starts, hashes)
            fertility = get_meter().measure(words, counts["word_chars"])
            return {**counts, **fertility, "family": _min_hashes(words, starts, hashes)}

        lang = col("lang") if "lang" in docs.columns else lit(None)
        texts = docs.select(
            row_key(docs), lang.cast("string").alias("lang"), sanitize_text()
        )
        columns = [f"{name} long" for name in (*COUNT_COLUMNS, "family")]
        columns += [f"{name} double" for name in ("n_tokens", *MEASURES)]
        return map_texts(texts, compute_metrics, ", ".join([*columns, "script string"]))

    def _norms(self, metrics: DataFrame) -> DataFrame:
        """Compute the quartiles of each metric per group, without sampling.

        Each cluster of duplicates and near-duplicates counts once, so a large cluster cannot skew
        the band. Rounding bounds the aggregation state Spark keeps for a group's exact quartiles.
        """
        cluster_metrics = metrics.groupBy(*_GROUPING_SETS[0], "family").agg(
            *(
                F.min(F.round(expr(band.value), 3)).alias(name)
                for name, band in BANDS.items()
            )
        )
        groups = explode(array_distinct(array(*_group_keys())))
        quartiles = [percentile(name, [0.25, 0.5, 0.75]).alias(name) for name in BANDS]
        return (
            cluster_metrics.withColumn("group", groups)
            .groupBy("group")
            .agg(struct(*quartiles).alias("norm"), F.count("*").alias("texts"))
            .where(col("texts") >= self.min_group_texts)
            .drop("texts")
        )

    def _is_outside(self, metric: str) -> Column:
        band = BANDS[metric]
        value = expr(BANDS[metric].value)
        q1, median, q3 = (col("norm")[metric][i] for i in range(3))
        spread = self.deviations * (q3 - q1) / _IQR_PER_STDDEV
        max_widening = when(isnotnull("norm_by_length_class"), _MAX_WIDENING_IN_CLASS)
        widening = least(
            expr(f"1 + {_SHORT_TOKENS} / greatest(n_tokens, 1)"), max_widening
        )
        below, above = (
            greatest(spread, lit(margin)) * widening for margin in band.margins
        )
        in_band = value.between(median - below, median + above)
        return ~(F.round(value, 9).between(*band.limits) & in_band)


def _group_keys() -> list[Column]:
    """Return one struct key per grouping set, with nulls for the columns outside that set."""
    names = _GROUPING_SETS[0]
    return [
        struct(*(when(lit(name in grouping), col(name)).alias(name) for name in names))
        for grouping in _GROUPING_SETS
    ]


def _base_counts(texts: pa.Array, words: EncodedWords) -> dict[str, np.ndarray]:
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.distinct, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": np.array(
            list(map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist()))
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _hash_ngrams(words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each word 5-gram."""
    word_hashes = words.hashes()[words.codes].view(np.int64)
    count = max(len(word_hashes) - _NGRAM_SIZE + 1, 0)
    ngram_hashes = np.zeros(count, np.int64)
    for offset in range(_NGRAM_SIZE):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + count]
    starts = np.flatnonzero(words.owners[:count] == words.owners[_NGRAM_SIZE - 1 :])
    return starts, ngram_hashes[starts]


def _words_in_repeated_ngrams(
    words: EncodedWords, starts: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Count each text's words in repeated n-grams, verifying hash matches word by word."""
    index_bits = len(words.codes).bit_length()
    salted_hashes = hashes + words.owners[starts] * _HASH_MULTIPLIER
    sorted_keys = np.sort(salted_hashes >> index_bits << index_bits | starts)
    same_hash = (sorted_keys[1:] ^ sorted_keys[:-1]) >> index_bits == 0
    is_candidate = (np.append(same_hash, False) | np.append(False, same_hash))[
        : len(sorted_keys)
    ]
    candidates = sorted_keys[is_candidate] & ((1 << index_bits) - 1)

    group_ids = words.owners[candidates]
    for offset in range(_NGRAM_SIZE):
        prefix_keys = group_ids * len(words.distinct) + words.codes[candidates + offset]
        group_ids = (
            pa.array(prefix_keys)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    repeated_starts = candidates[np.bincount(group_ids)[group_ids] > 1]
    covered = np.zeros(len(words.codes), bool)
    covered[repeated_starts[:, None] + np.arange(_NGRAM_SIZE)] = True
    return np.bincount(words.owners[covered], minlength=len(words.counts))


def _min_hashes(
    words: EncodedWords, starts: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return each text's minimum n-gram hash (MinHash), which near-duplicates likely share."""
    min_hashes = np.full(len(words.counts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, words.owners[starts], hashes)
    return min_hashes
