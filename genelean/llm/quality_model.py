"""A quality classifier: a factorisation machine (Rendle 2010) on words, structure and metadata.

Each feature has a weight and a latent vector, and a pairwise interaction is the dot product of two
latent vectors. The sum over all pairs is half of (the square of the sum minus the sum of the
squares), so scoring is linear in text length.

Null text is scored as an empty string, and null metadata is treated as a separate category. Texts
are never truncated. Scoring is deterministic and depends only on the text and the specified
metadata columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    floor,
    lit,
    log1p,
    pmod,
    signum,
    size,
    xxhash64,
)
from pyspark.sql.types import NumericType

from genelean.llm.rows import doc_id
from genelean.llm.texts import (
    EncodedWords,
    block_ranges,
    configure_small_batches,
    sanitize_text,
)
from genelean.llm.training import minimise_with_adam
from genelean.operators.blocks import flatten_lists, map_blocks, owners
from genelean.workspace import checkpoint

MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_VALUES = 4_000_000

# Character classes whose relative frequencies are used as structural features.
_CHARACTER_CLASSES = (
    r"\p{Lu}",
    r"\p{N}",
    r"[.,;:]",
    r"[!?]",
    r"[^\p{L}\p{M}\p{N}.,;:!?]",
)
# Feature index layout: structural statistics first, then hash buckets for words and metadata.
_STATISTICS = len(_CHARACTER_CLASSES) + 8
_BUCKETS = 1 << 15
_FEATURES = _STATISTICS + _BUCKETS
_METADATA_VALUE = 0.25
_STEPS = 400
_BATCH_ROWS = 64
_RATE = 0.05
_PENALTY = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """Non-empty CSR rows: row r starts at ``offsets[r]`` in ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row. Expects one term per stored value."""
        return np.add.reduceat(terms, self.offsets[:-1])


@dataclass(frozen=True)
class FactorizationMachine:
    """A second-order factorisation machine. ``factors`` has shape ``(rank, n_features)``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds of label 1 and its weighted sum of latent vectors."""
        factor_sums = np.stack(
            [rows.sums(f[rows.features] * rows.values) for f in self.factors]
        )
        sum_squares = rows.sums(
            (self.factors**2).sum(axis=0)[rows.features] * rows.values**2
        )
        linear = rows.sums(self.weights[rows.features] * rows.values)
        return self.bias + linear + (sum(factor_sums**2) - sum_squares) / 2, factor_sums

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the L2-regularised mean log-loss for each parameter array."""
        logits, factor_sums = self.logits(rows)
        errors = (_sigmoid(logits) - labels) / len(labels)
        sizes = np.diff(rows.offsets)
        grads = errors.repeat(sizes) * rows.values

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, terms, len(self.weights))

        pair_grads = np.stack(
            [sum_by_feature(grads * total.repeat(sizes)) for total in factor_sums]
        )
        factor_grads = pair_grads + self.factors * (
            _PENALTY - sum_by_feature(grads * rows.values)
        )
        return [
            errors.sum(keepdims=True),
            sum_by_feature(grads) + _PENALTY * self.weights,
            factor_grads,
        ]


@dataclass(frozen=True)
class QualityModel:
    """A fitted, fixed-size model (2.4 MB at rank 8) and its input metadata columns."""

    machine: FactorizationMachine
    metadata: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        rank: int = 8,
        max_rows: int = MAX_TRAINING_ROWS,
        max_values: int = MAX_TRAINING_VALUES,
        seed: int = 0,
    ) -> QualityModel:
        """Train on the documents listed in ``labels`` as ``(doc_id, label)``, where 1 means good.

        Documents are sampled by id hash, up to ``max_rows`` documents and ``max_values`` feature
        values. Null ids and labels other than 0 and 1 are dropped, and conflicting labels are
        averaged. If no documents are labelled, every score is 0.5.
        """
        sample = _collect_training_sample(
            docs, labels, metadata, max_rows, max_values, seed
        )
        rng = np.random.default_rng(seed)
        init_std = 0.01 if sample.num_rows else 0.0
        parameters = (
            np.zeros(1),
            np.zeros(_FEATURES),
            rng.normal(0, init_std, (rank, _FEATURES)),
        )
        machine = FactorizationMachine(*parameters)

        def compute_batch_gradients() -> list[np.ndarray]:
            batch = sample.take(
                rng.integers(sample.num_rows, size=_BATCH_ROWS)
            ).to_batches()[0]
            features = batch["features"]
            values = flatten_lists(batch["values"]).astype(np.float64)
            rows = SparseRows(
                features.offsets.to_numpy(), flatten_lists(features).astype(int), values
            )
            return machine.gradients(rows, batch["label"].to_numpy())

        minimise_with_adam(
            parameters, compute_batch_gradients, _STEPS if sample.num_rows else 0, _RATE
        )
        return cls(machine, tuple(metadata))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's probability of label 1 as ``(doc_id, score)``, without a shuffle."""
        return docs.select(doc_id(), self._probability(docs).alias("score"))

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, preserving all columns."""
        return docs.where(self._probability(docs) >= threshold)

    def _probability(self, docs: DataFrame) -> Column:
        configure_small_batches(docs.sparkSession)
        machine = self.machine

        @arrow_udf("double")
        def predict_probability(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            blocks = (
                featurize(texts[span], metadata[span]) for span in block_ranges(texts)
            )
            return pa.array(
                _sigmoid(np.concatenate([machine.logits(b)[0] for b in blocks]))
            )

        return predict_probability(
            sanitize_text(), _metadata_buckets(docs, self.metadata)
        )


def featurize(texts: pa.Array, metadata_buckets: pa.Array) -> SparseRows:
    """Build features from text structure, square-rooted hashed term frequencies and metadata."""
    words = EncodedWords.of(texts)
    buckets = (words.hashes() % _BUCKETS).astype(np.int64)[words.codes]
    row_bucket_keys, counts = np.unique(
        words.owners * _BUCKETS + buckets, return_counts=True
    )
    word_rows, word_buckets = np.divmod(row_bucket_keys, _BUCKETS)
    statistics = _structure_features(texts, words)
    dense_rows, dense_features = np.indices(statistics.shape).reshape(2, -1)
    meta_ids = flatten_lists(metadata_buckets)

    rows = np.concatenate([dense_rows, word_rows, owners(metadata_buckets)])
    features = np.concatenate(
        [dense_features, _STATISTICS + word_buckets, _STATISTICS + meta_ids]
    )
    word_values = np.sqrt(counts / words.counts[word_rows])
    values = np.concatenate(
        [statistics.ravel(), word_values, np.full(len(meta_ids), _METADATA_VALUE)]
    )
    order = rows.argsort(kind="stable")
    offsets = np.concatenate([[0], np.bincount(rows).cumsum()])
    return SparseRows(offsets, features[order], values[order])


def _structure_features(texts: pa.Array, words: EncodedWords) -> np.ndarray:
    """Return one row of structural statistics per text, each scaled to roughly [0, 2]."""
    n_words = np.maximum(words.counts, 1)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    n_chars = np.maximum(words.total(lengths), 1)
    class_counts = (
        pc.count_substring_regex(words.distinct, regex) for regex in _CHARACTER_CLASSES
    )

    def compute_word_fraction(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(n_words)) / n_words

    same_text = words.owners[1:] == words.owners[:-1]
    bigram_rows = words.owners[1:][same_text]
    first = words.codes[:-1][same_text]
    second = words.codes[1:][same_text]
    bigrams = np.sort((first * len(lengths) + second) * len(n_words) + bigram_rows)
    columns = [
        *(2 * np.sqrt(words.total(counts) / n_chars) for counts in class_counts),
        np.log1p(words.counts) / 10,
        np.minimum(n_chars / n_words / 5, 2),
        2 * words.total(lengths == 1) / n_words,
        2 * words.total((lengths > 1) & (lengths <= 3)) / n_words,
        2 * words.total(lengths > 12) / n_words,
        np.sqrt(np.minimum(pc.count_substring(texts, "\n").to_numpy() / n_words, 1)),
        2 * compute_word_fraction(bigram_rows[first == second]),
        2
        * compute_word_fraction(
            bigrams[1:][bigrams[1:] == bigrams[:-1]] % len(n_words)
        ),
    ]
    return np.stack(columns, axis=1)


def _metadata_buckets(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each metadata value to a bucket, first binning numbers on a signed log scale."""
    buckets = []
    for name in metadata:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = floor(signum(value) * log1p(F.abs(value.cast("double"))))
        buckets.append(pmod(xxhash64(lit(name), value.cast("string")), lit(_BUCKETS)))
    return array(*buckets).cast("array<long>").alias("metadata")


def _collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str],
    max_rows: int,
    max_values: int,
    seed: int,
) -> pa.Table:
    """Collect a sample of ``(label, features, values)``, ordered independently of partitioning."""
    valid_labels = labels.select(doc_id(), col("label").cast("double")).where(
        "label IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
        .limit(max_rows)
    )
    inputs = docs.select(doc_id(), sanitize_text(), _metadata_buckets(docs, metadata))
    sample_key = xxhash64("doc_id", "text", "metadata", lit(seed)).alias("draw")
    labelled = inputs.join(broadcast(sampled_labels), "doc_id").select(
        sample_key, "label", "text", "metadata"
    )

    def featurize_batch(batch):
        for block in (batch[span] for span in block_ranges(batch["text"])):
            rows = featurize(block["text"], block["metadata"])
            offsets = pa.array(rows.offsets, pa.int32())
            yield {
                "draw": block["draw"],
                "label": block["label"],
                "features": pa.ListArray.from_arrays(
                    offsets, rows.features.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(
                    offsets, rows.values.astype(np.float32)
                ),
            }

    schema = "draw long, label double, features array<int>, values array<float>"
    featurized = checkpoint(
        map_blocks(labelled.dropDuplicates(["draw"]), featurize_batch, schema)
    )
    sizes = featurized.select("draw", size("values").alias("size"))
    candidates = sizes.orderBy("draw").limit(max_rows).toArrow()
    selected_keys = candidates["draw"].to_numpy()[
        candidates["size"].to_numpy().cumsum() <= max_values
    ]
    in_sample = (
        col("draw") <= int(selected_keys[-1]) if len(selected_keys) else lit(False)
    )
    return featurized.where(in_sample).toArrow().sort_by("draw").combine_chunks()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
