"""Utilities for processing full texts in size-bounded blocks within Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import filterfalse
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

WORD = r"[^\x20\x09-\x0D]+"

_BLOCK_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CACHE_BYTES = 48 << 20
_ENTRY_BYTES = 130


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def configure_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few blocks, unless the session already configures a size.

    Each batch is buffered several times in transit to Python, all in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 7 * _BLOCK_BYTES // 2)


def block_ranges(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of at most 1 MiB of text; a larger text gets its own slice."""
    offsets = np.concatenate([[0], pc.binary_length(texts).to_numpy().cumsum()])
    start = 0
    while start < len(texts):
        limit = (
            int(np.searchsorted(offsets, offsets[start] + _BLOCK_BYTES, side="right"))
            - 1
        )
        end = max(limit, start + 1)
        yield slice(start, end)
        start = end


def map_texts(
    rows: DataFrame, function: Callable[[pa.Array], Mapping[str, Any]], schema: str
) -> DataFrame:
    """Replace the non-null ``text`` column with the columns ``function`` computes per block."""
    configure_small_batches(rows.sparkSession)
    passthrough_schema = rows.drop("text").schema.toNullable()
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    names = passthrough_schema.names
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches):
        for batch in batches:
            for block in (batch[span] for span in block_ranges(batch["text"])):
                columns = {name: block[name] for name in names} | function(
                    block["text"]
                )
                yield pa.record_batch(columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_batches, output_schema)


@dataclass(frozen=True)
class EncodedWords:
    """The dictionary-encoded words of a block of texts, in their original order.

    Word ``i`` is ``distinct[codes[i]]`` and belongs to text ``owners[i]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace, consistent with ``WORD``, and encode the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.not_equal(words, "")
        row_ids = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
        encoded = words.filter(non_empty).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary,
            codes,
            row_ids,
            np.bincount(row_ids, minlength=len(texts)),
        )

    def total(self, word_values) -> np.ndarray:
        """Sum ``word_values``, one integer per distinct word, over the words of each text."""
        prefix_sums = np.concatenate(
            [[0], np.asarray(word_values)[self.codes].cumsum()]
        )
        return np.diff(prefix_sums[self.counts.cumsum()], prepend=0)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across blocks."""
        word_bytes = as_list(self.distinct.cast(pa.binary()))
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


class WordCache:
    """A cache of the bytes computed for each word, limited to about 48 MB.

    When full, it evicts the newest quarter. Frequent words tend to appear early and so stay cached.
    """

    def __init__(self):
        self._known, self._bytes = {}, 0

    def lookup(
        self, words: list[str], compute: Callable[[list[str]], list[bytes]]
    ) -> list[bytes]:
        """Return the bytes for each word, computing all cache misses in one batch."""
        if self._bytes > _CACHE_BYTES:
            while self._bytes > 0.75 * _CACHE_BYTES:
                word, value = self._known.popitem()
                self._bytes -= _ENTRY_BYTES + len(word) + len(value)
        if misses := list(dict.fromkeys(filterfalse(self._known.__contains__, words))):
            values = compute(misses)
            self._known.update(zip(misses, values))
            self._bytes += _ENTRY_BYTES * len(misses) + sum(map(len, misses + values))
        return list(map(self._known.__getitem__, words))


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def unpack_lists(packed: list[bytes]) -> pa.ListArray:
    """Decode byte strings of packed 32-bit integers into an Arrow list array."""
    offsets = np.concatenate(
        [[0], np.fromiter(map(len, packed), np.int64).cumsum() // 4]
    )
    values = np.frombuffer(b"".join(packed), np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def once_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *arguments
) -> Callable[[], T]:
    """Return a getter for tasks that lazily caches ``build(*arguments)`` once per Python worker.

    The arguments are broadcast, so they must be plain, fixed-size values such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_create() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = build(*state["arguments"])
        return state["built"]

    return get_or_create


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(folder, name)
