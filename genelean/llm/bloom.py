"""A blocked Bloom filter (Putze, Sanders and Singler 2007) using only DataFrame operations.

Each key sets one bit in each of the eight words of a single 512-bit block, so a membership test
reads one row of the filter. The filter is a table of blocks built by an aggregation, and is never
collected unless its measured size is small enough to broadcast.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, pmod, xxhash64

from genelean.operators.joins import LookupTable

_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]


class BlockedBloomFilter:
    """Bloom filter over a column of ``count`` keys; ~0.1% false positives at 16 bits per key."""

    def __init__(
        self, keys: DataFrame, key_col: str, count: int, bits_per_key: float = 16
    ):
        self._column = key_col
        self._block_count = max(
            1, math.ceil(count * bits_per_key / (64 * len(_WORD_COLUMNS)))
        )
        words = [bit_or(mask).alias(word) for word, mask in self._bits().items()]
        self._blocks = LookupTable(keys.groupBy(self._block()).agg(*words), "_block")

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` that is false where the key is definitely absent."""
        bit_checks = (
            col(word).bitwiseAND(mask) != 0 for word, mask in self._bits().items()
        )
        might_contain = col(self._column).isNotNull() & coalesce(
            reduce(and_, bit_checks), lit(False)
        )
        with_block = self._blocks.join(df.select("*", self._block()))
        return with_block.select(*df.columns, might_contain.alias(flag_col))

    def _block(self) -> Column:
        return pmod(xxhash64(self._column), lit(self._block_count)).alias("_block")

    def _bits(self) -> dict[str, Column]:
        """Return a single-bit mask for each word, each selected by six bits of a second hash."""
        second_hash = f"xxhash64(xxhash64(`{self._column}`))"
        return {
            word: expr(
                f"shiftleft(1L, int(shiftright({second_hash}, {6 * index}) & 63))"
            )
            for index, word in enumerate(_WORD_COLUMNS)
        }
