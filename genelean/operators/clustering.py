"""Cluster rows by a hash of their key (the slot) to enable data skipping for key lookups.

Parquet stores min/max statistics of the hash for every row group and page. Readers filter on the
ranges that contain their keys, and predicate pushdown skips everything else.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    pmod,
    shiftleft,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from genelean.operators.joins import LookupTable

WRITE_OPTIONS = {"parquet.page.row.count.limit": "512"}

_SLOT_COLUMN = "_slot"
_LOW_BITS = 31
_MAX_SLOTS = 1 << 16
_MAX_RANGES = 256


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the slot column, then range-partition and sort by it. A hot key may span several files."""
    hashed_df = df.withColumns(
        {_SLOT_COLUMN: _slot(keys), "_origin": spark_partition_id()}
    )
    return (
        hashed_df.repartitionByRange(_SLOT_COLUMN, "_origin")
        .drop("_origin")
        .sortWithinPartitions(_SLOT_COLUMN)
    )


class KeySet:
    """The keys of a lookup table, and a bounded number of slot ranges that cover them."""

    def __init__(self, keys: LookupTable):
        self._keys = keys
        # Drop low bits until at most _MAX_SLOTS distinct slots remain; the last shift guarantees it.
        for shift in (0, _LOW_BITS, 2 * _LOW_BITS - _MAX_SLOTS.bit_length() + 1):
            slot_prefixes_df = keys.table.select(
                shiftright(_slot(keys.keys), shift)
            ).distinct()
            slots = np.sort(
                slot_prefixes_df.limit(_MAX_SLOTS + 1).toArrow()[0].to_numpy()
            )
            if len(slots) <= _MAX_SLOTS:
                break
        largest_gap_indices = np.sort(np.argsort(np.diff(slots))[1 - _MAX_RANGES :])
        slot_groups = [
            group for group in np.split(slots, largest_gap_indices + 1) if len(group)
        ]
        self._ranges = [
            (group[0] << shift, (group[-1] + 1 << shift) - 1) for group in slot_groups
        ]

    def near(self, clustered_df: DataFrame) -> DataFrame:
        """Prune a ``cluster_by_keys`` table to the slot ranges using a pushdown filter."""
        if 2 * sum(high - low for low, high in self._ranges) > 1 << 2 * _LOW_BITS:
            # The filter would skip under half of the rows, which does not justify its per-row cost.
            return clustered_df
        predicates = [
            f"{_SLOT_COLUMN} >= {low} AND {_SLOT_COLUMN} <= {high}"
            for low, high in self._ranges
        ]
        return clustered_df.where(_balanced_or(predicates))

    def pick(self, clustered_df: DataFrame) -> DataFrame:
        """Return the rows of a ``cluster_by_keys`` table that match one of the keys."""
        return self._keys.join(self.near(clustered_df).drop(_SLOT_COLUMN), "left_semi")


def _slot(keys: Sequence[str]) -> Column:
    """Hash the keys, taking the high bits from the first column to co-locate each model's rows."""
    high_bits, low_bits = (
        pmod(xxhash64(*cols), lit(1 << _LOW_BITS)) for cols in (keys[:1], keys)
    )
    return shiftleft(high_bits, _LOW_BITS) + low_bits


def _balanced_or(predicates: Sequence[str]) -> str:
    """Combine predicates in a balanced OR tree; a long chain would overflow the planner's stack."""
    if len(predicates) <= 1:
        return predicates[0] if predicates else "false"
    return f"({_balanced_or(predicates[: len(predicates) // 2])}) OR ({_balanced_or(predicates[len(predicates) // 2 :])})"
