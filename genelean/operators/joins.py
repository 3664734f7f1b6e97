"""Joins between a large, possibly skewed fact table and a smaller lookup table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    greatest,
    isnan,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from genelean.session import (
    get_broadcast_threshold,
    get_group_split_threshold,
    get_rows_per_task,
    get_task_slots,
)
from genelean.workspace import checkpoint, checkpoint_measuring

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_SALT_COLUMNS = ("_fact_salt", "_table_salt")
_SALT_COUNT_COLUMNS = ("_fact_salts", "_table_salts")
# Maximum number of items that Spark's frequent-items sketch can track.
_SKETCH_ITEMS = 1_000_000
_SPLITS_PER_SLOT = 8
_SPLITS_PER_TASK = 2
_KEYS_PER_WORD = 4
_BYTES_PER_WORD = 16


class LookupTable:
    """A reusable lookup table for joins with much larger tables. Null keys never match.

    The table is checkpointed once and its size estimated. A small table is broadcast to avoid
    shuffling the large side. Otherwise both sides are shuffled, with skewed keys on either side
    salted and the number of tasks scaled to the row count.
    Anti joins skip the shuffle for rows ruled out by a Bloom filter, if the filter can be broadcast.
    Additional ``metrics`` are aggregated during the checkpoint and stored in ``measured``.
    """

    def __init__(self, table: DataFrame, on: str | Sequence[str], **metrics: Column):
        self.keys = [on] if isinstance(on, str) else list(on)
        non_null_df = table.where(
            " AND ".join(f"`{key}` IS NOT NULL" for key in self.keys)
        )
        row_bytes_sql = " + ".join(
            _bytes(f"`{f.name}`", f.dataType) for f in table.schema
        )
        total_bytes = expr(f"coalesce(sum({row_bytes_sql}), 0)")
        metrics |= {"bytes": total_bytes, "rows": count("*")}
        self.table, self.measured = checkpoint_measuring(non_null_df, **metrics)
        self.is_small = self.measured["bytes"] <= get_broadcast_threshold(
            table.sparkSession
        )

    def join(
        self, facts_df: DataFrame, how: str = "left", if_large: str = "merge"
    ) -> DataFrame:
        """Join ``facts_df`` to the lookup table, keeping the fact columns first and in order.

        ``if_large`` is the join hint for a table that cannot be broadcast.
        """
        if how not in _JOIN_TYPES:
            raise ValueError(f"A lookup is one of {_JOIN_TYPES}, not {how!r}")
        if self.is_small:
            joined_df = facts_df.join(broadcast(self.table), self.keys, how)
        elif (
            how == "left_anti"
            and (flagged_df := self._mark_possible_matches(facts_df)) is not None
        ):
            candidates_df = checkpoint(flagged_df.where("_possible").drop("_possible"))
            unmatched_df = self._shuffled_join(candidates_df, how, if_large)
            joined_df = (
                flagged_df.where("NOT _possible")
                .drop("_possible")
                .unionByName(unmatched_df)
            )
        else:
            joined_df = self._shuffled_join(facts_df, how, if_large)
        fact_cols = facts_df.columns
        return joined_df.select(
            *fact_cols, *(name for name in joined_df.columns if name not in fact_cols)
        )

    def _key(self) -> Column:
        """Return a non-null join key hash, casting to the table's types so that both sides agree."""
        schema = self.table.schema
        return xxhash64(
            *(col(name).try_cast(schema[name].dataType) for name in self.keys)
        )

    def _mark_possible_matches(self, facts_df: DataFrame) -> DataFrame | None:
        """Add a ``_possible`` flag from a blocked Bloom filter (four bits of one word per key).

        Returns ``None`` if the filter is too large to broadcast.
        """
        num_words = self.measured["rows"] // _KEYS_PER_WORD + 1
        if num_words * _BYTES_PER_WORD > get_broadcast_threshold(facts_df.sparkSession):
            return None
        bit_positions = (
            f"int(shiftright(_key, {shift}) & 63)" for shift in (40, 46, 52, 58)
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, {position})" for position in bit_positions
        )

        def add_bloom_columns(df: DataFrame) -> DataFrame:
            hashed_df = df.withColumn("_key", self._key())
            return hashed_df.withColumns(
                {"_word": pmod("_key", lit(num_words)), "_bits": expr(bitmask_sql)}
            )

        bloom_filter_df = (
            add_bloom_columns(self.table)
            .groupBy("_word")
            .agg(bit_or("_bits").alias("_held"))
        )
        probed_df = add_bloom_columns(facts_df).join(
            broadcast(bloom_filter_df), "_word", "left"
        )
        return probed_df.select(
            *facts_df.columns, expr("(_held & _bits) <=> _bits AS _possible")
        )

    def _shuffled_join(self, facts_df: DataFrame, how: str, hint: str) -> DataFrame:
        join_keys, key_hash = self.keys, self._key()
        lookup_df = (
            self.table
            if how in ("inner", "left")
            else self.table.select(*join_keys).distinct()
        )

        def measure_skew(min_splits: int = 0) -> tuple[DataFrame, dict[str, int]]:
            fact_skew_df = _find_skewed_keys(facts_df, key_hash, "_fact", min_splits)
            return checkpoint_measuring(
                fact_skew_df.join(
                    _find_skewed_keys(lookup_df, key_hash, "_table", min_splits),
                    "_key",
                    "full",
                ),
                keys=count("_key"),
                rows=F.max(greatest("_fact_rows", "_table_rows")),
            )

        skew_df, metrics = measure_skew()
        num_tasks = math.ceil(
            metrics["rows"] / get_rows_per_task(facts_df.sparkSession)
        )
        if _SPLITS_PER_TASK * num_tasks > _SPLITS_PER_SLOT * get_task_slots(
            facts_df.sparkSession
        ):
            # At this row count, splits sized by the number of slots would be too large for a task.
            skew_df, metrics = measure_skew(_SPLITS_PER_TASK * num_tasks)

        def repartition_and_join(
            left_df: DataFrame, right_df: DataFrame, on: list[str]
        ) -> DataFrame:
            if num_tasks > get_task_slots(facts_df.sparkSession):
                left_df = left_df.repartition(num_tasks, *on)
                right_df = right_df.repartition(num_tasks, *on)
            return left_df.join(right_df.hint(hint), on, how)

        if not metrics["keys"]:
            return repartition_and_join(facts_df, lookup_df, join_keys)

        skewed_keys_df = skew_df.where("_key IS NOT NULL").select(
            "_key", *_SALT_COUNT_COLUMNS
        )
        left_df = _add_salt_columns(
            facts_df, key_hash, skewed_keys_df, own="_fact", other="_table"
        )
        right_df = _add_salt_columns(
            lookup_df, key_hash, skewed_keys_df, own="_table", other="_fact"
        )
        right_df = right_df.drop(*_SALT_COUNT_COLUMNS).withColumn("_found", lit(True))
        joined_df = repartition_and_join(
            left_df, right_df, [*join_keys, *_SALT_COLUMNS]
        )
        if how == "left":
            # A key that is skewed in the lookup table always matches, but not necessarily for
            # every salt. Drop the unmatched replicas.
            joined_df = joined_df.where("_found OR _table_salts = 1")
        return joined_df.drop("_found", *_SALT_COLUMNS, *_SALT_COUNT_COLUMNS)


def lookup(
    facts_df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a one-off lookup join; see ``LookupTable``."""
    return LookupTable(table, on).join(facts_df, how)


def constant_join_key(finite_col: str) -> Column:
    """Return a join key shared by all rows.

    A literal would be constant-folded, resulting in a nested-loop join.
    """
    return isnan(finite_col).alias("_all")


def _find_skewed_keys(
    df: DataFrame, key_hash: Column, side: str, min_splits: int = 0
) -> DataFrame:
    """Find skewed keys and their salt counts in one scan, without shuffling the input rows.

    A key is skewed if its row count exceeds both the group split threshold and the size of one
    equal split of the input. The target is ``min_splits`` splits, and at least eight per task slot.
    Counts come from a frequent-items sketch, whose error affects only the salt counts, never the
    join result. Each output row also includes the total row count of ``df``; if no key is skewed,
    that count is returned in a single row with a null key.
    """
    spark = df.sparkSession
    num_splits = min(
        max(min_splits, _SPLITS_PER_SLOT * get_task_slots(spark)), _SKETCH_ITEMS // 8
    )
    sketch_df = df.select(key_hash.alias("_key")).selectExpr(
        f"approx_top_k(_key, {num_splits}, {8 * num_splits}) AS frequent",
        f"greatest({get_group_split_threshold(spark)}, count(*) div {num_splits}) AS piece",
        f"count(*) AS {side}_rows",
    )
    skewed_keys_df = sketch_df.selectExpr(
        "*", "inline_outer(filter(frequent, key -> key.count > piece))"
    )
    return skewed_keys_df.selectExpr(
        "item AS _key", f"ceil(count / piece) AS {side}_salts", f"{side}_rows"
    )


def _add_salt_columns(
    df: DataFrame, key_hash: Column, skewed_keys_df: DataFrame, own: str, other: str
) -> DataFrame:
    """Assign each row a salt for its ``own`` side and replicate it for each ``other`` side salt.

    Salts do not depend on row order, so task retries partition rows identically. Hashing in the
    partition ID spreads duplicate rows across salts. Skewed null keys are also salted.
    """
    hashable_cols = [
        f"`{f.name}`" for f in df.schema if "map<" not in f.dataType.simpleString()
    ]
    return (
        df.withColumn("_spread", xxhash64(*hashable_cols, spark_partition_id()))
        .withColumn("_key", key_hash)
        .join(broadcast(skewed_keys_df), "_key", "left")
        .fillna(1, _SALT_COUNT_COLUMNS)
        .withColumn(f"{own}_salt", pmod("_spread", f"{own}_salts"))
        .withColumn(f"{other}_salt", expr(f"explode(sequence(0L, {other}_salts - 1))"))
        .drop("_key", "_spread")
    )


def _bytes(value_sql: str, data_type: DataType) -> str:
    """Build SQL for an upper bound on a value's size in bytes in Spark's row format."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            ["16L", *(_bytes(f"{value_sql}.`{f.name}`", f.dataType) for f in data_type)]
        )
    if isinstance(data_type, ArrayType):
        item_bytes_sql = _bytes("item", data_type.elementType)
        return f"coalesce(aggregate({value_sql}, 24L, (total, item) -> total + {item_bytes_sql}), 8L)"
    return "8L"
