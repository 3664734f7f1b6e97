"""Helpers for applying filter results computed on narrow projections to the full documents.

Ids may be null or duplicated, so each row is identified by its id and a hash of all its columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, first, isnull, struct, xxhash64

from genelean.operators.joins import LookupTable
from genelean.sources.schemas import column_named


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key(docs: DataFrame) -> Column:
    """Build a non-null ``key`` shared only by identical rows. It sorts by id, nulls last."""
    columns = [column_named(name) for name in docs.columns]
    digest = xxhash64(
        *(c.cast("string") for c in columns), *(c.isNull() for c in columns)
    )
    id_is_null = isnull("doc_id").alias("no_id")
    return struct(id_is_null, doc_id(), digest.alias("digest")).alias("key")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def remove_rows(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Return ``docs`` without the rows listed in ``removals`` as ``(key, keep_one)``.

    If ``keep_one`` is true, the identical rows with that key are deduplicated to one row instead.
    """
    removal_lookup = LookupTable(removals, "key", survivors=count_if("keep_one"))
    keyed = docs.select(row_key(docs), row_struct())
    # If a shuffle is needed, use a hash join to avoid sorting the texts.
    result = removal_lookup.join(keyed, "left_anti", if_large="shuffle_hash")
    if removal_lookup.measured["survivors"]:
        duplicates = LookupTable(removal_lookup.table.where("keep_one"), "key").join(
            keyed, "left_semi"
        )
        result = result.unionByName(
            duplicates.groupBy("key").agg(first("row").alias("row"))
        )
    return result.select("row.*")
