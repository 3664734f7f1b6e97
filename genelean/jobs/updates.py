"""Apply score updates and metadata deliveries to stored tables without a full rebuild."""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import first, lit, lower, unix_micros

from genelean.operators.joins import LookupTable
from genelean.operators.ranking import last_per_group, top_k_per_group
from genelean.session import run_concurrently
from genelean.sources.deliveries import ARRIVAL_ORDER, Deliveries, collect_file_listing
from genelean.sources.metadata import (
    collect_column_types,
    infer_types,
    listed_models,
    parse_typed_table,
)
from genelean.sources.schemas import EFFECT_COLUMNS, EFFECT_KEY, LABEL_COLUMNS
from genelean.sources.stored import StoredTable, Warehouse, WriteReport
from genelean.workspace import checkpoint

MERGED_EFFECTS = "merged_gene_effects"
REJECTED_UPDATES = "rejected_updates"
UPSERTED_METADATA = "upserted_model_metadata"

UPDATE_ORDER = ("measured_at", "update_id")
KEY_NOT_NULL_SQL = " AND ".join(f"{column} IS NOT NULL" for column in EFFECT_KEY)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per non-null key by measurement time, including withdrawals."""
    return last_per_group(updates.where(KEY_NOT_NULL_SQL), EFFECT_KEY, UPDATE_ORDER)


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates that have a null in any key column."""
    return updates.where(f"NOT ({KEY_NOT_NULL_SQL})").distinct()


def merge_score_updates(
    effects: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> WriteReport:
    """Write the long table with each key's rows replaced or deleted by its latest update."""
    latest_updates = get_latest_updates(updates).select(
        *EFFECT_COLUMNS, "update_id", "withdrawn"
    )
    update_lookup = LookupTable(latest_updates, EFFECT_KEY)
    unchanged = update_lookup.join(effects, "left_anti")
    upserts = update_lookup.table.where("NOT withdrawn").drop("withdrawn")
    merged = unchanged.unionByName(upserts, allowMissingColumns=True)
    report, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(MERGED_EFFECTS).overwrite(merged),
        lambda: warehouse.table(REJECTED_UPDATES).overwrite(rejected_updates(updates)),
    )
    return report


def upsert_metadata(
    existing: DataFrame, metadata: Deliveries, warehouse: Warehouse
) -> WriteReport:
    """Write the model table with the latest file's labels upserted and an ``outcome`` per row.

    Each model in the file is deduplicated to one row, which takes its non-label columns from one
    of the model's existing rows.
    """
    incoming = LookupTable(listed_models(metadata.newest()).drop("file_id"), "model_id")
    unchanged = incoming.join(existing, "left_anti").withColumn("outcome", lit("kept"))
    matched = incoming.join(existing, "left_semi").withColumn(
        "outcome", lit("replaced")
    )
    existing_attrs = last_per_group(matched, ["model_id"], matched.columns).drop(
        *LABEL_COLUMNS
    )
    upserts = incoming.table.join(existing_attrs, "model_id", "left").fillna(
        {"outcome": "inserted"}
    )
    return warehouse.table(UPSERTED_METADATA).overwrite(unchanged.unionByName(upserts))


def metadata_table(warehouse: Warehouse, file_path: str) -> StoredTable:
    """Return the schema-validated target table for the metadata files at ``file_path``."""
    return warehouse.table(
        f"checked_metadata/path-{quote(file_path, safe='').replace('%', '=')}"
    )


def load_with_schema_check(metadata: Deliveries, warehouse: Warehouse) -> DataFrame:
    """Overwrite each path's table with its files in arrival order, rejecting incompatible schemas.

    A path's first file defines the schema. Column names are case-insensitive, and only the first
    of any duplicates is used. Returns the validation result for each column of every later file.
    """
    arrival_window = Window.partitionBy("file_path").orderBy(*ARRIVAL_ORDER)
    files = metadata.files.select(
        "file_path",
        "file_id",
        unix_micros("arrived_at").alias("arrived"),
        first("file_id").over(arrival_window).alias("first_id"),
    )
    inferred_types = infer_types(metadata).withColumn("name", lower("column_name"))
    column_types = checkpoint(
        top_k_per_group(inferred_types, ["file_id", "name"], ["column_no"], 1)
    )
    verdicts = checkpoint(
        _compare_schemas(column_types, files.where("file_id != first_id"))
    )

    columns_by_file = defaultdict(list)
    for column in collect_column_types(column_types):
        columns_by_file[column.file_id].append(column)
    accepted_files = collect_file_listing(
        files.join(verdicts.where("NOT accepted"), "file_id", "left_anti")
    )
    sorted_files = accepted_files.sort_by(
        [("arrived", "ascending"), ("file_id", "ascending")]
    )
    for file in (Row(**entry) for entry in sorted_files.to_pylist()):
        table = metadata_table(warehouse, file.file_path)
        arrival = [file.arrived, file.file_id]
        latest = table.latest()
        file_columns = columns_by_file[file.file_id]
        if columns_by_file[file.first_id] and (
            latest is None or latest.tags["arrival"] < arrival
        ):
            df = (
                parse_typed_table(metadata.only([file.file_id]), file_columns)
                if file_columns
                else table.read().limit(0)
            )
            table.overwrite(df, arrival=arrival)
    return verdicts


def _compare_schemas(column_types: DataFrame, later_files: DataFrame) -> DataFrame:
    schemas = column_types.select("file_id", "name", "inferred_type")
    expected = later_files.join(
        schemas.toDF("first_id", "column_name", "stored_type"), "first_id"
    )
    incoming = later_files.join(
        schemas.toDF("file_id", "column_name", "offered_type"), "file_id"
    )
    return (
        expected.join(incoming, ["file_id", "column_name"], "full")
        .selectExpr(
            "file_id",
            "column_name",
            "stored_type",
            "offered_type",
            """CASE WHEN stored_type IS NULL THEN 'added' WHEN offered_type IS NULL THEN 'missing'
                    WHEN stored_type = offered_type THEN 'same'
                    ELSE 'type_changed' END AS verdict""",
        )
        .selectExpr(
            "*",
            "every(verdict IN ('same', 'missing')) OVER (PARTITION BY file_id) AS accepted",
        )
    )
