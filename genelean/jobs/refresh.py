"""Incrementally refresh the three tables of a build as matrix and metadata files change.

The tables are refreshed in place, so readers can keep loading them by name. A matrix change
rewrites only the rows for its path; a metadata change rewrites only the enriched rows.

Each metadata table version records its source file, and the ledger records the metadata version
used to enrich each path. Both are written after the rows they describe, so a rerun after an
interruption at any point picks up exactly the remaining work.
"""

from __future__ import annotations

from collections.abc import Sequence
from operator import itemgetter

from genelean.jobs.build import METADATA, file_stamps, ingest_metadata, stored_labels
from genelean.jobs.releases import ReleaseLoader
from genelean.sources.deliveries import ARRIVAL_ORDER, Deliveries, list_files
from genelean.sources.releases import ReleaseTables
from genelean.sources.stored import Warehouse

_arrival = itemgetter(*ARRIVAL_ORDER)


def is_built(warehouse: Warehouse) -> bool:
    """Return whether the warehouse contains a completed build."""
    return (
        ReleaseTables(warehouse).ledger.exists() and warehouse.table(METADATA).exists()
    )


def refresh_all(
    matrices: Deliveries, metadata: Deliveries, warehouse: Warehouse
) -> list[int]:
    """Apply the files that arrived after the loaded ones, in order, and return the loaded ids.

    A matrix replaces the rows for its path, and a metadata file replaces all metadata. A file is
    skipped if its modification time matches that of the file it would replace. An older
    modification time also counts as a change.
    """
    loaded_file = latest_file = _get_loaded_metadata_file(warehouse)
    for file in sorted(file_stamps(metadata.files), key=_arrival):
        if latest_file is None or (
            _arrival(file) > _arrival(latest_file)
            and file["modified_at"] != latest_file["modified_at"]
        ):
            latest_file = file
    changed_ids = [] if latest_file is loaded_file else [latest_file["file_id"]]
    if changed_ids:
        ingest_metadata(metadata.only(changed_ids), warehouse)
    return changed_ids + _create_loader(warehouse).load_changed(matrices)


def poll_files(
    matrix_paths: Sequence[str], metadata_path: str, warehouse: Warehouse
) -> list[int]:
    """Poll CSV files once, reload those whose modification time changed, and return their ids.

    Unchanged files are not opened. If a file is missing, its existing rows are retained.
    """
    spark = warehouse.spark
    loaded_file = _get_loaded_metadata_file(warehouse)
    (modified_at,) = (
        list_files(spark, [metadata_path])
        .selectExpr("max(unix_micros(modified_at))")
        .first()
    )
    changed_ids = []
    if loaded_file is None or modified_at not in (None, loaded_file["modified_at"]):
        ingest_metadata(
            Deliveries.from_csv(spark, metadata_path, "metadata"), warehouse
        )
        changed_ids = [_get_loaded_metadata_file(warehouse)["file_id"]]
    return changed_ids + _create_loader(warehouse).poll(matrix_paths)


def _get_loaded_metadata_file(warehouse: Warehouse) -> dict[str, int] | None:
    latest = warehouse.table(METADATA).latest()
    return latest.tags.get("file") if latest else None


def _create_loader(warehouse: Warehouse) -> ReleaseLoader:
    latest = warehouse.table(METADATA).latest()
    if latest is None:
        raise FileNotFoundError(f"There is no table {METADATA} in {warehouse.path}")
    return ReleaseLoader(
        warehouse, stored_labels(warehouse, latest.number), latest.number
    )
