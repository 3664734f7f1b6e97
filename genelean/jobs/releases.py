"""Keep the release tables in sync with recurring deliveries of matrix files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lag, struct

from genelean.analysis.annotation import enrich
from genelean.analysis.history import POLL_ORDER, detect_modifications
from genelean.operators.joins import lookup
from genelean.operators.ranking import last_per_group
from genelean.session import run_concurrently
from genelean.sources.deliveries import (
    ARRIVAL_ORDER,
    RELEASE_ORDER,
    Deliveries,
    list_files,
    collect_file_listing,
)
from genelean.sources.matrices import Matrices
from genelean.sources.releases import EFFECTS, REJECTED_LINES, Load, ReleaseTables
from genelean.sources.stored import Warehouse


class ReleaseLoader:
    """Select delivered matrices and load them as new versions of their paths.

    The stored versions act as the cursor. It persists across restarts and advances only after all
    writes succeed, so failed loads are retried. If ``metadata`` is given, an enriched copy of each
    release is also stored. If ``metadata_version`` is given too, every call also re-enriches
    unchanged paths whose labels come from a different metadata version.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        metadata: DataFrame | None = None,
        metadata_version: int | None = None,
    ):
        self.tables = ReleaseTables(warehouse)
        self._spark = warehouse.spark
        self._enrich = None if metadata is None else partial(enrich, metadata=metadata)
        self._metadata_version = metadata_version

    def load_every_file(self, deliveries: Deliveries) -> list[int]:
        """Create a version for each file not yet loaded, and return the loaded file ids."""
        new_files = deliveries.files.join(
            self.tables.versions(), "file_id", "left_anti"
        )
        return self._load(deliveries, new_files)

    def load_newer(self, deliveries: Deliveries) -> list[int]:
        """Load each path's latest file if it is newer than the currently loaded one."""
        newer_files = self._after_current(deliveries, RELEASE_ORDER)
        return self._load(
            deliveries, last_per_group(newer_files, ["file_path"], RELEASE_ORDER)
        )

    def load_changed(self, deliveries: Deliveries) -> list[int]:
        """Load new arrivals whose modification time differs from the previous file at their path.

        Every change becomes a version, so malformed lines are quarantined for each of them.
        """
        prev_modified_at = coalesce(
            lag("modified_at").over(_arrival_window()), "loaded.modified_at"
        )
        changed_files = (
            self._after_current(deliveries, ARRIVAL_ORDER)
            .withColumn("time_before", prev_modified_at)
            .where("NOT (modified_at <=> time_before)")
        )
        return self._load(deliveries, changed_files)

    def poll(self, paths: Sequence[str | None]) -> list[int]:
        """Poll the watched CSV files once and load those returned by ``changed_paths``."""
        locations = changed_paths(self.tables.warehouse, paths)
        if not locations:
            return self._finish(Load(self.tables, self.tables.versions().limit(0)))
        # A restored file has the same id as an earlier version, but is still reloaded.
        deliveries = Deliveries.from_csv(self._spark, locations, "matrix")
        return self._load(deliveries, deliveries.files)

    def _after_current(
        self, deliveries: Deliveries, order_cols: Sequence[str]
    ) -> DataFrame:
        """Return files that sort after their path's ``loaded`` file by timestamp, then file id."""
        loaded = self.tables.current().select("file_path", struct("*").alias("loaded"))
        is_later = struct(*order_cols) > struct(
            *(f"loaded.{column}" for column in order_cols)
        )
        files = deliveries.files.join(loaded, "file_path", "left")
        return files.where(isnull("loaded") | is_later)

    def _load(self, deliveries: Deliveries, files_to_load: DataFrame) -> list[int]:
        load = Load(self.tables, files_to_load)
        if load.file_ids:
            write_scores(load, deliveries)
        return self._finish(load)

    def _finish(self, load: Load) -> list[int]:
        was_enriched = self._enrich is not None and load.label(
            self._enrich, self._metadata_version
        )
        if was_enriched or load.file_ids:
            load.publish()
        return load.file_ids


def write_scores(load: Load, deliveries: Deliveries) -> None:
    """Write a load's files as long-format rows and quarantine their malformed lines.

    If line counts were recorded on read, only files with missing lines are scanned for malformed
    ones, and the load fails unless the counts reconcile.
    """
    matrices = Matrices(deliveries.only(load.file_ids))
    write_effects = partial(load.write, EFFECTS, matrices.effects())
    if not matrices.has_line_counts:
        write_rejected = partial(load.write, REJECTED_LINES, matrices.rejected())
        run_concurrently(deliveries.files.sparkSession, write_effects, write_rejected)
        return
    cell_counts = write_effects()
    has_missing_lines = col("file_id").isin(matrices.unaccounted(cell_counts, {}))
    rejected_counts = load.write(
        REJECTED_LINES, matrices.rejected().where(has_missing_lines)
    )
    if unreconciled_ids := matrices.unaccounted(cell_counts, rejected_counts):
        raise RuntimeError(
            f"The rows stored for the files {unreconciled_ids} do not add up to their lines"
        )


def changed_paths(warehouse: Warehouse, paths: Sequence[str | None]) -> list[str]:
    """Return the files whose modification time is older or newer than their loaded version's.

    No files are opened. Unset and missing paths are skipped, so their rows remain unchanged.
    """
    loaded = ReleaseTables(warehouse).current()
    listed_files = list_files(warehouse.spark, paths)
    changed_files = listed_files.join(loaded, ["file_path", "modified_at"], "left_anti")
    return collect_file_listing(changed_files)["location"].to_pylist()


def _arrival_window() -> WindowSpec:
    return Window.partitionBy("file_path").orderBy(*ARRIVAL_ORDER)


def current_effects(releases: ReleaseTables) -> DataFrame:
    """Return the current long-format rows for all paths, with ``file_path`` and ``file_id``."""
    effects = releases.effects()
    paths = releases.current().select("file_id", "file_path")
    return lookup(effects, paths, "file_id", "inner").select(
        "file_path", *effects.columns
    )


def version_summaries(releases: ReleaseTables) -> DataFrame:
    """Compute row, model and score counts and the mean score from each version's stored rows."""
    versions = releases.versions()
    version_key = ["load_id", "file_id"]
    per_model = (
        releases.read(EFFECTS, versions)
        .groupBy(*version_key, "model_id")
        .agg(
            count("*").alias("rows"),
            count("dependency_score").alias("scores"),
            F.sum("dependency_score").alias("total"),
        )
    )
    metrics = per_model.groupBy(*version_key).agg(
        expr("sum(rows) AS row_count"),
        expr("count(model_id) AS model_count"),
        expr("sum(scores) AS score_count"),
        expr("try_divide(sum(total), sum(scores)) AS avg_score"),
    )
    return (
        versions.join(metrics, version_key, "left")
        .select("file_path", "version_no", *metrics.columns[1:])
        .fillna(0, ["row_count", "model_count", "score_count"])
    )


def record_file_changes(polls: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return polls that require a rebuild; store each path's latest mtime in ``file_cursors``."""
    changes = detect_modifications(polls)
    cursors = last_per_group(changes, ["file_path"], POLL_ORDER).select(
        "file_path", "modified_at"
    )
    warehouse.table("file_cursors").overwrite(cursors)
    return changes
