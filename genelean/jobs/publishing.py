"""Validate matrix releases before publishing, so an invalid release never overwrites valid data.

Quality metrics are aggregated during the scan, without materializing or shuffling the cells. Only
the releases selected for publication are written.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when

from genelean.functions.scores import ESSENTIAL_THRESHOLD, clamped_mean, is_essential
from genelean.operators.joins import lookup
from genelean.operators.ranking import last_per_group
from genelean.session import run_concurrently
from genelean.sources.deliveries import RELEASE_ORDER, Deliveries, collect_file_listing
from genelean.sources.matrices import Matrices
from genelean.sources.releases import rows_per_file
from genelean.sources.stored import Warehouse
from genelean.workspace import checkpoint

PUBLISHED_EFFECTS = "published_gene_effects"
RELEASE_VERDICTS = "release_verdicts"
REJECTED_RELEASE_LINES = "rejected_release_lines"

_COUNTS = ["line_count", "rejected_lines", "row_count", "missing_symbols"]


@dataclass(frozen=True)
class ReleaseThresholds:
    """Upper limits on a release's percentage of rejected lines and its mean control gene score."""

    max_rejected_percent: float = 5
    control_threshold: float = ESSENTIAL_THRESHOLD

    def verdict(self) -> Column:
        """Return the first check that a release's metrics fail, or ``passed``."""
        exceeds_reject_limit = 100 * col(
            "rejected_lines"
        ) > self.max_rejected_percent * col("line_count")
        return (
            when(col("row_count") == 0, "empty")
            .when(exceeds_reject_limit, "damaged")
            .when(col("missing_symbols") > 0, "missing_symbols")
            .when(is_essential("control_avg", self.control_threshold), "passed")
            .otherwise("weak_controls")
        )


def validate_and_publish(
    deliveries: Deliveries,
    control_genes: DataFrame,
    warehouse: Warehouse,
    thresholds: ReleaseThresholds = ReleaseThresholds(),
) -> DataFrame:
    """Publish each path's latest valid release and return the stored metrics for all releases.

    ``deliveries`` must include all releases to date, because a path falls back to an earlier
    release if its latest one fails. Failed checks are recorded as verdicts, not raised. Line or row
    counts that do not reconcile do raise an error, leaving the published table unchanged.
    """
    deliveries = deliveries.counted()
    metrics = _measure(Matrices(deliveries), control_genes, warehouse)
    verdicts = metrics.withColumn("verdict", thresholds.verdict())

    latest_valid = last_per_group(
        verdicts.where("verdict = 'passed'"), ["file_path"], RELEASE_ORDER
    )
    published = _publish(
        deliveries, _collect_metric_by_file(latest_valid, "row_count"), warehouse
    )
    published_counts = published.groupBy("file_id").agg(
        count("*").alias("published_rows")
    )
    report = verdicts.select("file_id", "file_path", *_COUNTS, "control_avg", "verdict")
    report = report.join(published_counts, "file_id", "left").fillna(
        {"published_rows": 0}
    )
    return warehouse.store(RELEASE_VERDICTS, report)


def _measure(
    matrices: Matrices, control_genes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Quarantine malformed lines, reconcile line counts and return the metrics for each file."""
    rejected, cell_metrics = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store(REJECTED_RELEASE_LINES, matrices.rejected()),
        lambda: checkpoint(_compute_cell_metrics(matrices.effects(), control_genes)),
    )
    rejected_counts = rejected.groupBy("file_id").agg(
        count("*").alias("rejected_lines")
    )
    metrics = checkpoint(
        matrices.files.drop("header_line")
        .join(rejected_counts, "file_id", "left")
        .join(cell_metrics, "file_id", "left")
        .fillna(0, _COUNTS)
    )
    counts = _collect_metric_by_file(metrics, "row_count"), _collect_metric_by_file(
        metrics, "rejected_lines"
    )
    if unreconciled_ids := matrices.unaccounted(*counts):
        raise RuntimeError(
            f"The accepted and rejected lines of the files {unreconciled_ids} do not add up"
        )
    return metrics


def _compute_cell_metrics(effects: DataFrame, control_genes: DataFrame) -> DataFrame:
    essential_genes = control_genes.where("control_class = 'essential'")
    controls = essential_genes.selectExpr(
        "gene_symbol", "true AS is_control"
    ).distinct()
    return (
        lookup(effects, controls, "gene_symbol")
        .withColumn("control_score", expr("if(is_control, dependency_score, NULL)"))
        .groupBy("file_id")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(gene_symbol = '') AS missing_symbols"),
            clamped_mean("control_score").alias("control_avg"),
        )
    )


def _publish(
    deliveries: Deliveries, expected_counts: Mapping[int, int], warehouse: Warehouse
) -> DataFrame:
    def verify_row_counts(written: DataFrame) -> None:
        if rows_per_file(written) != expected_counts:
            raise RuntimeError(
                "The rows written are not as many as those that passed the checks"
            )

    table = warehouse.table(PUBLISHED_EFFECTS)
    report = table.overwrite(
        Matrices(deliveries.only(list(expected_counts))).effects(),
        verify=verify_row_counts,
    )
    return table.read(report.version)


def _collect_metric_by_file(metrics: DataFrame, column: str) -> dict[int, int]:
    return dict(
        zip(
            *collect_file_listing(metrics.select("file_id", column))
            .to_pydict()
            .values()
        )
    )
