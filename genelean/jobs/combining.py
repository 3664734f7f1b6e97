"""Combine the stored long table and the latest matrices into one score per model and gene.

Older and newer screens may use different ids for the same gene, so every id is first resolved to
its current id in the catalog. The gene symbols in the screens are not used for matching.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from genelean.analysis.basics import filter_finite_scores
from genelean.functions.scores import clamped_mean
from genelean.jobs.build import set_rejected_aside
from genelean.operators.graphs import resolve_pointer_chains
from genelean.operators.joins import lookup
from genelean.operators.ranges import aggregate_in_ranges
from genelean.session import run_concurrently
from genelean.sources.deliveries import Deliveries
from genelean.sources.matrices import Matrices
from genelean.sources.releases import EFFECTS
from genelean.sources.schemas import EFFECT_COLUMNS
from genelean.sources.stored import Warehouse, WriteReport

COMBINED_EFFECTS = "combined_gene_effects"
UNRESOLVED_EFFECTS = "unresolved_gene_effects"

_UNRESOLVED_REASON_SQL = """CASE WHEN coalesce(entrez_id, '') = '' THEN 'no_id'
                  WHEN outcome IS NULL THEN 'unlisted_id'
                  WHEN outcome = 'loop' THEN 'loop'
                  WHEN outcome != 'end' THEN 'unlisted_successor' END"""

# Three double columns make up nearly all of the table's size. Snappy does not compress them, but
# Zstandard does if pages are large enough to find repeats. Non-Parquet formats ignore the options.
_SCORE_COLUMNS = ("dependency_score", "lowest_value", "highest_value")
_COMPACT_WRITE_OPTIONS = {
    "parquet.compression": "zstd",
    "parquet.compression.codec.zstd.level": "6",
    "parquet.page.row.count.limit": str(1 << 17),
    **{f"parquet.enable.dictionary#{column}": "false" for column in _SCORE_COLUMNS},
}


def combine_screens(
    effects: DataFrame,
    deliveries: Deliveries,
    annotations: DataFrame,
    warehouse: Warehouse,
) -> WriteReport:
    """Overwrite the combined table with scores averaged across sources.

    The long table and each path's latest matrix count as separate sources. Only finite scores of
    known models are included. Before the overwrite, scores with no current gene id are quarantined
    with their ``source`` and ``reason``. Malformed matrix lines are quarantined too.
    """
    matrices = Matrices(deliveries.newest_per_path(required=False))
    successors = annotations.selectExpr("entrez_id AS node", "replaced_by AS successor")
    matrix_effects, chains = run_concurrently(
        warehouse.spark, matrices.effects, lambda: resolve_pointer_chains(successors)
    )
    all_effects = matrix_effects.unionByName(
        effects.select(*EFFECT_COLUMNS), allowMissingColumns=True
    )
    id_mapping = chains.selectExpr(
        "node AS entrez_id", "outcome", "target AS current_id"
    )
    mapped_effects = lookup(
        filter_finite_scores(all_effects, "model_id"), id_mapping, "entrez_id"
    )
    mapped_effects = mapped_effects.withColumn("reason", expr(_UNRESOLVED_REASON_SQL))

    run_concurrently(
        warehouse.spark,
        lambda: set_rejected_aside(matrices, warehouse),
        lambda: warehouse.table(UNRESOLVED_EFFECTS).overwrite(
            _select_unresolved(mapped_effects, matrices.files)
        ),
    )
    group_keys = ["model_id", "current_id"]
    resolved = mapped_effects.where("reason IS NULL").select(
        *group_keys, "file_id", "dependency_score"
    )
    combined = aggregate_in_ranges(resolved, group_keys, _average_across_sources)
    with_symbols = lookup(
        combined, annotations.select("entrez_id", "gene_symbol"), "entrez_id"
    )
    columns = "model_id", "entrez_id", "gene_symbol", *combined.columns[2:]
    table = replace(warehouse.table(COMBINED_EFFECTS), options=_COMPACT_WRITE_OPTIONS)
    return table.overwrite(with_symbols.select(*columns))


def _select_unresolved(mapped_effects: DataFrame, files: DataFrame) -> DataFrame:
    paths = files.select("file_id", "file_path")
    source = when(isnull("file_id"), EFFECTS).otherwise(col("file_path"))
    unresolved = lookup(mapped_effects.where("reason IS NOT NULL"), paths, "file_id")
    return unresolved.select(
        source.alias("source"), "file_id", *EFFECT_COLUMNS, "reason"
    )


def _average_across_sources(resolved: DataFrame) -> DataFrame:
    """Average the scores of each model and gene within each source, then across sources."""
    return (
        resolved.groupBy("model_id", "current_id", "file_id")
        .agg(count("*").alias("scores"), clamped_mean().alias("value"))
        .groupBy("model_id", col("current_id").alias("entrez_id"))
        .agg(
            count("*").alias("source_count"),
            F.sum("scores").alias("score_count"),
            clamped_mean("value").alias("dependency_score"),
            F.min("value").alias("lowest_value"),
            F.max("value").alias("highest_value"),
        )
    )
