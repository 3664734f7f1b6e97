"""Streaming jobs that process available data and stop. Pass the same ``output_dir`` to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genelean.plans.sql_parts import (
    HITS_CTE,
    LABEL_COLUMN_LIST,
    MATRICES_CTE,
    MERGED_CTE,
    REQUESTS_CTE,
    LATEST_UPDATES_CTE,
)
from genelean.sources.stored import Warehouse
from genelean.sources.tables import load, load_stream
from genelean.streaming.deliveries import ReleaseRefresh
from genelean.streaming.requests import GeneSearchLog
from genelean.streaming.scores import (
    DailyQuality,
    EnrichedUpdates,
    EssentialChanges,
    GeneMeans,
    LatestScores,
)


def stream_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the long and enriched tables with the latest matrix release for each path."""
    job = ReleaseRefresh(
        Warehouse.at(spark, output_dir),
        lambda: load(spark, data_dir, "matrix_lines"),
        load(spark, data_dir, "model_metadata"),
    )
    return job.catch_up(load_stream(spark, data_dir, "source_files"))


STREAM_REFRESH_SQL = f"""
WITH {MATRICES_CTE}
SELECT e.*, {LABEL_COLUMN_LIST}
FROM long_rows e JOIN newest_matrices USING (file_id) LEFT JOIN model_metadata USING (model_id)"""


def stream_latest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the latest score per model and gene, handling late, duplicate and withdrawn updates."""
    job = LatestScores(Warehouse.at(spark, output_dir))
    return job.catch_up(load_stream(spark, data_dir, "score_updates"))


STREAM_LATEST_SCORES_SQL = f"""
WITH {LATEST_UPDATES_CTE}
SELECT model_id, gene_symbol, entrez_id, dependency_score, update_id, measured_at
FROM winners WHERE NOT withdrawn"""


def stream_gene_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the mean score per gene as corrections and withdrawals arrive."""
    job = GeneMeans(
        Warehouse.at(spark, output_dir), load(spark, data_dir, "gene_effects")
    )
    return job.catch_up(load_stream(spark, data_dir, "score_updates"))


STREAM_GENE_MEANS_SQL = f"""
WITH {MERGED_CTE}
SELECT gene_symbol, count(*) AS score_count,
       count(*) FILTER (dependency_score <= -1) AS essential_count,
       avg(dependency_score) AS avg_score
FROM merged WHERE gene_symbol IS NOT NULL AND isfinite(dependency_score) GROUP BY ALL"""


def stream_enrich_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each incoming score with model metadata and append it exactly once."""
    job = EnrichedUpdates(
        Warehouse.at(spark, output_dir), load(spark, data_dir, "model_metadata")
    )
    return job.catch_up(load_stream(spark, data_dir, "score_updates"))


STREAM_ENRICH_UPDATES_SQL = f"""
SELECT update_id, model_id, gene_symbol, entrez_id, dependency_score, {LABEL_COLUMN_LIST}
FROM (SELECT DISTINCT * FROM score_updates) LEFT JOIN model_metadata USING (model_id)
WHERE NOT withdrawn"""


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute data quality metrics for the score feed by measurement date."""
    job = DailyQuality(Warehouse.at(spark, output_dir))
    return job.catch_up(load_stream(spark, data_dir, "score_updates"))


STREAM_DAILY_QUALITY_SQL = """
SELECT make_timestamp(epoch_us(measured_at))::DATE AS measured_day, count(*) AS update_count,
       count(*) FILTER (withdrawn) AS withdrawn_count,
       count(*) - count(gene_symbol) AS null_symbols,
       count(*) FILTER (published_at > measured_at + INTERVAL 24 HOURS) AS late_count,
       count(*) FILTER (NOT withdrawn AND isfinite(dependency_score) IS NOT TRUE) AS missing_scores,
       avg(dependency_score) FILTER (NOT withdrawn AND isfinite(dependency_score)) AS avg_score
FROM (SELECT DISTINCT * FROM score_updates) GROUP BY ALL"""


def stream_essential_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when the score for a model and gene crosses the essentiality threshold."""
    job = EssentialChanges(Warehouse.at(spark, output_dir))
    return job.catch_up(load_stream(spark, data_dir, "score_updates"))


STREAM_ESSENTIAL_CHANGES_SQL = """
SELECT update_id, model_id, gene_symbol, entrez_id,
       lag(dependency_score) OVER (PARTITION BY model_id, gene_symbol, entrez_id
                                   ORDER BY measured_at, update_id) AS previous_score,
       dependency_score, dependency_score <= -1 AS now_essential
FROM (SELECT DISTINCT * FROM score_updates)
WHERE NOT withdrawn AND isfinite(dependency_score)
      AND model_id IS NOT NULL AND gene_symbol IS NOT NULL AND entrez_id IS NOT NULL
QUALIFY now_essential <> (previous_score <= -1)"""


def stream_gene_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process incoming gene search requests and log one result per request."""
    job = GeneSearchLog(
        Warehouse.at(spark, output_dir), load(spark, data_dir, "gene_effects")
    )
    return job.catch_up(load_stream(spark, data_dir, "search_requests"))


STREAM_GENE_SEARCH_SQL = f"""
WITH {REQUESTS_CTE}, {HITS_CTE}
SELECT request_id, term,
       CASE WHEN term IS NULL THEN 'blank' WHEN count(rank_no) = 0 THEN 'not_found'
            ELSE 'found' END AS status,
       coalesce(list(model_id ORDER BY rank_no) FILTER (rank_no IS NOT NULL), []) AS top_models,
       (count(*) FILTER (is_essential))::INT AS essential_hits
FROM requests LEFT JOIN hits USING (term) GROUP BY request_id, term"""
