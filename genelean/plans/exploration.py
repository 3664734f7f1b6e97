"""Query plans for gene means, the most essential genes and score distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genelean.analysis import exploration
from genelean.plans.sql_parts import LINEAGES_CTE, mean
from genelean.session import run_concurrently
from genelean.sources.stored import Warehouse
from genelean.sources.tables import load, load_all, load_from

_SCORES_CTE = """scores AS (
    SELECT dependency_score AS x FROM gene_effects WHERE isfinite(dependency_score))"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the gene effects table, including those with null scores."""
    return exploration.row_count(load(spark, data_dir, "gene_effects"))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM gene_effects"


def mean_by_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score per gene symbol."""
    return exploration.mean_by_gene(load(spark, data_dir, "gene_effects"))


MEAN_BY_GENE_SQL = f"""
SELECT gene_symbol, count(*) AS row_count, count(dependency_score) AS score_count,
       {mean("dependency_score")} AS avg_score
FROM gene_effects GROUP BY ALL"""


def top_essential_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten genes with the lowest mean score."""
    return exploration.top_essential_genes(load(spark, data_dir, "gene_effects"))


TOP_ESSENTIAL_GENES_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_score, gene_symbol)::INT AS rank_no, gene_symbol, avg_score
FROM ({MEAN_BY_GENE_SQL}) QUALIFY rank_no <= 10"""


def flag_essential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``is_essential`` flag to each score."""
    return exploration.flag_essential(load(spark, data_dir, "gene_effects"))


FLAG_ESSENTIAL_SQL = (
    "SELECT *, dependency_score <= -1 AS is_essential FROM gene_effects"
)


def limit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 50,000 arbitrary scores for plotting."""
    return exploration.limit_scores(load(spark, data_dir, "gene_effects"))


def sample_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, uniform random sample of 50,000 scores."""
    return exploration.sample_scores(load(spark, data_dir, "gene_effects"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all scores, deriving the bin count from the data."""
    return exploration.score_histogram(load(spark, data_dir, "gene_effects"))


SCORE_HISTOGRAM_SQL = f"""
WITH {_SCORES_CTE}, binned AS (
    SELECT x, count(*) OVER () AS n, min(x) OVER () AS lo, max(x) OVER () - lo AS extent,
           quantile_cont(x, 0.75) OVER () - quantile_cont(x, 0.25) OVER () AS spread,
           least(greatest(2 * spread / pow(n, 1 / 3), extent / (2 * sqrt(n))),
                 extent / (log2(n) + 1)) AS width,
           if(extent = 0, 1, ceil(extent / width))::INT AS k,
           if(extent = 0, 0, least(floor((x - lo) * k / extent), k - 1)) AS bin_no
    FROM scores),
bins AS (SELECT *, unnest(range(k))::INT AS bin_no FROM (SELECT DISTINCT lo, extent, k FROM binned))
SELECT bin_no, b.lo + bin_no * b.extent / b.k AS bin_low,
       b.lo + (bin_no + 1) * b.extent / b.k AS bin_high, count(x) AS score_count
FROM bins b LEFT JOIN binned USING (bin_no) GROUP BY ALL"""


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of all scores at 200 grid points."""
    return exploration.score_density(load(spark, data_dir, "gene_effects"))


SCORE_DENSITY_SQL = f"""
WITH {_SCORES_CTE}, shaped AS (
    SELECT x, min(x) OVER () AS lo, max(x) OVER () AS hi,
           stddev_samp(x) OVER () * pow(count(*) OVER (), -0.2) AS h
    FROM scores QUALIFY lo < hi),
kernels AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS grid_score
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM shaped))
SELECT point_no, grid_score,
       avg(exp(-pow((grid_score - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM kernels GROUP BY ALL"""


def score_exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write and return a report of the row count, histogram and top genes.

    The density curve is written alongside the report. Gene effects are read from
    ``table_path`` if given, otherwise from ``data_dir``.
    """
    effects_df = load_from(spark, data_dir, "gene_effects", table_path, file_format)
    warehouse = Warehouse.at(spark, output_dir)
    report_df, _ = run_concurrently(
        spark,
        lambda: warehouse.store(
            "exploration_report", exploration.exploration_report(effects_df)
        ),
        lambda: warehouse.store("score_density", exploration.score_density(effects_df)),
    )
    return report_df


SCORE_EXPLORATION_REPORT_SQL = f"""
SELECT 'row_count' AS section, 1 AS item_no, NULL AS gene_symbol, count(*)::DOUBLE AS amount
FROM gene_effects
UNION ALL SELECT 'histogram', bin_no + 1, NULL, score_count FROM ({SCORE_HISTOGRAM_SQL})
UNION ALL SELECT 'top_gene', * FROM ({TOP_ESSENTIAL_GENES_SQL})"""


def gene_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, exact quartiles and the fraction of essential scores per gene."""
    return exploration.gene_score_profile(load(spark, data_dir, "gene_effects"))


GENE_SCORE_PROFILE_SQL = """
SELECT gene_symbol, count(x) AS score_count, count(*) - count(x) AS missing_count,
       avg(x) AS avg_score, stddev_samp(x) AS sd_score, min(x) AS min_score,
       quantile_cont(x, 0.25) AS lower_quartile, median(x) AS median_score,
       quantile_cont(x, 0.75) AS upper_quartile, max(x) AS max_score,
       avg((x <= -1)::INT) AS essential_share
FROM (SELECT gene_symbol, if(isfinite(dependency_score), dependency_score, NULL) AS x
      FROM gene_effects WHERE gene_symbol IS NOT NULL)
GROUP BY ALL"""


def lineage_score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score histogram per lineage using shared bin edges."""
    effects_df, metadata_df = load_all(
        spark, data_dir, "gene_effects", "model_metadata"
    )
    return exploration.lineage_score_histograms(effects_df, metadata_df)


LINEAGE_SCORE_HISTOGRAMS_SQL = f"""
WITH {LINEAGES_CTE}, bins AS (
    SELECT lineage, floor(8 * dependency_score) / 8 AS bin_low, count(*) AS score_count
    FROM gene_effects LEFT JOIN lineages USING (model_id)
    WHERE isfinite(dependency_score) GROUP BY ALL)
SELECT *, sum(score_count) OVER (PARTITION BY lineage ORDER BY bin_low)
          / sum(score_count) OVER (PARTITION BY lineage) AS cumulative_share
FROM bins"""


def approx_gene_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score percentiles per gene in a single pass."""
    return exploration.approx_gene_quantiles(load(spark, data_dir, "gene_effects"))


def approx_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast approximation of the score density per lineage."""
    effects_df, metadata_df = load_all(
        spark, data_dir, "gene_effects", "model_metadata"
    )
    return exploration.approx_score_density(effects_df, metadata_df)


def approx_lineage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of scored models, genes and model-gene pairs per lineage."""
    effects_df, metadata_df = load_all(
        spark, data_dir, "gene_effects", "model_metadata"
    )
    return exploration.approx_lineage_coverage(effects_df, metadata_df)
