"""Query plans for release versioning, incremental refreshes, merges and change detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genelean.analysis import history
from genelean.jobs import combining, publishing, releases, updates
from genelean.plans.sql_parts import (
    LABEL_COLUMN_LIST,
    MATRICES_CTE,
    MERGED_CTE,
    METADATA,
)
from genelean.sources import schemas
from genelean.sources.deliveries import Deliveries
from genelean.sources.stored import Warehouse
from genelean.sources.tables import load, load_all

_RELEASE_PAIRS_CTE = """release_pairs AS (
    SELECT file_id AS release,
           lag(file_id) OVER (PARTITION BY file_path ORDER BY modified_at, file_id) AS earlier
    FROM matrix_files QUALIFY earlier IS NOT NULL)"""


def changed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record and return the polls that detected a new file or a changed modification time."""
    polls_df = load(spark, data_dir, "file_polls")
    return releases.record_file_changes(polls_df, Warehouse.at(spark, output_dir))


CHANGED_FILES_SQL = """
SELECT *,
       lag(modified_at) OVER (PARTITION BY file_path
                              ORDER BY polled_at, poll_id) AS previous_modified_at,
       CASE WHEN previous_modified_at IS NULL THEN 'first'
            WHEN modified_at > previous_modified_at THEN 'newer' ELSE 'older' END AS change_kind
FROM file_polls WHERE file_path IS NOT NULL AND modified_at IS NOT NULL
QUALIFY modified_at IS DISTINCT FROM previous_modified_at"""


def refresh_on_change(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload paths whose modification time changed and return the current gene effects."""
    metadata_df = load(spark, data_dir, "model_metadata")
    loader = releases.ReleaseLoader(Warehouse.at(spark, output_dir), metadata_df)
    loader.load_changed(Deliveries.from_tables(spark, data_dir, "matrix"))
    return releases.current_effects(loader.tables)


REFRESH_ON_CHANGE_SQL = f"""
WITH {MATRICES_CTE}, triggers AS (
    SELECT file_path, file_id, arrived_at FROM matrix_files
    QUALIFY modified_at IS DISTINCT FROM
            lag(modified_at) OVER (PARTITION BY file_path ORDER BY arrived_at, file_id))
SELECT *
FROM (SELECT file_path, last(file_id ORDER BY arrived_at, file_id) AS file_id
      FROM triggers GROUP BY file_path)
JOIN long_rows USING (file_id)"""


def publish_checked_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest valid matrix per path and return validation results for all releases."""
    matrix_deliveries = Deliveries.from_tables(spark, data_dir, "matrix")
    controls_df = load(spark, data_dir, "control_genes")
    return publishing.validate_and_publish(
        matrix_deliveries, controls_df, Warehouse.at(spark, output_dir)
    )


PUBLISH_CHECKED_RELEASES_SQL = f"""
WITH {MATRICES_CTE}, line_figures AS (
    SELECT file_id, count(line_no) AS line_count, count(reason) AS rejected_lines
    FROM matrix_files LEFT JOIN checked_lines USING (file_id) GROUP BY file_id),
row_figures AS (
    SELECT file_id, count(gene_symbol) AS row_count,
           count(*) FILTER (gene_symbol = '') AS missing_symbols,
           avg(dependency_score) FILTER (gene_symbol IN (
               SELECT gene_symbol FROM control_genes WHERE control_class = 'essential'))
               AS control_avg
    FROM matrix_files LEFT JOIN long_rows USING (file_id) GROUP BY file_id),
judged AS (
    SELECT *, CASE WHEN row_count = 0 THEN 'empty'
                   WHEN 20 * rejected_lines > line_count THEN 'damaged'
                   WHEN missing_symbols > 0 THEN 'missing_symbols'
                   WHEN control_avg <= -1 THEN 'passed' ELSE 'weak_controls' END AS verdict
    FROM (SELECT file_id, file_path, modified_at FROM matrix_files)
    JOIN line_figures USING (file_id) JOIN row_figures USING (file_id))
SELECT * EXCLUDE (modified_at),
       if(verdict = 'passed' AND row_number() OVER newest_first = 1, row_count, 0) AS published_rows
FROM judged
WINDOW newest_first AS (PARTITION BY file_path, verdict ORDER BY modified_at DESC, file_id DESC)"""


def combine_screens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one score per model and current gene ID, aggregated across all screens."""
    warehouse = Warehouse.at(spark, output_dir)
    effects_df, annotations_df = load_all(
        spark, data_dir, "gene_effects", "gene_annotations"
    )
    matrix_deliveries = Deliveries.from_tables(spark, data_dir, "matrix")
    report = combining.combine_screens(
        effects_df, matrix_deliveries, annotations_df, warehouse
    )
    return warehouse.table(combining.COMBINED_EFFECTS).read(report.version)


COMBINE_SCREENS_SQL = f"""
WITH RECURSIVE {MATRICES_CTE}, current_ids AS (
    SELECT entrez_id AS former_id, entrez_id, gene_symbol
    FROM gene_annotations WHERE replaced_by IS NULL
    UNION ALL
    SELECT a.entrez_id, c.entrez_id, c.gene_symbol
    FROM current_ids c JOIN gene_annotations a ON a.replaced_by = c.former_id),
pooled AS (
    SELECT file_id, model_id, entrez_id AS former_id, dependency_score
    FROM long_rows SEMI JOIN newest_matrices USING (file_id)
    UNION ALL
    SELECT NULL, model_id, entrez_id, dependency_score FROM gene_effects),
source_values AS (
    SELECT model_id, entrez_id, gene_symbol, file_id, count(*) AS scores,
           avg(dependency_score) AS value
    FROM pooled JOIN current_ids USING (former_id)
    WHERE former_id <> '' AND model_id IS NOT NULL AND isfinite(dependency_score) GROUP BY ALL)
SELECT model_id, entrez_id, gene_symbol, count(*) AS source_count,
       sum(scores)::BIGINT AS score_count, avg(value) AS dependency_score,
       min(value) AS lowest_value, max(value) AS highest_value
FROM source_values GROUP BY ALL"""


def read_table_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each matrix as a version of its path's gene effects table and summarise each one."""
    loader = releases.ReleaseLoader(Warehouse.at(spark, output_dir))
    loader.load_every_file(Deliveries.from_tables(spark, data_dir, "matrix"))
    return releases.version_summaries(loader.tables)


READ_TABLE_VERSIONS_SQL = f"""
WITH {MATRICES_CTE}, versions AS (
    SELECT file_path, file_id,
           row_number() OVER (PARTITION BY file_path ORDER BY arrived_at, file_id) - 1 AS version_no
    FROM matrix_files)
SELECT file_path, version_no::INT AS version_no, file_id, count(gene_symbol) AS row_count,
       count(DISTINCT model_id) AS model_count, count(dependency_score) AS score_count,
       avg(dependency_score) AS avg_score
FROM versions LEFT JOIN long_rows USING (file_id) GROUP BY ALL"""


def release_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores added, removed or changed in each matrix release."""
    return history.release_cell_diff(Deliveries.from_tables(spark, data_dir, "matrix"))


RELEASE_CELL_DIFF_SQL = f"""
WITH {MATRICES_CTE}, {_RELEASE_PAIRS_CTE}, scores AS (
    SELECT file_id, model_id, raw_header, dependency_score FROM matrix_cells
    WHERE model_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, model_id, raw_header
                               ORDER BY line_no DESC, column_no DESC) = 1),
before AS (
    SELECT release, model_id, raw_header, dependency_score AS old_score
    FROM scores JOIN release_pairs ON file_id = earlier),
after AS (
    SELECT release, model_id, raw_header, dependency_score AS new_score
    FROM scores JOIN release_pairs ON file_id = release)
SELECT release AS file_id, model_id, raw_header,
       CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_score, new_score
FROM before FULL JOIN after USING (release, model_id, raw_header)
WHERE old_score IS DISTINCT FROM new_score"""


def release_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each gene's score distribution between consecutive matrix releases."""
    return history.release_score_drift(
        Deliveries.from_tables(spark, data_dir, "matrix")
    )


RELEASE_SCORE_DRIFT_SQL = f"""
WITH {MATRICES_CTE}, {_RELEASE_PAIRS_CTE}, samples AS (
    SELECT file_id, raw_header, list(dependency_score) AS xs
    FROM matrix_cells WHERE dependency_score IS NOT NULL GROUP BY ALL)
SELECT release AS file_id, a.raw_header, len(a.xs) AS old_count, len(b.xs) AS new_count,
       list_avg(a.xs) AS old_avg, list_avg(b.xs) AS new_avg,
       list_max(list_transform(a.xs || b.xs, lambda cut: abs(
           len(list_filter(a.xs, lambda x: x <= cut)) / len(a.xs)
           - len(list_filter(b.xs, lambda x: x <= cut)) / len(b.xs)))) AS max_gap
FROM release_pairs
JOIN samples a ON a.file_id = earlier
JOIN samples b ON b.file_id = release AND b.raw_header = a.raw_header"""


def merge_score_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the gene effects table with score inserts, updates and deletes applied."""
    warehouse = Warehouse.at(spark, output_dir)
    effects_df, updates_df = load_all(spark, data_dir, "gene_effects", "score_updates")
    updates.merge_score_updates(effects_df, updates_df, warehouse)
    return warehouse.table(updates.MERGED_EFFECTS).read()


MERGE_SCORE_UPDATES_SQL = f"WITH {MERGED_CTE} SELECT * FROM merged"


def upsert_model_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest model metadata, write the result and return its labels and outcomes."""
    warehouse = Warehouse.at(spark, output_dir)
    metadata_deliveries = Deliveries.from_tables(spark, data_dir, "metadata")
    updates.upsert_metadata(
        load(spark, data_dir, "model_metadata"), metadata_deliveries, warehouse
    )
    upserted_df = warehouse.table(updates.UPSERTED_METADATA).read()
    return upserted_df.select("model_id", *schemas.LABEL_COLUMNS, "outcome")


UPSERT_MODEL_METADATA_SQL = f"""
WITH {METADATA}, offered AS (SELECT * FROM listed_models JOIN newest_metadata USING (file_id))
SELECT model_id, {LABEL_COLUMN_LIST}, 'kept' AS outcome FROM model_metadata ANTI JOIN offered USING (model_id)
UNION ALL
SELECT model_id, {LABEL_COLUMN_LIST},
       if(model_id IN (SELECT model_id FROM model_metadata), 'replaced', 'inserted')
FROM offered"""


def model_label_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each model's disease label history (SCD Type 2) across metadata releases."""
    history_df = history.model_label_history(
        Deliveries.from_tables(spark, data_dir, "metadata")
    )
    return Warehouse.at(spark, output_dir).store("model_label_history", history_df)


MODEL_LABEL_HISTORY_SQL = f"""
WITH {METADATA}, releases AS (
    SELECT file_id, modified_at, lag(file_id) OVER in_order AS file_before,
           lead(modified_at) OVER in_order AS next_time, row_number() OVER in_order AS place
    FROM metadata_files WINDOW in_order AS (ORDER BY modified_at, file_id)),
marked AS (
    SELECT *, lag((file_id, {LABEL_COLUMN_LIST})) OVER (PARTITION BY model_id ORDER BY place)
              IS DISTINCT FROM (file_before, {LABEL_COLUMN_LIST}) AS starts_run
    FROM listed_models JOIN releases USING (file_id))
SELECT model_id, first(file_id ORDER BY place) AS first_file_id, {LABEL_COLUMN_LIST},
       first(modified_at ORDER BY place) AS valid_from, last(next_time ORDER BY place) AS valid_to
FROM (SELECT *, sum(starts_run::INT) OVER (PARTITION BY model_id ORDER BY place) AS run FROM marked)
GROUP BY model_id, run, {LABEL_COLUMN_LIST}"""


def schema_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load metadata files compatible with their path's stored schema and report all differences."""
    metadata_deliveries = Deliveries.from_tables(spark, data_dir, "metadata")
    return updates.load_with_schema_check(
        metadata_deliveries, Warehouse.at(spark, output_dir)
    )


SCHEMA_CHECK_SQL = f"""
WITH {METADATA}, later AS (
    SELECT file_id,
           first(file_id) OVER (PARTITION BY file_path ORDER BY arrived_at, file_id) AS first_id
    FROM metadata_files QUALIFY file_id <> first_id),
named AS (
    SELECT file_id AS owner, lower(column_name) AS column_name,
           arg_min(inferred_type, column_no) AS type
    FROM column_types GROUP BY ALL),
compared AS (
    SELECT file_id, column_name, s.type AS stored_type, o.type AS offered_type,
           CASE WHEN s.type = o.type THEN 'same' WHEN s.type <> o.type THEN 'type_changed'
                WHEN s.type IS NULL THEN 'added' ELSE 'missing' END AS verdict
    FROM (FROM later JOIN named ON owner = first_id) s
    FULL JOIN (FROM later JOIN named ON owner = file_id) o USING (file_id, column_name))
SELECT *, NOT bool_or(verdict IN ('added', 'type_changed')) OVER (PARTITION BY file_id) AS accepted
FROM compared"""
