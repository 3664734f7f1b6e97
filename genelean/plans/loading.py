"""Query plans for ingesting source CSV files into warehouse tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from genelean.jobs import build, refresh
from genelean.plans.sql_parts import LABEL_COLUMN_LIST, MATRICES_CTE, METADATA
from genelean.sources.deliveries import Deliveries
from genelean.sources.matrices import Matrices, gene_columns
from genelean.sources.metadata import infer_types
from genelean.sources.releases import ReleaseTables
from genelean.sources.stored import Warehouse
from genelean.sources.tables import load_from
from genelean.workspace import create_local_dataframe

BUILD_TIME = datetime(2024, 12, 1, tzinfo=UTC)


def parse_gene_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each matrix's gene headers into the symbol and both variants of the gene ID."""
    return gene_columns(Deliveries.from_tables(spark, data_dir, "matrix").files)


PARSE_GENE_HEADERS_SQL = f"WITH {MATRICES_CTE} SELECT * FROM gene_columns"


def validate_matrix_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each matrix line against its header and write the rejected lines."""
    rejected_df = Matrices(Deliveries.from_tables(spark, data_dir, "matrix")).rejected()
    return (
        Warehouse.at(spark, output_dir)
        .store(build.REJECTED_LINES, rejected_df)
        .drop("line_text")
    )


VALIDATE_MATRIX_LINES_SQL = f"""
WITH {MATRICES_CTE}
SELECT file_id, line_no, reason, if(reason = 'bad_score', first_bad, NULL)::INT AS column_no,
       fields[column_no] AS bad_text
FROM checked_lines WHERE reason IS NOT NULL"""


def unpivot_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all source matrices to long format, keeping raw headers and null scores."""
    return Matrices(Deliveries.from_tables(spark, data_dir, "matrix")).cells(
        "raw_header"
    )


UNPIVOT_KEEP_NULLS_SQL = f"""
WITH {MATRICES_CTE} SELECT file_id, model_id, raw_header, dependency_score FROM matrix_cells"""


def unpivot_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all source matrices to long format, dropping null scores."""
    matrices = Matrices(Deliveries.from_tables(spark, data_dir, "matrix"))
    return matrices.cells("raw_header", keep_empty=False)


UNPIVOT_DROP_NULLS_SQL = f"{UNPIVOT_KEEP_NULLS_SQL} WHERE dependency_score IS NOT NULL"


def infer_metadata_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and completeness counts for each column of each metadata file."""
    return infer_types(Deliveries.from_tables(spark, data_dir, "metadata"))


INFER_METADATA_TYPES_SQL = f"WITH {METADATA} SELECT * FROM column_types"


def ingest_model_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the latest metadata file into a typed table and return its main columns."""
    warehouse = Warehouse.at(spark, output_dir)
    build.ingest_metadata(
        Deliveries.from_tables(spark, data_dir, "metadata"), warehouse
    )
    return build.model_details(warehouse.table(build.METADATA).read())


INGEST_MODEL_METADATA_SQL = f"""
WITH {METADATA}
SELECT * EXCLUDE (file_id, line_no) FROM delivered_models JOIN newest_metadata USING (file_id)"""


def build_gene_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the long-format gene effects table, using the latest matrix per path."""
    warehouse = Warehouse.at(spark, output_dir)
    build.build_gene_effects(
        Deliveries.from_tables(spark, data_dir, "matrix"), warehouse
    )
    return warehouse.table(build.EFFECTS).read()


BUILD_GENE_EFFECTS_SQL = f"""
WITH {MATRICES_CTE}
SELECT * EXCLUDE (file_id) FROM long_rows JOIN newest_matrices USING (file_id)"""


def build_enriched_gene_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_path: str | None = None,
    metadata_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Join gene effects to each model's disease labels, then write and return the result.

    Inputs are read from ``data_dir`` by default. Set ``table_path`` or ``metadata_path``
    to read that input from another location, in ``file_format``.
    """
    effects_df = load_from(spark, data_dir, "gene_effects", table_path, file_format)
    metadata_df = load_from(
        spark, data_dir, "model_metadata", metadata_path, file_format
    )
    warehouse = Warehouse.at(spark, output_dir)
    build.build_enriched(effects_df, metadata_df, warehouse)
    return warehouse.table(build.ENRICHED).read()


BUILD_ENRICHED_GENE_EFFECTS_SQL = f"""
SELECT e.*, {LABEL_COLUMN_LIST} FROM gene_effects e LEFT JOIN model_metadata USING (model_id)"""


def build_all_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the metadata, gene effects and enriched tables, and return the enriched table."""
    warehouse = Warehouse.at(spark, output_dir)
    build.build_all(*_load_matrix_and_metadata_deliveries(spark, data_dir), warehouse)
    return warehouse.table(build.ENRICHED).read()


BUILD_ALL_TABLES_SQL = f"""
SELECT e.*, {LABEL_COLUMN_LIST}
FROM ({BUILD_GENE_EFFECTS_SQL}) e LEFT JOIN ({INGEST_MODEL_METADATA_SQL}) USING (model_id)"""


def refresh_built_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = BUILD_TIME,
) -> DataFrame:
    """Refresh the metadata, gene effects and enriched tables, and return the enriched table.

    The refresh uses files that arrived at or after ``built_at``. If the tables do not exist
    yet, they are first built from the files that arrived earlier.
    """
    warehouse = Warehouse.at(spark, output_dir)
    deliveries = _load_matrix_and_metadata_deliveries(spark, data_dir)
    arrived_before_build = col("arrived_at") < lit(built_at)
    if not refresh.is_built(warehouse):
        build.build_all(
            *(source.where(arrived_before_build) for source in deliveries),
            warehouse,
            allow_empty=True,
        )
    refresh.refresh_all(
        *(source.where(~arrived_before_build) for source in deliveries), warehouse
    )
    return ReleaseTables(warehouse).enriched()


REFRESH_BUILT_TABLES_SQL = f"""
WITH {MATRICES_CTE}, {METADATA}, slots AS (
    SELECT file_id, modified_at, arrived_at, file_kind,
           if(file_kind = 'matrix', file_path, '') AS slot,
           arrived_at < TIMESTAMPTZ '{BUILD_TIME.isoformat()}' AS is_early
    FROM source_files),
offered AS (
    FROM slots
    QUALIFY NOT is_early OR row_number() OVER (PARTITION BY file_kind, slot, is_early
                                               ORDER BY modified_at DESC, file_id DESC) = 1),
changes AS (
    FROM offered
    QUALIFY modified_at IS DISTINCT FROM
            lag(modified_at) OVER (PARTITION BY file_kind, slot ORDER BY arrived_at, file_id)),
loaded AS (
    SELECT last(file_id ORDER BY arrived_at, file_id) AS file_id
    FROM changes GROUP BY file_kind, slot)
SELECT e.*, {LABEL_COLUMN_LIST}
FROM (FROM long_rows SEMI JOIN loaded USING (file_id)) e
LEFT JOIN (FROM delivered_models SEMI JOIN loaded USING (file_id)) m ON e.model_id = m.model_id"""


def write_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all three tables and return the row count recorded during each write."""
    reports = build.build_all(
        *_load_matrix_and_metadata_deliveries(spark, data_dir),
        Warehouse.at(spark, output_dir),
    )
    row_counts = [(report.path.rpartition("/")[2], report.rows) for report in reports]
    return create_local_dataframe(
        spark, "table_name string, row_count bigint", row_counts
    )


WRITE_SUMMARY_SQL = f"""
SELECT 'model_metadata' AS table_name, count(*) AS row_count FROM ({INGEST_MODEL_METADATA_SQL})
UNION ALL SELECT 'gene_effects', count(*) FROM ({BUILD_GENE_EFFECTS_SQL})
UNION ALL SELECT 'enriched_gene_effects', count(*) FROM ({BUILD_ALL_TABLES_SQL})"""


def _load_matrix_and_metadata_deliveries(
    spark: SparkSession, data_dir: str
) -> list[Deliveries]:
    return [
        Deliveries.from_tables(spark, data_dir, kind) for kind in ("matrix", "metadata")
    ]
