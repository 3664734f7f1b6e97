"""Input table schemas and schema enforcement for writes to stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

EFFECT_KEY = ("model_id", "gene_symbol", "entrez_id")
EFFECT_COLUMNS = (*EFFECT_KEY, "dependency_score")
LABEL_COLUMNS = ("oncotree_lineage", "oncotree_primary_disease", "oncotree_subtype")

# Maps the model ID and label headers in a metadata file to their table column names.
LABEL_HEADERS = {
    "ModelID": "model_id",
    "OncotreeLineage": "oncotree_lineage",
    "OncotreePrimaryDisease": "oncotree_primary_disease",
    "OncotreeSubtype": "oncotree_subtype",
}

_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    "source_files": """file_id bigint, file_kind string, file_path string, modified_at timestamp,
        arrived_at timestamp, header_line string""",
    "matrix_lines": _LINES_SCHEMA,
    "metadata_lines": _LINES_SCHEMA,
    "file_polls": "poll_id bigint, file_path string, polled_at timestamp, modified_at timestamp",
    "gene_effects": """model_id string, gene_symbol string, entrez_id string,
        dependency_score double""",
    "model_metadata": """model_id string, cell_line_name string, oncotree_lineage string,
        oncotree_primary_disease string, oncotree_subtype string, donor_age int, donor_sex string,
        doubling_hours double, derived_on date, curator_notes string""",
    "score_updates": """update_id bigint, model_id string, gene_symbol string, entrez_id string,
        dependency_score double, withdrawn boolean, measured_at timestamp,
        published_at timestamp""",
    "search_requests": "request_id bigint, search_term string, requested_at timestamp",
    "mutation_calls": """sample_id string, sample_kind string, cohort_lineage string,
        gene_symbol string, variant_class string, allele_fraction double""",
    "gene_annotations": """entrez_id string, gene_symbol string, aliases array<string>,
        gene_type string, locus struct<chromosome: string, arm: string, start_bp: bigint>,
        pathways array<string>, replaced_by string, gene_summary string""",
    "drug_interactions": """drug_id bigint, drug_name string, gene_symbol string,
        interaction_type string, approved boolean, claim_source string""",
    "control_genes": "gene_symbol string, control_class string",
}


class SchemaConflictError(ValueError):
    """Raised when a write would add a column to a stored table or change a column's type."""


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Align ``df`` to ``target_schema``. Names are case-insensitive; missing columns are null."""
    target_types = {
        field.name.lower(): field.dataType.simpleString() for field in target_schema
    }
    conflicts = []
    for field in df.schema:
        expected = target_types.get(field.name.lower())
        actual = field.dataType.simpleString()
        if expected is None:
            conflicts.append(f"{field.name} is new")
        elif expected != actual:
            conflicts.append(f"{field.name} is {actual}, not {expected}")
    if conflicts:
        raise SchemaConflictError(
            "The rows do not fit the stored table: " + "; ".join(conflicts)
        )

    source_cols = {name.lower(): column_named(name) for name in df.columns}
    return df.select(
        *(
            source_cols.get(field.name.lower(), lit(None).cast(field.dataType)).alias(
                field.name, metadata=field.metadata
            )
            for field in target_schema
        )
    )
