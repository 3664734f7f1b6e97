"""Common table expressions (CTEs) shared by the plans' SQL queries."""


def mean(column: str) -> str:
    """Return SQL for an average that avoids rounding error when all values are equal."""
    return f"if(count(DISTINCT {column}) = 1, min({column}), avg({column}))"


CELLS_CTE = f"""cells AS (
    SELECT model_id, gene_symbol, {mean("dependency_score")} AS cell_score
    FROM gene_effects
    WHERE isfinite(dependency_score) AND model_id IS NOT NULL AND gene_symbol IS NOT NULL
    GROUP BY ALL)"""

LINEAGES_CTE = """lineages AS (
    SELECT model_id, min(oncotree_lineage) AS lineage
    FROM model_metadata WHERE oncotree_lineage IS NOT NULL GROUP BY ALL)"""

LINEAGE_GENES_CTE = f"""{CELLS_CTE}, {LINEAGES_CTE}, lineage_genes AS (
    SELECT lineage, gene_symbol, count(*) AS model_count,
           count(*) FILTER (cell_score <= -1) AS essential_models, {mean("cell_score")} AS avg_score
    FROM cells JOIN lineages USING (model_id) GROUP BY ALL)"""

CONTROLS_CTE = """controls AS (
    SELECT gene_symbol, min(control_class) AS control_class
    FROM control_genes WHERE control_class IN ('essential', 'nonessential')
    GROUP BY ALL HAVING count(DISTINCT control_class) = 1)"""

DRUG_COUNTS_CTE = """drug_counts AS (
    SELECT upper(trim(gene_symbol, ' ')) AS name, count(DISTINCT drug_id) AS drug_count,
           count(DISTINCT drug_id) FILTER (approved) AS approved_count
    FROM drug_interactions WHERE trim(gene_symbol, ' ') <> '' GROUP BY ALL)"""

LATEST_UPDATES_CTE = """winners AS (
    SELECT * FROM score_updates
    WHERE model_id IS NOT NULL AND gene_symbol IS NOT NULL AND entrez_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_id, gene_symbol, entrez_id
                               ORDER BY measured_at DESC, update_id DESC) = 1)"""

MERGED_CTE = f"""{LATEST_UPDATES_CTE}, merged AS (
    SELECT *, NULL::BIGINT AS update_id
    FROM gene_effects ANTI JOIN winners USING (model_id, gene_symbol, entrez_id)
    UNION ALL
    SELECT model_id, gene_symbol, entrez_id, dependency_score, update_id
    FROM winners WHERE NOT withdrawn)"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
REQUESTS_CTE = f"""requests AS (
    SELECT request_id,
           nullif(upper(regexp_replace(search_term, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')), '') AS term
    FROM search_requests)"""

HITS_CTE = """hits AS (
    SELECT gene_symbol AS term,
           row_number() OVER (PARTITION BY gene_symbol
                              ORDER BY dependency_score, model_id, entrez_id)::INT AS rank_no,
           model_id, entrez_id, dependency_score, dependency_score <= -1 AS is_essential
    FROM gene_effects WHERE dependency_score IS NOT NULL QUALIFY rank_no <= 10)"""

LABEL_COLUMN_LIST = "oncotree_lineage, oncotree_primary_disease, oncotree_subtype"

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _split_fields_sql(table: str, line_column: str) -> str:
    """Return SQL that parses each line into ``record`` and ``fields`` (null on invalid quoting)."""
    return rf"""
    SELECT *, CASE WHEN regexp_full_match(record, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN list_transform(
               regexp_extract_all(record || ',', '{_FIELD_PATTERN},', 1),
               lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM (SELECT * EXCLUDE ({line_column}), regexp_replace({line_column}, '\r$', '') AS record FROM {table})"""


def _build_csv_ctes(kind: str) -> str:
    return f"""{kind}_files AS ({_split_fields_sql("source_files", "header_line")}
    WHERE file_kind = '{kind}'),
{kind}_columns AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS raw_header
    FROM {kind}_files),
{kind}_records AS ({_split_fields_sql(f"{kind}_lines", "line_text")})"""


MATRICES_CTE = rf"""{_build_csv_ctes("matrix")},
gene_columns AS (
    SELECT *, split_part(raw_header, ' (', 1) AS gene_symbol,
           regexp_extract(raw_header, '\(([0-9]+)\)', 1) AS entrez_digits,
           regexp_extract(raw_header, '(?s)\((.*)\)', 1) AS entrez_any
    FROM matrix_columns WHERE column_no > 1),
checked_lines AS (
    SELECT file_id, line_no, r.fields, nullif(r.fields[1], '') AS model_id,
           list_position(list_transform(r.fields[2:],
               lambda f: regexp_full_match(f, '|NA|{_DECIMAL_PATTERN}')), false) + 1 AS first_bad,
           CASE WHEN h.fields IS NULL THEN 'no_header' WHEN r.fields IS NULL THEN 'quoting'
                WHEN len(r.fields) <> len(h.fields) THEN 'field_count'
                WHEN first_bad IS NOT NULL THEN 'bad_score' END AS reason
    FROM matrix_records r LEFT JOIN matrix_files h USING (file_id)),
matrix_cells AS (
    SELECT * EXCLUDE (field), try_cast(field AS DOUBLE) AS dependency_score
    FROM (SELECT file_id, line_no, model_id, generate_subscripts(fields, 1) AS column_no,
                 unnest(fields) AS field
          FROM checked_lines WHERE reason IS NULL)
    JOIN gene_columns USING (file_id, column_no)),
long_rows AS (
    SELECT file_id, model_id, gene_symbol, entrez_digits AS entrez_id, dependency_score
    FROM matrix_cells),
newest_matrices AS (
    SELECT file_id FROM matrix_files
    QUALIFY row_number() OVER (PARTITION BY file_path
                               ORDER BY modified_at DESC, file_id DESC) = 1)"""


def strict_cast_sql(expr: str, type_name: str) -> str:
    """Return SQL that casts a string, yielding null unless it matches the type's exact format."""
    pattern = {
        "double": _DECIMAL_PATTERN,
        "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
        "boolean": "(?i)true|false",
    }.get(type_name, "[+-]?[0-9]+")
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {type_name}), NULL)"


def _field_by_header_sql(header: str) -> str:
    return f"nullif(r.fields[list_position(h.fields, '{header}')], '')"


_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({strict_cast_sql('value', type_name)}) = count(value) THEN '{type_name}'"
    for type_name in ("int", "bigint", "double", "date", "boolean")
)

METADATA = f"""{_build_csv_ctes("metadata")},
usable_records AS (SELECT * FROM metadata_records WHERE record <> '' AND fields IS NOT NULL),
delivered_models AS (
    SELECT file_id, line_no, {_field_by_header_sql("ModelID")} AS model_id,
           {_field_by_header_sql("OncotreeLineage")} AS oncotree_lineage,
           {_field_by_header_sql("OncotreePrimaryDisease")} AS oncotree_primary_disease,
           {_field_by_header_sql("OncotreeSubtype")} AS oncotree_subtype,
           {strict_cast_sql(_field_by_header_sql("Age"), "int")} AS age,
           {strict_cast_sql(_field_by_header_sql("DerivedOn"), "date")} AS derived_on, {_field_by_header_sql("Notes")} AS notes
    FROM usable_records r JOIN metadata_files h USING (file_id) WHERE h.fields IS NOT NULL),
listed_models AS (
    SELECT file_id, model_id, {LABEL_COLUMN_LIST} FROM delivered_models WHERE model_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, model_id)),
column_types AS (
    SELECT file_id, column_no, raw_header AS column_name,
           CASE WHEN count(value) = 0 THEN 'string' {_TYPE_INFERENCE_CASES}
                ELSE 'string' END AS inferred_type,
           count(value) AS filled_count, count(line_no) - count(value) AS null_count
    FROM (SELECT c.*, line_no, nullif(fields[column_no], '') AS value
          FROM metadata_columns c LEFT JOIN usable_records USING (file_id))
    GROUP BY file_id, column_no, raw_header),
newest_metadata AS (
    SELECT file_id FROM metadata_files ORDER BY modified_at DESC, file_id DESC LIMIT 1)"""
