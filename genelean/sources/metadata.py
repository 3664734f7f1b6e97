"""Read model metadata CSV files, inferring each file's schema from its contents."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    count,
    every,
    lit,
    posexplode,
    struct,
    when,
)

from genelean.functions import csv_text as csv
from genelean.operators.blocks import bounded_collect
from genelean.operators.joins import lookup
from genelean.operators.ranking import last_per_group
from genelean.sources.deliveries import Deliveries
from genelean.sources.matrices import header_columns
from genelean.sources.schemas import LABEL_HEADERS, column_named

_MAX_COLUMNS = 1_000_000
# Candidate column types, narrowest first, mapped to the regex their values must match.
_TYPE_PATTERNS = {
    "int": csv.INTEGER_PATTERN,
    "bigint": csv.INTEGER_PATTERN,
    "double": csv.DECIMAL_PATTERN,
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
}


def parse_as(text: Column, type_name: str) -> Column:
    """Cast text to ``type_name``, returning null if it is malformed or out of range."""
    return when(csv.matches(text, _TYPE_PATTERNS[type_name]), text.try_cast(type_name))


def parse_records(deliveries: Deliveries) -> DataFrame:
    """Parse lines into ``file_id``, ``line_no`` and ``fields``; skip empty or malformed lines."""
    record = col("record")
    return (
        deliveries.lines.withColumn("record", csv.record("line_text"))
        .where((record != "") & csv.has_valid_quoting(record))
        .select("file_id", "line_no", csv.split_fields(record).alias("fields"))
    )


def infer_types(deliveries: Deliveries) -> DataFrame:
    """Infer the narrowest type for each column of each file, with non-null and null counts."""
    field = col("col")
    # Prepend a non-empty sentinel as column 0 so the same aggregation also counts the records.
    exploded_fields = posexplode(array_prepend("fields", "record"))
    type_checks = [
        every(parse_as(field, name).isNotNull()).alias(name) for name in _TYPE_PATTERNS
    ]
    column_stats_df = (
        parse_records(deliveries)
        .select("file_id", exploded_fields)
        .where(field != "")
        .groupBy("file_id", col("pos").alias("column_no"))
        .agg(count("*").alias("filled"), struct(*type_checks).alias("fits"))
    )
    type_cases = " ".join(f"WHEN fits.{name} THEN '{name}'" for name in _TYPE_PATTERNS)
    return (
        header_columns(deliveries.files)
        .join(column_stats_df, ["file_id", "column_no"], "full")
        .selectExpr(
            "file_id",
            "column_no",
            "raw_header AS column_name",
            f"CASE {type_cases} ELSE 'string' END AS inferred_type",
            "coalesce(filled, 0) AS filled_count",
            """coalesce(max(filled) OVER (PARTITION BY file_id), 0) - coalesce(filled, 0)
               AS null_count""",
        )
        .where("column_name IS NOT NULL")
    )


def parse_typed_table(
    delivery: Deliveries,
    columns: Sequence[Row] | None = None,
    string_headers: Collection[str] = (),
    raw_copy_headers: Collection[str] = (),
) -> DataFrame:
    """Parse a single file into a DataFrame, casting each column to its inferred type.

    ``columns`` holds the file's ``infer_types`` rows, if already computed. Columns in
    ``string_headers`` remain strings, so an ID such as ``007`` keeps its leading zeros. Columns in
    ``raw_copy_headers`` also get a raw text copy, appended at the end. Columns with empty or
    duplicate headers are renamed; use ``get_column_by_header`` to find them by original header.
    """
    if columns is None:
        columns = collect_column_types(infer_types(delivery))
    if not columns:
        null_cols = [lit(None).cast("string").alias(header) for header in LABEL_HEADERS]
        return delivery.lines.limit(0).select(*null_cols)

    used_names: set[str] = set()

    def build_column(
        column: Row, name: str, type_name: str, metadata_key: str
    ) -> Column:
        while name.lower() in used_names:
            name += f"_{column.column_no}"
        used_names.add(name.lower())
        value = csv.field_value("fields", column.column_no).try_cast(type_name)
        return value.alias(name, metadata={metadata_key: column.column_name})

    columns = sorted(columns, key=lambda column: column.column_no)
    types = (
        "string" if c.column_name in string_headers else c.inferred_type
        for c in columns
    )
    typed_cols = [
        build_column(c, c.column_name or "_", dtype, "header")
        for c, dtype in zip(columns, types)
    ]
    cols_to_copy = (c for c in columns if c.column_name in raw_copy_headers)
    raw_cols = [
        build_column(c, f"{c.column_name}_text", "string", "text_of")
        for c in cols_to_copy
    ]
    return parse_records(delivery).select(*typed_cols, *raw_cols)


def collect_column_types(types_df: DataFrame) -> list[Row]:
    """Collect the ``infer_types`` output to the driver, enforcing a row limit."""
    return [
        Row(**column)
        for column in bounded_collect(types_df, _MAX_COLUMNS, "columns").to_pylist()
    ]


def get_column_by_header(df: DataFrame, header: str, raw_text: bool = False) -> Column:
    """Return the first ``parse_typed_table`` column with this exact header, or a null column."""
    metadata_key = "text_of" if raw_text else "header"
    names = [
        field.name for field in df.schema if field.metadata.get(metadata_key) == header
    ]
    return column_named(names[0]) if names else lit(None).cast("string")


def label_columns(df: DataFrame) -> list[Column]:
    """Return the model ID and three disease label columns of a ``parse_typed_table`` result."""
    return [
        get_column_by_header(df, header).alias(name)
        for header, name in LABEL_HEADERS.items()
    ]


def listed_models(deliveries: Deliveries) -> DataFrame:
    """Return ``file_id``, ``model_id`` and labels, keeping the last line per file and model."""
    positions_df = (
        header_columns(deliveries.files)
        .groupBy("file_id")
        .agg(
            *(
                F.min(when(col("raw_header") == header, col("column_no"))).alias(name)
                for header, name in LABEL_HEADERS.items()
            )
        )
    )
    values = [
        csv.field_value("fields", col(name)).alias(name)
        for name in LABEL_HEADERS.values()
    ]
    models_df = lookup(parse_records(deliveries), positions_df, "file_id", "inner")
    models_df = models_df.select("file_id", "line_no", *values).where(
        "model_id IS NOT NULL"
    )
    return last_per_group(models_df, ["file_id", "model_id"], ["line_no"]).drop(
        "line_no"
    )
