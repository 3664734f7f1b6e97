"""Wide score matrices: one line per model, one column per gene.

Lines are validated and unpivoted by position. Headers are parsed once into a lookup table that is
joined to the cells on column position, which avoids shuffling cells or parsing a header per cell.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    transform,
    when,
)

from genelean.functions import csv_text as csv
from genelean.functions.genes import header_any_id, header_digit_id, header_symbol
from genelean.operators.joins import lookup
from genelean.sources.deliveries import Deliveries, collect_file_listing
from genelean.sources.schemas import column_named
from genelean.workspace import create_local_dataframe

_SCORE_PATTERN = rf"{csv.DECIMAL_PATTERN}|NA|"
_MATRIX_LINE_PATTERN = (
    rf'{csv.FIELD_PATTERN}(?:,(?:{csv.DECIMAL_PATTERN}|NA|"(?:{_SCORE_PATTERN})"|))*+'
)


def parse_score(field: Column) -> Column:
    """Parse a field of a valid line as a double, returning null if it is empty or ``NA``."""
    # Use try_cast: a downstream score filter may be pushed down and evaluated on the ID field too.
    return when(~field.isin("", "NA"), field.try_cast("double"))


def unpivot(wide_df: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Unpivot a wide DataFrame to long format. The first column must be the model ID.

    Query planning time grows with the column count; use ``Matrices`` for genome-wide CSV files.
    """
    id_header, *gene_headers = wide_df.columns
    scores = array(*(column_named(name).cast("double") for name in gene_headers))
    model_id = column_named(id_header).cast("string").alias("model_id")
    cells_df = wide_df.select(model_id, posexplode(scores))
    header = get(lit(gene_headers), "pos")
    return cells_df.where("true" if keep_empty else "col IS NOT NULL").select(
        "model_id",
        header_symbol(header).alias("gene_symbol"),
        header_digit_id(header).alias("entrez_id"),
        col("col").alias("dependency_score"),
    )


def header_columns(files_df: DataFrame) -> DataFrame:
    """Return ``file_id``, 1-based ``column_no`` and ``raw_header``, skipping malformed headers."""
    return (
        _filter_valid_headers(files_df)
        .select("file_id", posexplode(csv.split_fields(col("header"))))
        .select(
            "file_id",
            (col("pos") + 1).alias("column_no"),
            csv.unescape(col("col")).alias("raw_header"),
        )
    )


def gene_columns(files_df: DataFrame) -> DataFrame:
    """Parse each column header after the first into a symbol and numeric and free-form gene IDs."""
    genes_df = header_columns(files_df).where("column_no > 1")
    return genes_df.select(
        "*",
        header_symbol("raw_header").alias("gene_symbol"),
        header_digit_id("raw_header").alias("entrez_digits"),
        header_any_id("raw_header").alias("entrez_any"),
    )


class Matrices:
    """Lines from a set of matrix files, each validated against its file's header."""

    def __init__(self, deliveries: Deliveries):
        self.files = deliveries.files
        header = csv.record("header_line")
        width = when(csv.has_valid_quoting(header), csv.field_count(header)).alias(
            "width"
        )
        self.has_line_counts = "line_count" in self.files.columns
        line_count = (
            col("line_count") if self.has_line_counts else lit(0).alias("line_count")
        )
        self._listed = collect_file_listing(
            self.files.select("file_id", width, line_count)
        ).to_pylist()
        # Index the files because Spark joins much faster on two ints than on a long and an int.
        indexed_files = [
            (file["file_id"], i, file["width"]) for i, file in enumerate(self._listed)
        ]
        schema = "file_id bigint, file_no int, width int"
        self._widths = broadcast(
            create_local_dataframe(self.files.sparkSession, schema, indexed_files)
        )
        lines_df = deliveries.lines.withColumn("record", csv.record("line_text"))
        record = col("record")
        reject_reason = (
            when(isnull("width"), "no_header")
            .when(~csv.has_valid_quoting(record), "quoting")
            .when(csv.field_count(record) != col("width"), "field_count")
            .when(~csv.matches(record, _MATRIX_LINE_PATTERN), "bad_score")
        )
        self._lines = lines_df.join(self._widths, "file_id", "left").withColumn(
            "reason", reject_reason
        )

    def accepted(self) -> DataFrame:
        """Return valid lines: ``file_id``, ``line_no``, ``model_id``, ``record``, ``file_no``."""
        first_field = regexp_extract("record", rf"\A{csv.FIELD_PATTERN}", 0)
        model_id = csv.field_value(csv.split_fields(first_field), 1)
        valid_df = self._lines.where("reason IS NULL").withColumn("model_id", model_id)
        return valid_df.select("file_id", "line_no", "model_id", "record", "file_no")

    def rejected(self) -> DataFrame:
        """Return invalid lines in full, with the first error and, for a bad score, its column."""
        fields = when(expr("reason = 'bad_score'"), csv.split_fields(col("record")))
        invalid_mask = transform(
            "fields", lambda field, i: (i > 0) & ~csv.matches(field, _SCORE_PATTERN)
        )
        return (
            self._lines.where("reason IS NOT NULL")
            .withColumn("fields", fields)
            .withColumn("column_no", array_position(invalid_mask, True).cast("int"))
            .withColumn("bad_text", csv.field_value("fields", col("column_no")))
            .select(
                "file_id", "line_no", "reason", "column_no", "bad_text", "line_text"
            )
        )

    def cells(self, *header_exprs: str, keep_empty: bool = True) -> DataFrame:
        """Unpivot valid lines into one row per line and gene column.

        Returns ``file_id``, ``model_id``, the ``header_exprs`` and ``dependency_score``. Each
        expression is a ``gene_columns`` column, optionally aliased: ``"entrez_any AS entrez_id"``.
        """
        genes_df = gene_columns(self.files).join(self._widths, "file_id")
        headers_df = genes_df.selectExpr(
            "file_no", "column_no - 1 AS pos", *header_exprs
        )
        fields_df = self.accepted().select(
            "file_id",
            "file_no",
            "model_id",
            posexplode(csv.split_fields(col("record"))),
        )
        if not keep_empty:
            fields_df = fields_df.where("col NOT IN ('', 'NA')")
        return lookup(fields_df, headers_df, ["file_no", "pos"], "inner").select(
            "file_id",
            "model_id",
            *headers_df.columns[2:],
            parse_score(col("col")).alias("dependency_score"),
        )

    def unaccounted(
        self, cell_counts: Mapping[int, int], rejected_counts: Mapping[int, int]
    ) -> list[int]:
        """Return IDs of files whose stored cells and rejected lines don't reconcile with the input.

        A file without gene columns has no cells to reconcile, so it is reported until its rejected
        lines have been counted.
        """
        unreconciled_ids = []
        for file_id, width, line_count in map(dict.values, self._listed):
            gene_count = (width or 1) - 1
            counts_match = (
                cell_counts[file_id]
                == (line_count - rejected_counts.get(file_id, 0)) * gene_count
            )
            if not counts_match or not (gene_count or file_id in rejected_counts):
                unreconciled_ids.append(file_id)
        return unreconciled_ids

    def effects(self) -> DataFrame:
        """Return long-format rows with ``file_id`` and numeric Entrez IDs, keeping empty cells."""
        return self.cells("gene_symbol", "entrez_digits AS entrez_id")


def _filter_valid_headers(files_df: DataFrame) -> DataFrame:
    headers_df = files_df.select("file_id", csv.record("header_line").alias("header"))
    return headers_df.where(csv.has_valid_quoting(col("header")))
