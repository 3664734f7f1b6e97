"""Copy stored tables to other paths and file formats, and verify the copies."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    to_json,
    xxhash64,
)

from genelean.session import run_concurrently
from genelean.sources import filesystem
from genelean.sources.schemas import column_named
from genelean.sources.stored import StoredTable, WriteReport
from genelean.sources.tables import TableLocation, read_table, require_format


class CopyMismatchError(RuntimeError):
    """Raised when the rows read back from a copy do not match its source."""


def convert_tables(
    spark: SparkSession, conversions: Sequence[tuple[TableLocation, TableLocation]]
) -> list[WriteReport]:
    """Copy each ``(source, target)`` pair, and return each target's path and measured row count.

    All paths and formats are validated before anything is written. A copy replaces the existing
    target only after it is read back and verified against its source, so a lossy format raises
    ``CopyMismatchError`` and leaves the target unchanged. Use ``read_table`` to read a copy by path.
    """
    source_dfs = [
        read_table(spark, source.path, file_format=source.file_format)
        for source, _ in conversions
    ]
    used_paths = [source.path for source, _ in conversions]
    for _, target in conversions:
        if not target.path:
            raise ValueError("The path of a copy is not set")
        require_format(spark, target.file_format)
        for path in used_paths:
            if filesystem.paths_overlap(spark, target.path, path):
                raise ValueError(
                    f"The copy at {target.path} would overlap the table at {path}"
                )
        used_paths.append(target.path)
    targets = (StoredTable(spark, *target) for _, target in conversions)
    return list(
        run_concurrently(
            spark,
            *(
                partial(_write_verified_copy, *pair)
                for pair in zip(source_dfs, targets)
            ),
        )
    )


def checksum(df: DataFrame) -> Row:
    """Compute the row count and the sum of 64-bit row hashes in one scan, without shuffling rows.

    The checksum ignores row order, but is sensitive to duplicates and to which columns are null.
    """
    columns = [column_named(name) for name in df.columns]
    hash_inputs = [
        to_json(column) if "map<" in type_name else column
        for column, (_, type_name) in zip(columns, df.dtypes)
    ]
    row_hash = xxhash64(*hash_inputs, *(column.isNull() for column in columns))
    hash_sum = F.sum(row_hash.cast("decimal(38,0)")).alias("hashes")
    return df.agg(count("*").alias("rows"), hash_sum).first()


def column_profile(df: DataFrame) -> DataFrame:
    """Return exact row, null and distinct counts for each column, even if the table is empty.

    All NaNs count as one distinct value, as do 0.0 and -0.0.
    """
    profiles = [
        struct(
            lit(column_no).alias("column_no"),
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(column_named(name).isNull()).alias("null_count"),
            count_distinct(column_named(name)).alias("distinct_count"),
        )
        for column_no, name in enumerate(df.columns, 1)
    ]
    return df.agg(array(*profiles).alias("columns")).select(inline("columns"))


def _write_verified_copy(rows: DataFrame, copy: StoredTable) -> WriteReport:
    def verify_checksum(written: DataFrame) -> None:
        if checksum(written) != checksum(rows):
            raise CopyMismatchError(
                f"The {copy.file_format} copy at {copy.path} differs from its source"
            )

    return copy.overwrite(rows, replace_schema=True, verify=verify_checksum)
