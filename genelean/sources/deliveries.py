"""Delivered CSV files, represented as a file listing and a DataFrame of their lines."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    timestamp_micros,
    xxhash64,
)

from genelean.operators.blocks import bounded_collect
from genelean.operators.joins import lookup
from genelean.operators.ranking import last_per_group
from genelean.sources import filesystem
from genelean.sources.tables import load
from genelean.workspace import checkpoint, create_local_dataframe

# Releases are ordered by file modification time, deliveries by arrival time.
RELEASE_ORDER = ("modified_at", "file_id")
ARRIVAL_ORDER = ("arrived_at", "file_id")

MAX_FILES = 1_000_000


@dataclass(frozen=True)
class Deliveries:
    """A set of delivered CSV files of the same kind.

    ``files`` has ``file_id``, ``file_path``, ``modified_at``, ``arrived_at`` and ``header_line``,
    plus ``line_count`` (the number of data lines read) for files on disk.
    ``lines`` has ``file_id``, ``line_no`` (starting at 2) and ``line_text``. As in Spark's file
    sources, the listing may be collected to plan a scan, but the lines are never collected.
    """

    kind: str
    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, kind: str) -> Deliveries:
        """Load ``matrix`` or ``metadata`` files from ``source_files`` and ``<kind>_lines``."""
        files_df = load(spark, data_dir, "source_files").where(col("file_kind") == kind)
        lines_df = _repartition_if_small(load(spark, data_dir, f"{kind}_lines"))
        return cls(kind, files_df.drop("file_kind"), lines_df)

    @classmethod
    def from_csv(
        cls, spark: SparkSession, paths: str | Sequence[str], kind: str
    ) -> Deliveries:
        """Read a snapshot of CSV files or directories. Large files are read in parallel.

        The text is read once and checkpointed to the shared directory, so lines cannot be lost or
        misnumbered if Spark's input splits change or a file is rewritten in the meantime.

        Each matrix file is a separate delivery. A metadata directory is one delivery whose part
        files must all have the same header. ``file_id`` is a hash of path and modification time.
        """
        paths = _require_existing_paths(spark, paths, kind)
        multipart_dirs = [
            p for p in paths if kind == "metadata" and filesystem.is_folder(spark, p)
        ]
        path_groups = {
            False: [p for p in paths if p not in multipart_dirs],
            True: multipart_dirs,
        }
        scans = [
            _read_lines(spark, group, is_multipart)
            for is_multipart, group in path_groups.items()
            if group
        ]
        text_df = checkpoint(reduce(DataFrame.union, scans))
        blocks_df = checkpoint(_describe_blocks(text_df))
        if multipart_dirs:
            _require_consistent_headers(blocks_df)

        # Both sides of the join derive from the same checkpoint, so every line matches a block.
        offsets_df = blocks_df.select(
            "part", "block", "file_id", "first_serial", "first_line_no"
        )
        lines_df = (
            lookup(text_df, offsets_df, ["part", "block"], "inner")
            .where("serial >= first_serial")
            .selectExpr(
                "file_id",
                "first_line_no + serial - first_serial AS line_no",
                "line_text",
            )
        )
        arrived_at = timestamp_micros(lit(time.time_ns() // 1000)).alias("arrived_at")
        file_columns = (
            "file_id",
            "file_path",
            "modified_at",
            arrived_at,
            "header_line",
            "line_count",
        )
        return cls(kind, blocks_df.where("is_first").select(*file_columns), lines_df)

    def only(self, file_ids: Sequence[int]) -> Deliveries:
        """Filter to the given file IDs. The predicate is pushed down to the scan of ``lines``."""
        predicate = col("file_id").isin(list(file_ids))
        return Deliveries(
            self.kind, self.files.where(predicate), self.lines.where(predicate)
        )

    def where(self, condition: Column) -> Deliveries:
        """Filter to the files that match ``condition``."""
        return self._chosen(self.files.where(condition), required=False)

    def newest(self, required: bool = True) -> Deliveries:
        """Filter to the most recently modified file."""
        return self._chosen(
            self.files.orderBy(*map(desc, RELEASE_ORDER)).limit(1), required
        )

    def newest_per_path(self, required: bool = True) -> Deliveries:
        """Filter to the most recently modified file for each path."""
        return self._chosen(
            last_per_group(self.files, ["file_path"], RELEASE_ORDER), required
        )

    def counted(self) -> Deliveries:
        """Add ``line_count`` to each file if missing, dropping lines whose file is not listed."""
        if "line_count" in self.files.columns:
            return self
        counts_df = self.lines.groupBy("file_id").agg(count("*").alias("line_count"))
        files_df = checkpoint(
            self.files.join(counts_df, "file_id", "left").fillna({"line_count": 0})
        )
        return Deliveries(self.kind, files_df, self.lines)._chosen(
            files_df, required=False
        )

    def _chosen(self, files_df: DataFrame, required: bool) -> Deliveries:
        file_ids = collect_file_listing(files_df.select("file_id"))[
            "file_id"
        ].to_pylist()
        if required and not file_ids:
            raise FileNotFoundError(f"No {self.kind} file has been delivered")
        return self.only(file_ids)


def collect_file_listing(files_df: DataFrame) -> pa.Table:
    """Collect a listing with one row per file to the driver, enforcing the ``MAX_FILES`` limit."""
    return bounded_collect(files_df, MAX_FILES, "files")


def list_files(spark: SparkSession, paths: Sequence[str | None]) -> DataFrame:
    """List each file's ``file_path`` and ``modified_at`` without opening it.

    Unset and missing paths are skipped. ``location`` is the path in the form Spark readers accept.
    """
    existing_paths = [path for path in paths if path and filesystem.exists(spark, path)]
    if not existing_paths:
        return create_local_dataframe(
            spark, "file_path string, modified_at timestamp, location string"
        )
    listing_df = spark.read.format("binaryFile").load(existing_paths)
    return listing_df.selectExpr(
        "_metadata.file_path", "modificationTime AS modified_at", "path AS location"
    )


def _repartition_if_small(lines_df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores, as each line may explode to thousands of rows."""
    parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
    if lines_df.rdd.getNumPartitions() > parallelism:
        return lines_df
    return lines_df.repartition(parallelism, "file_id", "line_no")


def _require_existing_paths(
    spark: SparkSession, paths: str | Sequence[str], kind: str
) -> list[str]:
    paths = [paths] if isinstance(paths, str) else list(dict.fromkeys(paths or ()))
    if not paths or not all(paths):
        raise ValueError(f"The path of the {kind} file is not set")
    for path in paths:
        if not filesystem.exists(spark, path):
            raise FileNotFoundError(f"There is no {kind} file at {path}")
    return paths


def _read_lines(spark: SparkSession, paths: list[str], is_multipart: bool) -> DataFrame:
    """Read raw lines. One task reads each block in order, so its ``serial`` IDs are consecutive."""
    part_path = col("_metadata.file_path")
    return spark.read.text(paths, lineSep="\n").select(
        (regexp_replace(part_path, "/[^/]*$", "") if is_multipart else part_path).alias(
            "file_path"
        ),
        part_path.alias("part"),
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_modification_time").alias("modified_at"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )


def _describe_blocks(text_df: DataFrame) -> DataFrame:
    """Return one row per file block, with the ``serial`` and line number of its first data line."""
    delivery_window = Window.partitionBy("file_path")
    ordered_window = delivery_window.orderBy("part", "block")
    return (
        text_df.groupBy("file_path", "part", "block")
        .agg(
            # collect_set makes Spark use hash aggregation instead of sorting the text.
            expr("collect_set(modified_at)[0] AS modified_at"),
            expr("count(*) - int(block = 0) AS lines"),
            expr("min(serial) + int(block = 0) AS first_serial"),
            expr("min_by(if(block = 0, line_text, NULL), serial) AS header_line"),
        )
        .withColumn("is_first", row_number().over(ordered_window) == 1)
        .withColumn(
            "first_line_no", F.sum("lines").over(ordered_window) - col("lines") + 2
        )
        .withColumn("line_count", F.sum("lines").over(delivery_window))
        .withColumn("modified_at", F.max("modified_at").over(delivery_window))
        .withColumn("file_id", xxhash64("file_path", "modified_at"))
    )


def _require_consistent_headers(blocks_df: DataFrame) -> None:
    counts_df = blocks_df.groupBy("file_path").agg(
        count_distinct("header_line").alias("headers")
    )
    if mismatch := counts_df.where("headers > 1").first():
        raise ValueError(
            f"The parts of {mismatch.file_path} do not all have the same header"
        )
