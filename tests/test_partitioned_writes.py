"""Test that multi-file loads write partitions without sorting under default Spark settings."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from genelean.sources.partitioned import save_partitioned
from tests.helpers import PLANS, assert_same_rows, settings, write_tables

MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
FILES = range(12)


@pytest.fixture(autouse=True)
def default_writers(spark):
    with settings(spark, {MAX_OPEN_FILES_KEY: "0"}):
        yield
        assert spark.conf.get(MAX_OPEN_FILES_KEY) == "0"


@pytest.fixture
def delivered(tmp_path):
    """Write twelve single-cell matrices (the last six late-arriving) and their model's metadata."""
    early, late = (datetime(year, 1, 1, tzinfo=UTC) for year in (2024, 2025))
    files = [
        (n, "matrix", f"{n}.csv", early, early if n < 6 else late, ",G (1)")
        for n in FILES
    ]
    files.append(
        (99, "metadata", "models.csv", early, early, "ModelID,OncotreeLineage")
    )
    tables = {
        "source_files": files,
        "matrix_lines": [(n, 2, f"M,{n}") for n in FILES],
        "metadata_lines": [(99, 2, "M,Lung")],
    }
    return write_tables(tmp_path, tables)


@pytest.fixture
def unsorted_writes(spark, monkeypatch):
    """Record whether each partitioned write allows enough concurrent writers to skip sorting."""
    sort_skipped = []
    original_save = DataFrameWriter.save

    def spy_save(writer, *args, **kwargs):
        if kwargs.get("partitionBy"):
            sort_skipped.append(int(spark.conf.get(MAX_OPEN_FILES_KEY)) > len(FILES))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    return sort_skipped


def test_all_output_files_are_open_before_task_emits_last_row(spark, tmp_path):
    output_dir = tmp_path / "table"

    def count_open_files(batches):
        for batch in batches:
            yield batch.assign(open_files=len(list(output_dir.rglob("part-*.parquet"))))

    df = spark.range(0, 1_000_000, 1, 1).selectExpr(
        "id % 12 AS file_id", "0L AS open_files"
    )
    padded_df = df.withColumn("text", lit("x" * 50))
    instrumented_df = padded_df.mapInPandas(count_open_files, padded_df.schema)
    save_partitioned(instrumented_df, str(output_dir), "parquet", "file_id")
    open_file_counts = pq.read_table(output_dir, columns=["open_files"])[
        "open_files"
    ].to_numpy()
    assert (len(open_file_counts), open_file_counts.max()) == (1_000_000, 12)


def test_failed_write_restores_session_config(spark, tmp_path):
    df = spark.range(1).selectExpr(
        "id AS file_id", "string(raise_error('made to fail')) AS text"
    )
    with pytest.raises(Exception, match="made to fail"):
        save_partitioned(df, str(tmp_path / "table"), "parquet", "file_id")
    assert spark.conf.get(MAX_OPEN_FILES_KEY) == "0"


def test_summary_counts_rows_written_without_sorting(spark, delivered, unsorted_writes):
    expected = [
        ("model_metadata", 1),
        ("gene_effects", 12),
        ("enriched_gene_effects", 12),
    ]
    assert_same_rows(PLANS["write_summary"](spark, delivered), expected)
    assert unsorted_writes == [True] * 3


def test_build_writes_tables_without_sorting(spark, delivered, unsorted_writes):
    expected = [("M", "G", "1", float(n), "Lung", None, None) for n in FILES]
    assert_same_rows(PLANS["build_all_tables"](spark, delivered), expected)
    assert unsorted_writes == [True] * 3


def test_refresh_writes_tables_without_sorting(spark, delivered, unsorted_writes):
    expected = [(n, "M", "G", "1", float(n), "Lung", None, None) for n in FILES]
    assert_same_rows(PLANS["refresh_built_tables"](spark, delivered), expected)
    assert unsorted_writes == [True] * 6


def test_table_versions_are_written_without_sorting(spark, delivered, unsorted_writes):
    expected = [(f"{n}.csv", 0, n, 1, 1, 1, float(n)) for n in FILES]
    assert_same_rows(PLANS["read_table_versions"](spark, delivered), expected)
    assert unsorted_writes == [True] * 2
