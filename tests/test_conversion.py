"""Tests that format conversion publishes a copy only when it matches the source."""

import pytest

from genelean.jobs.conversion import (
    CopyMismatchError,
    checksum,
    column_profile,
    convert_tables,
)
from genelean.sources.tables import TableLocation, read_table
from tests.helpers import assert_same_rows, collect_tuples

NAN = float("nan")
ROWS = [("M", "", None, NAN)] * 2 + [
    (" M", "α", "", 0.0),
    ("m", None, "1", -0.0),
    (None,) * 4,
]


@pytest.fixture
def source(frame, tmp_path):
    frame("gene_effects", ROWS).write.parquet(f"{tmp_path}/source")
    return TableLocation(f"{tmp_path}/source")


@pytest.mark.parametrize("file_format", ["orc", "parquet", "json"])
def test_copy_preserves_duplicates_nulls_and_empty_strings(
    spark, source, tmp_path, file_format
):
    target = TableLocation(f"{tmp_path}/copy", file_format)
    for version in range(2):
        assert convert_tables(spark, [(source, target)]) == [(target.path, version, 5)]
    target_df = read_table(spark, target.path, file_format=file_format)
    assert_same_rows(target_df, ROWS)
    assert all(file.endswith(file_format) for file in target_df.inputFiles())
    assert collect_tuples(column_profile(target_df)) == [
        (1, "model_id", 5, 1, 3),
        (2, "gene_symbol", 5, 2, 2),
        (3, "entrez_id", 5, 3, 2),
        (4, "dependency_score", 5, 1, 2),
    ]


def test_copy_mismatch_preserves_previous_version(spark, source, tmp_path):
    convert_tables(spark, [(source, TableLocation(f"{tmp_path}/copy", "orc"))])
    with pytest.raises(CopyMismatchError, match="csv copy"):
        convert_tables(spark, [(source, TableLocation(f"{tmp_path}/copy", "csv"))])
    assert_same_rows(read_table(spark, f"{tmp_path}/copy"), ROWS)


def test_validates_all_paths_and_formats_before_writing(spark, source, tmp_path):
    valid_conversion = (source, TableLocation(f"{tmp_path}/copy"))
    other_path = f"{tmp_path}/other"
    for conversion, message in [
        (
            (TableLocation(f"{tmp_path}/absent"), TableLocation(other_path)),
            "There is no table at",
        ),
        (
            (TableLocation(source.path, "ork"), TableLocation(other_path)),
            "'ork' is not a file format",
        ),
        ((source, TableLocation(other_path, "ork")), "'ork' is not a file format"),
        ((source, TableLocation(f"file://{source.path}/inside")), "would overlap"),
        (valid_conversion, "would overlap"),
    ]:
        with pytest.raises((FileNotFoundError, ValueError), match=message):
            convert_tables(spark, [valid_conversion, conversion])
    assert [path.name for path in tmp_path.iterdir()] == ["source"]


def test_checksum_reflects_null_positions_and_duplicates_but_ignores_row_order(frame):
    row_a, row_b = ("x", None), (None, "x")
    tables = [row_a, row_b], [row_b, row_a], [row_a, row_a], [row_b, row_b]
    checksums = [checksum(frame("a string, b string", rows)) for rows in tables]
    assert checksums[0] == checksums[1] and len(set(checksums)) == 3
