"""Test aggregation and sorting of large tables with bounded task sizes."""

import re
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
from genelean.sources.stored import StoredTable
from tests.helpers import PLANS, assert_same_rows, physical_plan, write_tables


def test_combine_screens_shuffles_scores_once(spark, tmp_path):
    tables = {
        "gene_effects": [
            ("M", "old", "1", 1.0),
            ("M", "G", "2", 2.0),
            ("N", "G", "2", 4.0),
        ],
        "gene_annotations": [("1", "old", [], "", None, [], "2"), ("2", "G")],
        "source_files": [],
        "matrix_lines": [],
    }
    overwrite = StoredTable.overwrite
    with patch.object(
        StoredTable, "overwrite", autospec=True, side_effect=overwrite
    ) as write_spy:
        combined_df = PLANS["combine_screens"](spark, write_tables(tmp_path, tables))
    expected = [
        ("M", "2", "G", 1, 2, 1.5, 1.5, 1.5),
        ("N", "2", "G", 1, 1, 4.0, 4.0, 4.0),
    ]
    assert_same_rows(combined_df, expected)
    assert (
        len(re.findall(r"\bExchange ", physical_plan(write_spy.call_args.args[1]))) == 1
    )
