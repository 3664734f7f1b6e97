"""Tests for the on-disk size of the combined effects table."""

from pathlib import Path

import numpy as np

from genelean.jobs.combining import COMBINED_EFFECTS
from tests.helpers import PLANS, collect_tuples, write_tables


def test_combined_score_storage_is_compact_and_lossless(spark, tmp_path):
    scores = np.random.default_rng(1).normal(-0.15, 0.4, 100_000).round(6).tolist()
    rows = [
        (f"M{n // 100}", "G", str(n % 100), score) for n, score in enumerate(scores)
    ]
    tables = {
        "gene_effects": rows,
        "gene_annotations": [(str(n), "G") for n in range(100)],
        "source_files": [],
        "matrix_lines": [],
    }
    data_dir = write_tables(tmp_path, tables)
    combined_df = PLANS["combine_screens"](spark, data_dir, f"{data_dir}/out")
    expected = [
        (model, gene, "G", 1, 1, score, score, score) for model, _, gene, score in rows
    ]
    assert sorted(collect_tuples(combined_df)) == sorted(expected)
    files = Path(data_dir, "out", COMBINED_EFFECTS).rglob("*.parquet")
    assert sum(path.stat().st_size for path in files) < 21 * len(rows)
