"""Tests for batch jobs using CSV files on disk, including reruns and failures."""

import csv
import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from genelean.analysis.exploration import top_essential_genes
from genelean.jobs import releases, updates
from genelean.sources.deliveries import Deliveries
from genelean.sources.matrices import Matrices, unpivot
from genelean.sources.stored import Warehouse
from genelean.sources.tables import load, load_all
from tests.helpers import assert_same_rows, physical_plan, settings, collect_tuples

MATRIX = """\
,AAA (1),BBB (22),C1orf7 (333),CTRL,E.1 (alt) (55),DDD (Unknown)
M-1,-1.5,0.25,-0.5,0.0,0.5,
M-2,-1.0,,-0.25,0.125,0.5,-2.0
M-3,-1.0,0.75,0.0,-0.125,0.5,NA
M-4,-0.5,0.5,-0.25,0.0,0.5,-1.0
M-5,cut short
"""
METADATA = """\
ModelID,OncotreeLineage,OncotreePrimaryDisease,OncotreeSubtype,Age,age,DerivedOn,Engineered
M-1,Lung,Disease A,"Subtype 1, variant",61,1.5,2020-01-31,True
M-2,Skin,Disease B,,47
M-3,Lung,Disease A,Subtype 2,
M-9,Bone,Disease C,Subtype 3,12
"""


def write_source_file(path: Path, text: str, modified: int = 1000) -> str:
    path.write_bytes(text.encode())
    os.utime(path, (modified, modified))
    return str(path)


def fail(*_, **__):
    raise RuntimeError("made to fail")


@pytest.fixture
def matrices(spark, tmp_path):
    return Deliveries.from_csv(
        spark, write_source_file(tmp_path / "matrix.csv", MATRIX), "matrix"
    )


@pytest.fixture
def metadata(spark, tmp_path):
    path = write_source_file(
        tmp_path / "models.csv", "﻿" + METADATA.replace("\n", "\r\n")
    )
    return Deliveries.from_csv(spark, path, "metadata")


def test_unset_and_missing_paths_raise_descriptive_errors(spark, tmp_path):
    for unset_path in (None, "", []):
        with pytest.raises(ValueError, match="path of the matrix file is not set"):
            Deliveries.from_csv(spark, unset_path, "matrix")
    with pytest.raises(FileNotFoundError, match="no metadata file at .*absent.csv"):
        Deliveries.from_csv(spark, str(tmp_path / "absent.csv"), "metadata")


@pytest.mark.parametrize("keep_empty", [True, False])
def test_file_and_dataframe_unpivot_results_match(
    spark, matrices, tmp_path, keep_empty
):
    wide_df = spark.read.csv(str(tmp_path / "matrix.csv"), header=True).replace(
        "NA", None
    )
    cells_df = Matrices(matrices).cells(
        "gene_symbol", "entrez_digits", keep_empty=keep_empty
    )
    assert cells_df.count() == (24 if keep_empty else 21)
    assert_same_rows(
        unpivot(wide_df.where("_c0 != 'M-5'"), keep_empty), cells_df.drop("file_id")
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    paths = [
        write_source_file(
            tmp_path / f"{name}.csv", "".join(f"{name} {n}\n" for n in range(1, 500))
        )
        for name in ("first", "sec ond%")
    ]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        deliveries = Deliveries.from_csv(spark, paths, "matrix")
        assert deliveries.lines.rdd.getNumPartitions() > 10
        lines = collect_tuples(
            deliveries.lines.join(deliveries.files, "file_id").select(
                "header_line", "line_no", "line_text"
            )
        )
    assert len(lines) == 2 * 498
    assert all(text == f"{header[:-1]}{line_no}" for header, line_no, text in lines)


def test_physical_plan_stays_small_for_genome_wide_matrix(spark, tmp_path):
    genes = range(25_000)
    lines = [
        ["", *(f"G{g} ({g})" for g in genes)],
        *([f"M-{m}", *map(str, genes)] for m in range(8)),
    ]
    path = write_source_file(tmp_path / "wide.csv", "\n".join(map(",".join, lines)))
    effects_df = Matrices(Deliveries.from_csv(spark, path, "matrix")).effects()
    assert effects_df.where("int(entrez_id) = dependency_score").count() == 8 * 25_000
    assert len(physical_plan(effects_df)) < 20_000


def test_loads_all_changed_files_and_prunes_partitions_by_version(
    spark, odd_dir, warehouse
):
    loader = releases.ReleaseLoader(warehouse)
    deliveries = Deliveries.from_tables(spark, odd_dir, "matrix")
    assert loader.load_changed(deliveries.only(range(6))) == [1, 2, 4]
    first_version = loader.tables.version("a.csv", 0)
    assert loader.tables.rejected(first_version).count() == 14
    input_files = loader.tables.effects(first_version).inputFiles()
    assert {Path(file).parent.name for file in input_files} == {"file_id=1"}


def test_merge_score_updates_is_idempotent(spark, odd_dir, warehouse):
    effects_df, updates_df = load_all(spark, odd_dir, "gene_effects", "score_updates")
    table = warehouse.table(updates.MERGED_EFFECTS)
    updates.merge_score_updates(effects_df, updates_df, warehouse)
    updates.merge_score_updates(table.read(), updates_df, warehouse)
    assert_same_rows(table.read(1), table.read(0))
    rejected_df = warehouse.table(updates.REJECTED_UPDATES).read()
    assert_same_rows(
        rejected_df,
        updates_df.where("model_id IS NULL OR gene_symbol IS NULL").distinct(),
    )


def test_upsert_metadata_is_idempotent_and_preserves_other_columns(
    spark, odd_dir, warehouse
):
    deliveries = Deliveries.from_tables(spark, odd_dir, "metadata")
    table = warehouse.table(updates.UPSERTED_METADATA)
    updates.upsert_metadata(
        load(spark, odd_dir, "model_metadata"), deliveries, warehouse
    )
    updates.upsert_metadata(table.read(), deliveries, warehouse)
    assert_same_rows(table.read(1).drop("outcome"), table.read(0).drop("outcome"))
    updated_df = (
        table.read().where("model_id = 'M-01'").select("oncotree_lineage", "donor_age")
    )
    assert collect_tuples(updated_df) == [("Eye", 50)]


def test_loads_only_schema_compatible_files(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    deliveries = Deliveries.from_tables(spark, odd_dir, "metadata").only([12, 13, 14])
    for _ in range(2):
        validation_df = updates.load_with_schema_check(deliveries, warehouse)
        assert set(collect_tuples(validation_df.select("file_id", "accepted"))) == {
            (13, True),
            (14, False),
        }
    table = updates.metadata_table(warehouse, "models.csv")
    assert list(table.version_numbers()) == [0, 1]
    assert table.read().dtypes == table.read(0).dtypes
    assert collect_tuples(table.read()) == [("M-00", "Lung", "A", "x", *[None] * 6)]
