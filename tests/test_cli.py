"""End-to-end CLI tests, from CSV ingestion to query output."""

import pytest

from genelean.cli import main
from genelean.sources.database import SETTINGS_PREFIX
from genelean.sources.tables import load
from tests.helpers import settings
from tests.test_jobs import MATRIX, METADATA, write_source_file


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, exit_code=0):
        assert main([str(arg) for arg in args]) == exit_code
        captured = capsys.readouterr()
        return (captured.err if exit_code else captured.out).splitlines()

    return run_cli


@pytest.fixture
def inputs(tmp_path):
    return (
        "--matrix",
        write_source_file(tmp_path / "matrix.csv", MATRIX),
        "--warehouse",
        tmp_path / "tables",
    )


def test_build_search_and_run(run, inputs, tmp_path):
    output = run(
        "build",
        *inputs,
        "--metadata",
        write_source_file(tmp_path / "models.csv", METADATA),
    )
    assert output[1] == f"{tmp_path}/tables/gene_effects: version 0, 24 rows"
    assert output[3].endswith("1 lines set aside")

    table_args = "--path", tmp_path / "tables/gene_effects"
    assert run("search", " ddd", *table_args) == [
        "M-2             |            | -2.0000    (Essential)",
        "M-4             |            | -1.0000    (Essential)",
    ]
    assert run("search", "C1orf7", *table_args) == ["No scores for 'C1orf7'"]
    assert len(run("search", "C1orf7", "--ignore-case", *table_args)) == 4
    assert "DDD" in run("run", "top_essential_genes", "--data", tmp_path / "tables")[3]


def test_search_returns_rows_loaded_by_refresh(run, inputs, tmp_path):
    refresh_args = (
        "refresh",
        *inputs,
        "--metadata",
        write_source_file(tmp_path / "models.csv", METADATA),
    )
    assert run(*refresh_args) == ["2 files reloaded"]
    assert run(*refresh_args) == ["0 files reloaded"]
    assert len(run("search", "aaa", "--data", tmp_path / "tables")) == 4


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_refresh_updates_tables_created_by_build(spark, run, tmp_path, file_format):
    files = write_source_file(tmp_path / "a.csv", MATRIX), write_source_file(
        tmp_path / "b.csv", ",G (1)\nM-2,9"
    )
    options = (
        "--matrix",
        *files,
        "--warehouse",
        tmp_path / "tables",
        "--format",
        file_format,
    )
    options += "--metadata", write_source_file(tmp_path / "models.csv", METADATA)
    run("build", *options)
    assert run("refresh", *options) == ["0 files reloaded"]
    write_source_file(tmp_path / "a.csv", ",H (2)\nM-1,5", modified=2000)
    assert run("refresh", *options) == ["1 files reloaded"]

    enriched_df = load(spark, f"{tmp_path}/tables", "enriched_gene_effects")
    actual = sorted(row[1:5] for row in enriched_df.collect())
    assert actual == [("G", "1", 9, "Skin"), ("H", "2", 5, "Lung")]
    assert all(file.endswith(file_format) for file in enriched_df.inputFiles())

    write_source_file(
        tmp_path / "models.csv", "ModelID,OncotreeLineage\nM-2,Eye", modified=500
    )
    assert run("refresh", *options) == ["1 files reloaded"]
    updated_rows = load(spark, f"{tmp_path}/tables", "enriched_gene_effects").collect()
    assert sorted(row[1:5] for row in updated_rows) == [
        ("G", "1", 9, "Eye"),
        ("H", "2", 5, None),
    ]


def test_converted_table_is_searchable(frame, run, tmp_path):
    frame("gene_effects", [("M-1", "ONLY", "1", -2.0)]).write.parquet(
        f"{tmp_path}/scores"
    )
    convert_args = "convert", tmp_path / "scores", tmp_path / "copy", "--to"
    assert "not a file format" in run(*convert_args, "ork", exit_code=1)[-1]
    assert run(*convert_args, "orc") == [f"{tmp_path}/copy: version 0, 1 rows"]
    assert len(run("search", "only", "--path", tmp_path / "copy")) == 1


def test_report_reads_table_by_path_and_format(frame, run, tmp_path):
    frame("gene_effects", [("M-1", "ONLY", "1", -2.0)]).write.orc(f"{tmp_path}/scores")
    options = "--data", tmp_path, "--path", tmp_path / "scores", "--format", "orc"
    assert "ONLY" in "".join(run("run", "score_exploration_report", *options))
    assert "takes no --path" in run("run", "row_count", *options, exit_code=1)[0]


def test_export_and_search_over_jdbc(spark, run, inputs, tmp_path):
    assert "jdbc.url is missing" in run("export", *inputs, exit_code=1)[0]
    with settings(
        spark, {f"{SETTINGS_PREFIX}url": f"jdbc:derby:{tmp_path}/database;create=true"}
    ):
        assert run("export", *inputs) == ["gene_effects: 21 rows"]
        assert run("export", *inputs, "--whole-headers") == [
            "gene_effects: left as it is"
        ]
        assert "Unknown" in run("search", "ddd", "--table", "gene_effects")[0]


def test_list_shows_plan_descriptions(run):
    assert any(
        line.startswith("top_essential_genes") and "lowest mean" in line
        for line in run("list")
    )
