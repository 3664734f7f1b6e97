"""Tests for stored tables, JDBC databases and the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error, when
from genelean.sources.database import SETTINGS_PREFIX, Database
from genelean.sources.schemas import SchemaConflictError
from genelean.sources.stored import StoredTable
from genelean.sources.tables import read_table
from genelean.workspace import new_scratch_path, get_checkpoint_dir
from tests.helpers import assert_same_rows, settings, collect_tuples

SCORES = [(f"M-{n}" if n else None, "AB"[n % 2], "", n / 7 - 2) for n in range(40)]


def with_injected_failure(df):
    """Return a copy of the DataFrame that raises an error partway through evaluation."""
    score = col("dependency_score")
    failing_score = when(score < 3, score).otherwise(raise_error("made to fail"))
    return df.repartition(4, "model_id").withColumn("dependency_score", failing_score)


@pytest.fixture
def database(spark):
    return Database.from_settings(spark, embedded_if_unset=True)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_overwrite_creates_new_version(spark, frame, tmp_path, file_format):
    table = StoredTable(spark, str(tmp_path), file_format)
    assert table.overwrite(frame("gene_effects", SCORES)) == (table.path, 0, 40)
    assert table.overwrite(table.read().where("gene_symbol = 'A'")) == (
        table.path,
        1,
        20,
    )
    assert table.overwrite(table.read().limit(0)) == (table.path, 2, 0)
    assert_same_rows(read_table(spark, table.path, 0, file_format), SCORES)
    assert read_table(spark, table.path, file_format=file_format).collect() == []
    with pytest.raises(FileNotFoundError, match="no version 3"):
        table.read(3)


def test_uncommitted_write_is_not_visible(frame, warehouse):
    table = warehouse.table("scores")
    df = frame("gene_effects", SCORES)
    table.overwrite(df)
    with pytest.raises(Exception, match="made to fail"):
        table.overwrite(with_injected_failure(df))
    assert_same_rows(table.read(), SCORES)
    assert table.overwrite(df).version == 1


def test_overwrite_enforces_stored_schema(frame, warehouse):
    table = warehouse.table("typed")
    table.overwrite(frame("`a.b` int, score double", [(1, 0.5)]))
    with pytest.raises(
        SchemaConflictError, match="score is string, not double; extra is new"
    ):
        table.overwrite(frame("score string, extra int", [("x", 1)]))
    assert collect_tuples(table.read()) == [(1, 0.5)]
    table.overwrite(frame("SCORE double", [(1.5,)]))
    assert table.read().first().asDict() == {"a.b": None, "score": 1.5}
    table.overwrite(frame("other string", [("x",)]), replace_schema=True)
    assert table.read().columns == ["other"]


def test_compaction_skips_large_old_folder(spark, warehouse, monkeypatch):
    monkeypatch.setattr("genelean.sources.stored.MAX_FOLDERS", 3)
    table = warehouse.table("log")
    for start, end in [(0, 100), (100, 101), (101, 102), (102, 103)]:
        table.append(spark.range(start, end), last=end)
        table.compact()
    assert list(table.latest().folders.values()) == [100, 3]
    assert table.latest().tags == {"last": 103}
    assert_same_rows(table.read(), spark.range(103))


def test_read_table_reads_plain_files_and_reports_invalid_paths(
    spark, data_root, tmp_path
):
    assert not read_table(
        spark, str(data_root / "sf0.001/gene_effects.parquet")
    ).isEmpty()
    with pytest.raises(FileNotFoundError, match="no table at"):
        read_table(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="not set"):
        read_table(spark, "")


def test_partial_insert_failure_leaves_no_table(frame, database, monkeypatch):
    insert = Database._insert
    monkeypatch.setattr(
        Database,
        "_insert",
        lambda self, table, df, _: insert(self, table, with_injected_failure(df), ()),
    )
    with pytest.raises(Exception, match="made to fail"):
        database.create("scores", frame("gene_effects", SCORES))
    assert database.read("sys.systables").where("tabletype = 'T'").isEmpty()


def test_failed_load_leaves_no_table(frame, database):
    with pytest.raises(Exception, match="made to fail"):
        database.create("scores", with_injected_failure(frame("gene_effects", SCORES)))
    assert database.read("sys.systables").where("tabletype = 'T'").isEmpty()


def test_duplicate_inserts_trigger_reload(frame, database, monkeypatch):
    insert = Database._insert
    duplicate_counts = [3, 0]

    def insert_with_task_retry(self, table, df, searchable):
        insert(self, table, df.union(df.limit(duplicate_counts.pop(0))), searchable)

    monkeypatch.setattr(Database, "_insert", insert_with_task_retry)
    database.create("scores", frame("gene_effects", SCORES))
    assert_same_rows(database.read("scores"), SCORES)


def test_missing_connection_settings_fail_early(spark):
    with pytest.raises(ValueError, match="jdbc.url is missing"):
        Database.from_settings(spark)
    # The URL and user are placeholders; no connection is attempted.
    dummy_conf = {
        f"{SETTINGS_PREFIX}url": "jdbc:example://nowhere",
        f"{SETTINGS_PREFIX}user": "someone",
    }
    with settings(spark, dummy_conf), pytest.raises(
        ValueError, match="jdbc.password is missing"
    ):
        Database.from_settings(spark)


def test_scratch_path_is_under_checkpoint_dir(spark):
    scratch_path = Path(new_scratch_path(spark, "test").removeprefix("file:"))
    assert scratch_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    cluster_session = Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": None}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
