"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from genelean.session import build_session
from genelean.sources.stored import Warehouse
from tests import odd_tables
from tests.helpers import LARGE_DATA_SETTINGS, arrow_table, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.log.level": "ERROR",
        }
    )
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(scratch_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema (or input table name) and tuples."""
    return lambda schema, rows: spark.createDataFrame(arrow_table(schema, rows))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """Parametrize over the standard dataset and the edge-case dataset with large-data settings."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
        return request.getfixturevalue("odd_dir")
    return str(data_root / request.param)
