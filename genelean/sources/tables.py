"""Read tables by path or by name."""

from __future__ import annotations

from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from genelean.sources import filesystem
from genelean.sources.schemas import LABEL_HEADERS, TABLE_SCHEMAS
from genelean.sources.stored import StoredTable


class TableLocation(NamedTuple):
    """A table's path and file format."""

    path: str
    file_format: str = "parquet"


def require_format(spark: SparkSession, file_format: str) -> None:
    """Raise ``ValueError`` if the session cannot read ``file_format``."""
    try:
        spark.read.load([], file_format, "value string")
    except (PySparkException, Py4JJavaError) as error:
        raise ValueError(
            f"{file_format!r} is not a file format that Spark knows here"
        ) from error


def read_table(
    spark: SparkSession,
    path: str,
    version: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read ``path`` as either a versioned ``StoredTable`` or plain data files."""
    if not path:
        raise ValueError("The path of the table is not set")
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}")
    table = StoredTable(spark, path, file_format)
    if table.exists() or version is not None:
        return table.read(version)
    require_format(spark, file_format)
    return spark.read.format(file_format).load(path)


def locate_table(spark: SparkSession, data_dir: str, name: str) -> TableLocation:
    """Resolve the location that ``load`` reads the named table from."""
    parquet_path = f"{data_dir}/{name}.parquet"
    return TableLocation(
        parquet_path if filesystem.exists(spark, parquet_path) else f"{data_dir}/{name}"
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load ``<data_dir>/<name>.parquet``, falling back to a stored table of the same name.

    An explicit schema avoids running a Spark job for schema inference.
    """
    if not data_dir:
        raise ValueError("The data folder is not set")
    parquet_path = f"{data_dir}/{name}.parquet"
    if filesystem.exists(spark, parquet_path):
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(parquet_path)
    table = StoredTable(spark, f"{data_dir}/{name}")
    if table.exists():
        return table.read().withColumnsRenamed(LABEL_HEADERS)
    raise FileNotFoundError(f"There is no table {name} in {data_dir}")


def load_from(
    spark: SparkSession, data_dir: str, name: str, path: str | None, file_format: str
) -> DataFrame:
    """Load an input table from ``path`` if given, otherwise from ``data_dir``."""
    if not path:
        return load(spark, data_dir, name)
    return read_table(spark, path, file_format=file_format).withColumnsRenamed(
        LABEL_HEADERS
    )


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load the named input tables in the order given."""
    return [load(spark, data_dir, name) for name in names]


def load_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Load an input table as a streaming file source."""
    if not filesystem.exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # The file source requires a directory or glob; the braces let it match a single file too.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        glob_pattern
    )
