"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def paths_overlap(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether two paths are equal or one contains the other. Symlinks are not resolved."""
    fs_paths = (_get_filesystem_and_path(spark, raw_path) for raw_path in (path, other))
    uris = (fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in fs_paths)
    shorter, longer = sorted((f"{uri.rstrip('/')}/" for uri in uris), key=len)
    return longer.startswith(shorter)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has already created {path}")


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Replace the suffix ``old`` with ``new`` on the part files in a newly written directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith("part-") and name.endswith(old):
            new_path = spark._jvm.org.apache.hadoop.fs.Path(
                hadoop_path, name.removesuffix(old) + new
            )
            if not fs.rename(status.getPath(), new_path):
                raise OSError(f"Could not rename {name} in {folder}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
