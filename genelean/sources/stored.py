"""Versioned tables with atomic commits.

Spark's built-in overwrite deletes the old data before writing the new data. Here each write goes
to a new directory and is committed only when a small manifest referencing it is published::

    <table>/data/<random name>/part-*.parquet
    <table>/versions/00000003.json

Readers therefore never see a partial write. A table supports one writer at a time, and nothing is
ever deleted. A data directory can be removed manually once no version you need references it.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from genelean.sources import filesystem
from genelean.sources.schemas import column_named, conform_to_schema
from genelean.workspace import new_scratch_path

MAX_FOLDERS = 16

Verifier = Callable[[DataFrame], None]

_log = logging.getLogger(__name__)


class WriteReport(NamedTuple):
    """The result of a write: table path, committed version and that version's total row count."""

    path: str
    version: int
    rows: int


@dataclass(frozen=True)
class Version:
    """A table snapshot listing its data directories and their row counts, oldest first."""

    number: int
    folders: dict[str, int]
    schema: dict[str, Any]
    tags: dict[str, Any]
    file_format: str = "parquet"

    @property
    def rows(self) -> int:
        """The total row count, as recorded at write time."""
        return sum(self.folders.values())


@dataclass(frozen=True)
class StoredTable:
    """A versioned table stored in a directory, in any self-describing format Spark can write.

    Each version records its file format, so readers do not need to specify it.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def version_numbers(self) -> range:
        """Return committed version numbers, using exponential search since they are contiguous."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return range(
            bisect_left(range(upper_bound), True, key=lambda n: not self._has(n))
        )

    def latest(self) -> Version | None:
        """Return the latest version, or ``None`` if nothing has been committed."""
        numbers = self.version_numbers()
        return self.version(numbers[-1]) if numbers else None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._has(0)

    def version(self, number: int) -> Version:
        """Load the manifest for the given version number."""
        if not self._has(number):
            raise FileNotFoundError(f"The table at {self.path} has no version {number}")
        return Version(
            **json.loads(filesystem.read_text(self.spark, self._version_file(number)))
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given table version, defaulting to the latest."""
        snapshot = self.latest() if version is None else self.version(version)
        if snapshot is None:
            raise FileNotFoundError(f"There is no stored table at {self.path}")
        return self._read(snapshot.folders, snapshot)

    def overwrite(
        self,
        rows: DataFrame,
        *,
        replace_schema: bool = False,
        verify: Verifier | None = None,
        **tags,
    ) -> WriteReport:
        """Overwrite the table, enforcing the stored schema unless ``replace_schema`` is set.

        ``verify`` receives the new rows read back from storage. If it raises, nothing is committed.
        """
        latest = self.latest()
        if latest and not replace_schema:
            rows = conform_to_schema(rows, StructType.fromJson(latest.schema))
        return self._write(rows, {}, tags, verify)

    def append(self, rows: DataFrame, **tags) -> WriteReport:
        """Append rows, enforcing the stored schema. ``tags`` are saved with the new version."""
        latest = self.latest()
        if latest is None:
            return self._write(rows, {}, tags)
        rows = conform_to_schema(rows, StructType.fromJson(latest.schema))
        return self._write(rows, latest.folders, tags)

    def compact(self, merge: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Compact recent data directories into one via ``merge`` once ``MAX_FOLDERS`` is exceeded.

        An older directory is retained as long as it has more rows than all newer ones combined,
        which avoids a full table rewrite on every compaction.
        """
        latest = self.latest()
        if latest is None or len(latest.folders) <= MAX_FOLDERS:
            return
        retained, to_compact = {}, dict(latest.folders)
        for folder, row_count in list(to_compact.items())[: MAX_FOLDERS - 1]:
            if 2 * row_count <= sum(to_compact.values()):
                break
            retained[folder] = to_compact.pop(folder)
        self._write(merge(self._read(to_compact, latest)), retained, latest.tags)

    def publish(
        self, folders: dict[str, int], schema: StructType, **tags
    ) -> WriteReport:
        """Commit a new version from existing data directories and their row counts."""
        number = len(self.version_numbers())
        version = Version(number, folders, schema.jsonValue(), tags, self.file_format)
        manifest = json.dumps(asdict(version))
        filesystem.publish_text(
            self.spark, self._version_file(version.number), manifest
        )
        report = WriteReport(self.path, version.number, version.rows)
        _log.info("%s: version %d holds %d rows", *report)
        return report

    def scan(
        self, folders: Iterable[str], schema: StructType, file_format: str
    ) -> DataFrame:
        """Read the given data directories, taking partition columns from ``column=value`` names."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        reader = self.spark.read.options(**self.options)
        if paths:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.load(paths, file_format, schema).select(
            *map(column_named, schema.names)
        )

    def _read(self, folders: Iterable[str], version: Version) -> DataFrame:
        return self.scan(
            folders, StructType.fromJson(version.schema), version.file_format
        )

    def _write(
        self,
        rows: DataFrame,
        retained_folders: dict[str, int],
        tags: dict[str, Any],
        verify: Verifier | None = None,
    ) -> WriteReport:
        folder = f"data/{uuid.uuid4().hex}"
        observation = Observation()
        observed_df = rows.observe(observation, count("*").alias("rows"))
        observed_df.write.save(
            f"{self.path}/{folder}", self.file_format, **self.options
        )
        if verify:
            verify(self.scan([folder], rows.schema, self.file_format))
        return self.publish(
            {**retained_folders, folder: observation.get["rows"]}, rows.schema, **tags
        )

    def _has(self, number: int) -> bool:
        return filesystem.exists(self.spark, self._version_file(number))

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:08d}.json"


@dataclass(frozen=True)
class Warehouse:
    """A root directory for stored tables."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    @classmethod
    def at(
        cls, spark: SparkSession, path: str | None, file_format: str = "parquet"
    ) -> Warehouse:
        """Return the warehouse at ``path``, defaulting to a new one in the checkpoint directory."""
        return cls(spark, path or new_scratch_path(spark, "warehouse"), file_format)

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.path}/{name}", self.file_format)

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the named table and read back the committed version."""
        table = self.table(name)
        return table.read(table.overwrite(rows).version)
