"""Base class for streaming jobs, and tables with idempotent micro-batch writes.

Rows can arrive weeks late and must not be dropped, so watermarks cannot be used to expire state.
Jobs therefore persist their state in stored tables rather than in the executors' state store.
Each micro-batch runs as a regular batch job, with partial aggregation and salting for hot keys.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from genelean.operators import clustering
from genelean.operators.ranking import last_per_group
from genelean.sources.stored import Warehouse
from genelean.workspace import create_local_dataframe


class StreamJob(ABC):
    """A streaming job whose checkpoint and tables share a warehouse so they stay consistent."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark may replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output table."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self.process)
            .option(
                "checkpointLocation", f"{self.warehouse.path}/{self.name}/checkpoint"
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then return ``result()``."""
        self.start(stream_df).awaitTermination()
        return self.result()


class BatchTable:
    """A job's stored table. Versions are tagged with their batch ID so replayed writes are skipped.

    Set ``clustered_by`` to the key columns to enable efficient lookups by key.
    """

    def __init__(
        self, job: StreamJob, name: str, schema: str, clustered_by: Sequence[str] = ()
    ):
        table = job.warehouse.table(f"{job.name}/{name}")
        self._stored = (
            replace(table, options=clustering.WRITE_OPTIONS) if clustered_by else table
        )
        self._empty = create_local_dataframe(job.warehouse.spark, schema)
        self._clustered_by = clustered_by

    def has(self, batch_id: int) -> bool:
        """Return whether this batch has already been committed."""
        latest = self._stored.latest()
        return latest is not None and latest.tags["batch_id"] >= batch_id

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before`` (stable on replay)."""
        return self._scan(before).select(*self._empty.columns)

    def rows_of(self, keys: clustering.KeySet, before: int | None = None) -> DataFrame:
        """Read rows for ``keys`` from a clustered table, skipping pages that cannot match."""
        return keys.pick(self._scan(before)).select(*self._empty.columns)

    def overwrite(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table unless this batch has already been committed."""
        if not self.has(batch_id):
            self._stored.overwrite(self._laid_out(df), batch_id=batch_id)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append rows unless this batch has already been committed."""
        if not self.has(batch_id):
            self._stored.append(self._laid_out(df), batch_id=batch_id)
            self._stored.compact(
                lambda recent_df: self._laid_out(self._merged(recent_df))
            )

    def _scan(self, before: int | None) -> DataFrame:
        for version in reversed(self._stored.version_numbers()):
            if (
                before is None
                or self._stored.version(version).tags["batch_id"] < before
            ):
                return self._stored.read(version)
        return self._laid_out(self._empty)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        projected_df = df.select(*self._empty.columns)
        return (
            clustering.cluster_by_keys(projected_df, self._clustered_by)
            if self._clustered_by
            else projected_df
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return df


class UpsertTable(BatchTable):
    """A merge-on-read table that keeps the row with the highest ``order_by`` values per key.

    Upserts are written as appends; superseded rows are dropped on read and during compaction.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        schema: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        clustered: bool = False,
    ):
        super().__init__(job, name, schema, keys if clustered else ())
        self._keys, self._order = keys, order_by

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(self.read())

    def matching(self, keys: clustering.KeySet, before: int) -> DataFrame:
        """Return the latest rows for ``keys`` in a clustered table, prior to batch ``before``."""
        return self._merged(self.rows_of(keys, before))

    def _merged(self, df: DataFrame) -> DataFrame:
        return last_per_group(df, self._keys, self._order)
