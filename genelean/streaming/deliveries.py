"""Streaming ingestion from the file delivery log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from genelean.jobs.releases import ReleaseLoader
from genelean.sources.deliveries import Deliveries
from genelean.sources.stored import Warehouse
from genelean.streaming.job import StreamJob


class ReleaseRefresh(StreamJob):
    """Loads the latest matrix for each path into the long-format and enriched tables.

    The stream contains files rather than cells because each release has its own set of columns.
    ``read_lines`` is called for every batch to pick up newly delivered lines.
    Replaying a batch is a no-op because its files are already loaded.
    """

    name = "release_refresh"

    def __init__(
        self,
        warehouse: Warehouse,
        read_lines: Callable[[], DataFrame],
        metadata: DataFrame,
    ):
        super().__init__(warehouse)
        self.read_lines = read_lines
        self.loader = ReleaseLoader(warehouse, metadata)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        matrix_files_df = batch_df.where("file_kind = 'matrix'")
        self.loader.load_newer(Deliveries("matrix", matrix_files_df, self.read_lines()))

    def result(self) -> DataFrame:
        return self.loader.tables.enriched()
