"""Streaming job for gene search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from genelean.analysis.search import hits_per_symbol
from genelean.functions.genes import search_term
from genelean.operators.joins import LookupTable
from genelean.sources.stored import Warehouse
from genelean.streaming.job import BatchTable, StreamJob


class GeneSearchLog(StreamJob):
    """Logs one response per search request.

    Results for all genes are precomputed at startup, so batches never scan the long-format table.
    """

    name = "gene_search_log"

    def __init__(self, warehouse: Warehouse, effects_df: DataFrame):
        super().__init__(warehouse)
        search_results_df = (
            hits_per_symbol(effects_df)
            .groupBy("term")
            .agg(
                expr(
                    "sort_array(collect_list(struct(rank_no, model_id))).model_id AS models"
                ),
                expr("int(count_if(is_essential)) AS essential"),
            )
        )
        self.answers = LookupTable(search_results_df, "term")
        schema = """request_id bigint, term string, status string, top_models array<string>,
            essential_hits int"""
        self.log = BatchTable(self, "answers", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        requests_df = batch_df.select(
            "request_id", search_term("search_term").alias("term")
        )
        responses_df = self.answers.join(requests_df).selectExpr(
            "request_id",
            "term",
            """CASE WHEN term IS NULL THEN 'blank' WHEN models IS NULL THEN 'not_found'
                    ELSE 'found' END AS status""",
            "coalesce(models, array()) AS top_models",
            "coalesce(essential, 0) AS essential_hits",
        )
        self.log.append(responses_df, batch_id)

    def result(self) -> DataFrame:
        return self.log.read()
