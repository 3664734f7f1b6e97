"""Streaming jobs for the change feed of new, corrected and withdrawn scores.

Results are independent of duplicate deliveries, arrival order and micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from genelean.analysis.basics import filter_finite_scores, label_lookup
from genelean.functions.scores import finite_or_null, is_essential
from genelean.jobs.updates import (
    KEY_NOT_NULL_SQL,
    UPDATE_ORDER,
    rejected_updates,
    get_latest_updates,
)
from genelean.operators.clustering import KeySet
from genelean.operators.joins import LookupTable, lookup
from genelean.operators.ordered import with_lag
from genelean.session import run_concurrently
from genelean.sources.schemas import (
    EFFECT_COLUMNS,
    EFFECT_KEY,
    LABEL_COLUMNS,
    TABLE_SCHEMAS,
)
from genelean.sources.stored import Warehouse
from genelean.streaming.job import BatchTable, StreamJob, UpsertTable
from genelean.workspace import checkpoint, checkpoint_measuring

_UPDATES = TABLE_SCHEMAS["score_updates"]
_EFFECTS = TABLE_SCHEMAS["gene_effects"]
_MICROS_PER_DAY = 86_400_000_000


def _deduplicate_updates(batch_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Deduplicate the batch and drop updates whose IDs are already in ``seen_df``.

    The scan of ``seen_df`` is limited to the batch's ID range, then semi-joined to the batch's IDs.
    """
    updates_df, bounds = checkpoint_measuring(
        batch_df.distinct(), low=F.min("update_id"), high=F.max("update_id")
    )
    in_range_df = seen_df.select("update_id").where(
        col("update_id").between(bounds["low"], bounds["high"])
    )
    duplicate_ids_df = lookup(
        in_range_df, updates_df.select("update_id"), "update_id", "left_semi"
    )
    return updates_df.join(duplicate_ids_df.distinct(), "update_id", "left_anti")


class LatestScores(StreamJob):
    """Maintains the latest score for each model and gene.

    Withdrawals are stored as tombstones so a late-arriving older update cannot restore a key.
    """

    name = "latest_scores"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.winners = UpsertTable(self, "winners", _UPDATES, EFFECT_KEY, UPDATE_ORDER)
        self.rejected = UpsertTable(
            self, "rejected", _UPDATES, ["update_id"], ["published_at"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.winners.append(get_latest_updates(batch_df), batch_id),
            lambda: self.rejected.append(rejected_updates(batch_df), batch_id),
        )

    def result(self) -> DataFrame:
        active_df = self.winners.current().where("NOT withdrawn")
        return active_df.select(*EFFECT_COLUMNS, "update_id", "measured_at")


class GeneMeans(StreamJob):
    """Incrementally maintains each gene's mean score as updates are applied to a long-format table.

    Each batch retracts its keys' previous contributions and adds their new ones. Scores are summed
    in separate magnitude buckets, so an extreme outlier that is later corrected leaves no
    floating-point error in the mean.

    The first run stores a copy of the long-format table clustered by key. Each batch then reads
    only the pages containing its keys, from both that copy and the previous updates.
    """

    name = "gene_means"

    def __init__(self, warehouse: Warehouse, effects_df: DataFrame):
        super().__init__(warehouse)
        self.base = BatchTable(self, "base", _EFFECTS, clustered_by=EFFECT_KEY)
        self.winners = UpsertTable(
            self, "winners", _UPDATES, EFFECT_KEY, UPDATE_ORDER, clustered=True
        )
        schema = "gene_symbol string, magnitude int, scores bigint, essential bigint, total double"
        self.totals = BatchTable(self, "totals", schema)
        run_concurrently(
            warehouse.spark,
            lambda: self.base.overwrite(
                filter_finite_scores(effects_df).where(KEY_NOT_NULL_SQL), batch_id=-1
            ),
            lambda: self.totals.overwrite(
                self._added(self._share(effects_df, 1)), batch_id=-1
            ),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_lookup = LookupTable(get_latest_updates(batch_df), EFFECT_KEY)
        keys = KeySet(updates_lookup)
        previous_df = checkpoint(self.winners.matching(keys, before=batch_id))
        previous_keys_df = previous_df.select(*EFFECT_KEY)
        superseded_df = lookup(
            self.base.rows_of(keys), previous_keys_df, EFFECT_KEY, "left_anti"
        )
        latest_df = get_latest_updates(updates_lookup.table.unionByName(previous_df))
        totals_df = (
            self.totals.read(before=batch_id)
            .unionByName(self._share(superseded_df, -1))
            .unionByName(self._share(previous_df.where("NOT withdrawn"), -1))
            .unionByName(self._share(latest_df.where("NOT withdrawn"), 1))
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.totals.overwrite(self._added(totals_df), batch_id),
            lambda: self.winners.append(updates_lookup.table, batch_id),
        )

    def result(self) -> DataFrame:
        return (
            self.totals.read()
            .groupBy("gene_symbol")
            .agg(
                expr("sum(scores) AS score_count"),
                expr("sum(essential) AS essential_count"),
                expr("sum(total) / sum(scores) AS avg_score"),
            )
        )

    @staticmethod
    def _share(df: DataFrame, sign: int) -> DataFrame:
        return filter_finite_scores(df, "gene_symbol").select(
            "gene_symbol",
            expr("int(log10(1 + abs(dependency_score)) / 3) AS magnitude"),
            lit(sign).alias("scores"),
            (sign * is_essential().cast("int")).alias("essential"),
            (sign * col("dependency_score")).alias("total"),
        )

    @staticmethod
    def _added(contributions_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("scores", "essential", "total"))
        return (
            contributions_df.groupBy("gene_symbol", "magnitude")
            .agg(*sums)
            .where("scores > 0")
        )


class EnrichedUpdates(StreamJob):
    """Enriches deduplicated updates with their model's disease labels, excluding withdrawals."""

    name = "enriched_updates"

    def __init__(self, warehouse: Warehouse, metadata: DataFrame):
        super().__init__(warehouse)
        self.labels = label_lookup(metadata)
        schema = ", ".join(
            [
                "update_id bigint",
                _EFFECTS,
                *(f"{label} string" for label in LABEL_COLUMNS),
            ]
        )
        self.enriched = BatchTable(self, "enriched", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scores_df = batch_df.where("NOT withdrawn").select("update_id", *EFFECT_COLUMNS)
        new_df = _deduplicate_updates(scores_df, self.enriched.read(before=batch_id))
        self.enriched.append(self.labels.join(new_df), batch_id)

    def result(self) -> DataFrame:
        return self.enriched.read()


class DailyQuality(StreamJob):
    """Tracks feed volume, missing values, late arrivals and mean score by UTC measurement date."""

    name = "daily_quality"
    _COUNTS = {
        "update_count": "true",
        "withdrawn_count": "withdrawn",
        "null_symbols": "gene_symbol IS NULL",
        "late_count": f"unix_micros(published_at) - unix_micros(measured_at) > {_MICROS_PER_DAY}",
        "missing_scores": "NOT withdrawn AND score IS NULL",
    }

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.seen = BatchTable(self, "seen", "update_id bigint")
        counts_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        self.days = BatchTable(
            self, "days", f"measured_day date, {counts_ddl}, score_total double"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = _deduplicate_updates(batch_df, self.seen.read(before=batch_id))
        increments_df = new_df.withColumn("score", finite_or_null()).selectExpr(
            "date_from_unix_date(int(floor(unix_seconds(measured_at) / 86400))) AS measured_day",
            *(
                f"bigint({predicate}) AS {name}"
                for name, predicate in self._COUNTS.items()
            ),
            "if(withdrawn, NULL, score) AS score_total",
        )
        daily_totals_df = (
            increments_df.unionByName(self.days.read(before=batch_id))
            .groupBy("measured_day")
            .agg(*(F.sum(name).alias(name) for name in increments_df.columns[1:]))
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.days.overwrite(daily_totals_df, batch_id),
            lambda: self.seen.append(new_df, batch_id),
        )

    def result(self) -> DataFrame:
        score_count_sql = "update_count - withdrawn_count - missing_scores"
        avg_score_sql = f"try_divide(score_total, {score_count_sql}) AS avg_score"
        return self.days.read().selectExpr("measured_day", *self._COUNTS, avg_score_sql)


class EssentialChanges(StreamJob):
    """Emits an alert whenever a measurement moves a key's score across the essentiality threshold.

    A late measurement is inserted into the key's history in event-time order. Only it and the next
    measurement need to be re-evaluated, which may retract a previously emitted alert.
    """

    name = "essential_changes"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        measurement_schema = f"update_id bigint, {_EFFECTS}"
        history_schema = f"{measurement_schema}, measured_at timestamp"
        self.history = BatchTable(
            self, "history", history_schema, clustered_by=EFFECT_KEY
        )
        alert_schema = f"{measurement_schema}, previous_score double, stands boolean, batch_id bigint"
        self.alerts = UpsertTable(
            self, "alerts", alert_schema, ["update_id"], ["batch_id"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_finite_scores(batch_df).where(
            f"NOT withdrawn AND {KEY_NOT_NULL_SQL}"
        )
        updates_df = checkpoint(
            valid_df.select("update_id", *EFFECT_COLUMNS, "measured_at").distinct()
        )
        keys = KeySet(
            LookupTable(updates_df.select(*EFFECT_KEY).distinct(), EFFECT_KEY)
        )
        history_df = checkpoint(self.history.rows_of(keys, before=batch_id))
        # A redelivered update has the same key as the original, so it is already in history_df.
        new_df = checkpoint(updates_df.join(history_df, "update_id", "left_anti"))
        timeline_df = new_df.selectExpr("*", "true AS fresh").union(
            history_df.selectExpr("*", "false")
        )
        alert_updates_df = (
            with_lag(
                timeline_df, EFFECT_KEY, UPDATE_ORDER, ["dependency_score", "fresh"]
            )
            .withColumnRenamed("previous_dependency_score", "previous_score")
            .withColumn("stands", is_essential() != is_essential("previous_score"))
            .where("if(fresh, stands, previous_fresh)")
            .withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.alerts.append(alert_updates_df, batch_id),
            lambda: self.history.append(new_df, batch_id),
        )

    def result(self) -> DataFrame:
        active_df = self.alerts.current().where("stands")
        return active_df.select(
            "update_id",
            *EFFECT_KEY,
            "previous_score",
            "dependency_score",
            is_essential().alias("now_essential"),
        )
