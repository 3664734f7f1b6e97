"""Check that streaming jobs match batch results regardless of batch boundaries and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from genelean.operators.clustering import KeySet, cluster_by_keys
from genelean.operators.joins import LookupTable
from genelean.sources import filesystem, stored
from genelean.sources.schemas import EFFECT_KEY
from genelean.sources.tables import load_stream
from genelean.streaming.scores import (
    DailyQuality,
    EssentialChanges,
    GeneMeans,
    LatestScores,
)
from tests.helpers import (
    PLAN_SQL,
    PLANS,
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    count_scanned_rows,
    settings,
    collect_tuples,
)
from tests.odd_tables import at

# Plan name -> (streaming source, table where a write failure is injected mid-batch).
STREAMS = {
    "stream_latest_scores": ("score_updates", "winners"),
    "stream_gene_means": ("score_updates", "totals"),
    "stream_enrich_updates": ("score_updates", "enriched"),
    "stream_daily_quality": ("score_updates", "days"),
    "stream_essential_changes": ("score_updates", "alerts"),
    "stream_gene_search": ("search_requests", "answers"),
    "stream_refresh": ("source_files", "release_ledger"),
}


def update(update_id, score, hour, withdrawn=False):
    return update_id, "M-1", "G", "1", score, withdrawn, at(hour), at(hour)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_recovery(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    feed, table = STREAMS[name]
    data = shutil.copytree(
        odd_dir, tmp_path / "data", ignore=shutil.ignore_patterns(f"{feed}.*")
    )
    (data / f"{feed}.parquet").mkdir()
    rows = pq.read_table(Path(odd_dir, f"{feed}.parquet"))
    monkeypatch.setattr(stored, "MAX_FOLDERS", 2)
    original_publish = filesystem.publish_text

    def write_input_part(part):
        part_rows = rows.take(list(range(part, rows.num_rows, 3)))
        pq.write_table(part_rows, data / f"{feed}.parquet" / f"{part}.parquet")

    def run_plan():
        return PLANS[name](spark, str(data), str(tmp_path / "out"))

    def run_with_injected_failure(after_commit):
        def failing_publish(spark, path, text):
            if after_commit or f"/{table}/" not in path:
                original_publish(spark, path, text)
            if f"/{table}/" in path:
                raise RuntimeError("made to fail")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made to fail"
        ):
            patch.setattr(filesystem, "publish_text", failing_publish)
            run_plan()

    write_input_part(2)
    run_plan()
    write_input_part(0)
    run_with_injected_failure(after_commit=False)
    write_input_part(1)
    run_with_injected_failure(after_commit=True)
    assert_matches_sql(run_plan().toArrow(), PLAN_SQL[name], odd_dir)

    versions = set(tmp_path.glob("out/**/versions/*.json"))
    run_plan()
    assert set(tmp_path.glob("out/**/versions/*.json")) == versions


def test_only_newer_update_restores_withdrawn_key(frame, warehouse):
    latest = LatestScores(warehouse)
    steps = [
        (update(5, 1.0, 10, withdrawn=True), []),
        (update(6, 2.0, 9), []),
        (update(7, 3.0, 10), [(7,)]),
    ]
    for batch_id, (row, expected) in enumerate(steps):
        latest.process(frame("score_updates", [row]), batch_id)
        assert collect_tuples(latest.result().select("update_id")) == expected


def test_late_measurement_retracts_alert(frame, warehouse):
    changes = EssentialChanges(warehouse)
    changes.process(frame("score_updates", [update(1, 0.0, 1), update(3, -1.0, 3)]), 0)
    assert collect_tuples(changes.result().select("update_id", "previous_score")) == [
        (3, 0.0)
    ]
    changes.process(frame("score_updates", [update(2, -2.0, 2)]), 1)
    assert collect_tuples(changes.result().select("update_id", "previous_score")) == [
        (2, 0.0)
    ]


def test_corrected_outlier_does_not_affect_mean(frame, warehouse):
    means = GeneMeans(warehouse, frame("gene_effects", [("M-2", "G", "1", 0.25)]))
    for batch_id, score in enumerate([1e200, -1.25]):
        means.process(frame("score_updates", [update(batch_id, score, 1)]), batch_id)
    assert collect_tuples(means.result()) == [("G", 2, 1, -0.5)]


def test_small_batch_prunes_base_and_history_scans(spark, frame, warehouse):
    measurements = spark.range(400_000).selectExpr(
        "id AS update_id",
        "if(id % 3 = 0, 'hot', string(id div 100)) AS model_id",
        "string(id) AS gene_symbol",
        "'1' AS entrez_id",
        "0D AS dependency_score",
        "false AS withdrawn",
        "timestamp_seconds(0) AS measured_at",
    )
    means = GeneMeans(warehouse, measurements)
    changes = EssentialChanges(warehouse)
    changes.process(measurements, 0)
    keys = [row[1:4] for row in measurements.where("id % 20000 = 7").collect()]
    updates = [(-n, *key, -2.0, False, at(1), at(1)) for n, key in enumerate(keys, 1)]
    batch = frame("score_updates", updates)

    batch_keys = KeySet(LookupTable(batch, EFFECT_KEY))
    for table in ("gene_means/base", "essential_changes/history"):
        assert (
            count_scanned_rows(batch_keys.near(warehouse.table(table).read()))
            < 0.05 * 400_000
        )
    means.process(batch, 0)
    changes.process(batch, 1)
    assert means.result().where("score_count = 1 AND avg_score = -2").count() == 20
    assert changes.result().count() == 20


def test_key_set_matches_all_keys_when_range_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr("genelean.operators.clustering._MAX_SLOTS", 500)
    df = spark.range(5000).selectExpr("id div 5 AS model", "id AS gene")
    for predicate in ("gene % 11 = 0", "gene < 2000", "gene % 2 = 0"):
        keys = KeySet(LookupTable(df.where(predicate), df.columns))
        assert_same_rows(
            keys.pick(cluster_by_keys(df, df.columns)), df.where(predicate)
        )


def test_running_query_aggregates_new_files_by_utc_day(spark, warehouse, tmp_path):
    feed = tmp_path / "score_updates.parquet"
    feed.mkdir()
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        quality = DailyQuality(warehouse)
        query = quality.start(
            load_stream(spark, str(tmp_path), "score_updates"), every="1 second"
        )
        try:
            pq.write_table(
                arrow_table("score_updates", [update(1, 0.5, 23)]), feed / ".draft"
            )
            (feed / ".draft").rename(feed / "first.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_tuples(quality.result()) == [(at(23).date(), 1, 0, 0, 0, 0, 0.5)]
