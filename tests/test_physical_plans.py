"""Test the physical plan properties that keep common queries efficient on large tables."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from genelean.analysis.exploration import exploration_report, score_histogram
from genelean.analysis.normalization import correct_arm_bias
from genelean.jobs import updates
from genelean.operators import joins
from genelean.sources.stored import StoredTable
from genelean.sources.tables import load_all
from tests.helpers import LARGE_DATA_SETTINGS, PLANS, physical_plan, settings


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: physical_plan(PLANS[name](spark, str(data_root / "sf0.001")))


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def with_row_counter(df):
    """Return a pass-through DataFrame and an accumulator counting the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_gene_ranking_prunes_columns_and_shuffles_partial_aggregates(plan_of):
    plan = plan_of("top_essential_genes")
    assert (
        "struct<gene_symbol:string,dependency_score:double>" in plan
        and "partial_avg" in plan
    )
    assert count_shuffles(plan) == 1


@pytest.mark.parametrize(
    "name",
    [
        "annotate_genes",
        "annotate_drug_interactions",
        "scale_scores_to_controls",
        "correct_arm_bias",
    ],
)
def test_small_lookups_do_not_shuffle_fact_table(plan_of, name):
    assert count_shuffles(plan_of(name)) == 0


@pytest.mark.parametrize("name", ["top_models_per_gene"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of(name))


def test_sampling_filters_during_scan_without_shuffle(spark, data_root):
    plan = physical_plan(PLANS["sample_scores"](spark, str(data_root / "sf0.01")))
    assert "TakeOrderedAndProject(limit=50000" in plan and count_shuffles(plan) == 0


def test_drift_of_small_releases_shuffles_scores_once(plan_of):
    shuffle_keys = re.findall(r"\bExchange \w+\((\w+)", plan_of("release_score_drift"))
    assert [key for key in shuffle_keys if key != "file_id"] == ["release"]


def test_skew_detection_shuffles_only_partial_aggregates(spark):
    plan = physical_plan(joins._find_skewed_keys(spark.range(100), col("id"), "_fact"))
    assert re.findall(r"\bExchange (\w+)", plan) == ["SinglePartition"]
    assert "partial_approx_top_k" in plan


def test_large_merge_shuffles_fact_table_once(spark, odd_dir, warehouse, as_if_large):
    written_dfs = {}
    tables = load_all(spark, odd_dir, "gene_effects", "score_updates")
    with patch.object(
        StoredTable, "overwrite", lambda t, df: written_dfs.update({t.path: df})
    ):
        updates.merge_score_updates(*tables, warehouse)
    plan = physical_plan(written_dfs[warehouse.table(updates.MERGED_EFFECTS).path])
    # The fact table is the plan's first leaf, so every operator printed before it is downstream.
    downstream_plan, _ = plan.split("gene_effects.parquet")
    assert downstream_plan.count("Scan") == 1 and count_shuffles(downstream_plan) == 1


@pytest.mark.parametrize("limits, scans", [({}, 2), (LARGE_DATA_SETTINGS, 3)])
def test_arm_correction_limits_fact_table_scans(spark, odd_dir, limits, scans):
    effects, annotations = load_all(spark, odd_dir, "gene_effects", "gene_annotations")
    instrumented_df, rows_read = with_row_counter(effects)
    with settings(spark, limits):
        correct_arm_bias(instrumented_df, annotations).collect()
    assert rows_read.value == scans * effects.count()


@pytest.mark.parametrize(
    "explore, scans", [(score_histogram, 3), (exploration_report, 4)]
)
def test_exploration_limits_scans_when_input_exceeds_task_sort_limit(
    spark, explore, scans
):
    columns = "string(id % 50) AS gene_symbol", "sin(id) AS dependency_score"
    instrumented_df, rows_read = with_row_counter(
        spark.range(200_000).selectExpr(*columns)
    )
    explore(instrumented_df).collect()
    assert rows_read.value == scans * 200_000
