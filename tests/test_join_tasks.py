"""Tests that join task sizes stay bounded when the lookup table is too large to broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from genelean.analysis.annotation import enrich
from genelean.operators.joins import lookup
from genelean.session import TASK_ROWS_KEY
from genelean.sources.schemas import LABEL_COLUMNS
from tests.helpers import assert_same_rows, settings


@pytest.mark.parametrize("models", [1000, 4000])
@pytest.mark.parametrize("repeats", [0, 300])
def test_enrich_bounds_partition_size_as_input_grows(
    spark, frame, as_if_large, models, repeats
):
    model_ids = [*map(str, range(models)), *["0", None] * repeats]
    labels = {str(n): (f"lineage {n}", None, None) for n in range(0, models, 2)}
    schema = ", ".join(f"{name} string" for name in ("model_id", *LABEL_COLUMNS))
    metadata_df = frame(
        schema, [(model, *model_labels) for model, model_labels in labels.items()]
    )
    with settings(spark, {TASK_ROWS_KEY: "100"}):
        enriched_df = enrich(
            frame("score_no int, model_id string", enumerate(model_ids)), metadata_df
        )
    expected = [
        (n, model, *labels.get(model, [None] * 3)) for n, model in enumerate(model_ids)
    ]
    assert_same_rows(enriched_df, expected)
    assert (
        enriched_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 330
    )


@pytest.mark.parametrize(
    "facts, table", [([], []), ([], [(1, 2)]), ([(1,), (None,)], [])]
)
def test_lookup_handles_empty_input_on_either_side(frame, as_if_large, facts, table):
    joined_df = lookup(
        frame("key int", facts), frame("key int, value int", table), "key"
    )
    assert_same_rows(joined_df, [(key, None) for (key,) in facts])
