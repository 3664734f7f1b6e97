"""Tests for shuffle file cleanup after checkpointing an intermediate result."""

import pytest
from pyspark.sql.functions import count

from genelean.workspace import checkpoint_measuring, checkpoint_releasing
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    ("store", "runs"), [(checkpoint_measuring, 1), (checkpoint_releasing, 2)]
)
def test_released_shuffle_is_deleted_and_checkpoint_remains_readable(
    spark, store, runs
):
    map_calls = spark.sparkContext.accumulator(0)

    def key_by_parity(number):
        map_calls.add(1)
        return number % 2, number

    shuffled = (
        spark.sparkContext.parallelize(range(10), 2).map(key_by_parity).partitionBy(2)
    )
    checkpointed, metrics = store(shuffled.toDF("key int, number int"), rows=count("*"))
    assert_same_rows(checkpointed, [(number % 2, number) for number in range(10)])
    assert metrics["rows"] == map_calls.value == 10
    assert shuffled.count() == 10 and map_calls.value == 10 * runs
