"""Test plans against their reference SQL on sample and edge-case data, and with missing tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    PLAN_SQL,
    PLANS,
    assert_matches_sql,
    physical_plan,
    settings,
)


class ConcurrentPlanRunner:
    """Run the selected plans concurrently, since small tables leave most cores idle."""

    limits = {}

    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, folder):
        def run_plan(name):
            result = PLANS[name](spark, folder)
            return result.toArrow(), physical_plan(result)

        tests = [test for test in request.session.items if test.cls is request.cls]
        plan_names = [test.callspec.params["name"] for test in tests]
        with settings(spark, cls.limits), ThreadPoolExecutor(6) as pool:
            yield {name: pool.submit(run_plan, name) for name in plan_names}
            pool.shutdown(cancel_futures=True)


class SqlComparison(ConcurrentPlanRunner):
    @pytest.mark.parametrize("name", PLAN_SQL)
    def test_plan_matches_reference_sql(self, runs, folder, name):
        result, plan = runs[name].result()
        assert_matches_sql(result, PLAN_SQL[name], folder)
        for forbidden_operator in (
            "CartesianProduct",
            "NestedLoopJoin",
            "BatchEvalPython",
        ):
            assert forbidden_operator not in plan


class TestGivenTables(SqlComparison):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, data_root):
        return str(data_root / "sf0.01")


class TestOddTablesAsIfLarge(SqlComparison):
    limits = LARGE_DATA_SETTINGS

    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, odd_dir):
        return odd_dir


@pytest.mark.parametrize("name", PLANS)
def test_plan_raises_on_missing_table(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match="There is no table"):
        PLANS[name](spark, str(tmp_path))
