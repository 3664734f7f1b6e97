"""Helpers for building test tables and comparing results with expected rows or reference SQL."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from genelean import plans
from genelean.plans.sql_parts import CELLS_CTE, CONTROLS_CTE, LINEAGES_CTE
from genelean.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from genelean.sources.schemas import TABLE_SCHEMAS

# Low thresholds that force small tables through the code paths for large and skewed data.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES_KEY: "0",
    GROUP_ROWS_KEY: "25",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

PLANS = plans.get_available_plans()
PLAN_SQL = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write input tables to ``data_dir`` as Parquet files and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def load_cell_matrix(data_dir: str) -> pd.DataFrame:
    """Load cell scores as a model-by-gene matrix, with both axes in code point order."""
    cells = run_sql(f"WITH {CELLS_CTE} FROM cells", data_dir).to_pandas()
    return cells.pivot(index="model_id", columns="gene_symbol", values="cell_score")


def load_model_lineages(data_dir: str) -> dict[str, str]:
    """Return a mapping from each labelled model to its lineage."""
    return dict(collect_tuples(run_sql(f"WITH {LINEAGES_CTE} FROM lineages", data_dir)))


def load_control_classes(data_dir: str) -> dict[str, str]:
    """Return a mapping from each control gene to its class."""
    return dict(collect_tuples(run_sql(f"WITH {CONTROLS_CTE} FROM controls", data_dir)))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def collect_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(
    actual, expected, rel_tol: float = 1e-9, abs_tol: float = 1e-12
) -> None:
    """Assert that rows match, including duplicates, in any order and within float tolerance."""

    def is_close(a, b):
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol)
        return a == b

    actual, expected = (
        sorted(collect_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} is not {expected_row} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the result of the reference SQL."""
    expected = run_sql(sql, data_dir)
    assert _schema_signature(actual) == _schema_signature(
        expected
    ), f"{actual.schema} is not {expected.schema}"
    assert_same_rows(actual, expected)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return its file scan's row count. It must have no shuffles or joins."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def spy_on_map_groups(
    monkeypatch, module
) -> list[tuple[DataFrame, list[str], DataFrame]]:
    """Patch ``module.map_groups`` and return a list recording each call's (df, keys, result)."""
    calls, map_groups = [], module.map_groups

    def record_call(df, keys, *args):
        calls.append((df, keys, map_groups(df, keys, *args)))
        return calls[-1][2]

    monkeypatch.setattr(module, "map_groups", record_call)
    return calls


def _schema_signature(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(row: tuple):
    """Sort by non-float values first, so rounding error cannot reorder rows that differ in them."""
    exact_values = ["" if isinstance(value, float) else str(value) for value in row]
    float_values = [x for x in row if isinstance(x, float)]
    return exact_values, [
        (1, 0) if math.isnan(x) else (0, round(x, 7)) for x in float_values
    ]
