"""Shared fixtures for the corpus tests."""

import duckdb
import pytest

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def docs(frame):
    """Return a factory that builds a documents DataFrame from tuples."""
    return lambda rows: frame(DOCUMENTS_SCHEMA, rows)


@pytest.fixture
def odd_docs(docs):
    return with_clashing_columns(docs(edge_case_documents())).coalesce(2)


@pytest.fixture
def duck():
    """Return a function that runs DuckDB SQL over DataFrames passed as ``table_name=df``."""

    def run_query(sql, **tables):
        with duckdb.connect() as connection:
            for name, df in tables.items():
                connection.register(name, df.toArrow())
            return connection.sql(sql).to_arrow_table()

    return run_query
