"""Helpers for comparing a job's output with a reference DuckDB query over the same tables."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from studylake.plans import (
    analytics,
    cleaning,
    ingestion,
    loading,
    models,
    quality,
    records,
    reports,
)
from studylake.schemas import EXCHANGE_TABLES


def find_job(name):
    """Look up a job by name in the ``studylake.plans`` modules."""
    modules = (
        analytics,
        cleaning,
        ingestion,
        loading,
        models,
        quality,
        records,
        reports,
    )
    (job,) = (getattr(module, name) for module in modules if hasattr(module, name))
    return job


def run_sql(query, folder):
    """Run a DuckDB query over the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in EXCHANGE_TABLES:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df, query, folder):
    """Assert that the result matches the query's columns, types and rows, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(query, folder)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table):
    return [(field.name, _normalize_type_name(field.type)) for field in table.schema]


def _normalize_type_name(data_type):
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-12, abs=1e-15)
        if isinstance(value, float)
        else value
    )
