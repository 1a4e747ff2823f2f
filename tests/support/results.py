"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from touchline.definitions import load_sql_definitions
from touchline.sources.schemas import SCHEMAS

DEFINITIONS = load_sql_definitions()


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    return _sorted_arrow_rows((df.select(*columns) if columns else df).toArrow())


def sorted_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def query_duckdb(data_dir, statement):
    """Run a SQL statement against the source tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
        return pa.table(connection.sql(statement))


def sql_rows(data_dir, statement):
    return _sorted_arrow_rows(query_duckdb(data_dir, statement))


def assert_equals_sql(df, data_dir, statement):
    """Assert that schema and rows, including duplicates, match DuckDB's. Return the row count."""
    actual = df.toArrow()
    expected = query_duckdb(data_dir, statement)
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    expected_rows = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in _sorted_arrow_rows(expected)
    ]
    for row, expected_row in zip(_sorted_arrow_rows(actual), expected_rows):
        assert row == expected_row
    assert actual.num_rows == expected.num_rows
    return actual.num_rows


def _sorted_arrow_rows(table):
    return sorted_rows(zip(*[column.to_pylist() for column in table.columns]))
