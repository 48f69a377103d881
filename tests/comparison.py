"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support import TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement against the tables in `data_dir` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, statement: str
) -> int:
    """Assert that the schema and rows match the SQL result, with a tolerance for doubles, and return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(statement).to_arrow_table()
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"
    return actual.num_rows


def _sorted_rows(table) -> list[dict]:
    return sorted(
        table.to_pylist(),
        key=lambda row: repr(
            [value for value in row.values() if not isinstance(value, float)]
        ),
    )


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9)
    return ours == theirs
