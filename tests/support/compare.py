"""Helpers for comparing Spark results against DuckDB."""

from collections.abc import Callable, Iterable
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from martwright.sources.schemas import INPUT_SCHEMAS
from martwright.statements import sql_for, with_common_terms

# DuckDB type names mapped to their Spark equivalents, where they differ.
SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
}


def connect(data_dir: Path | str):
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def ask(data_dir: Path | str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the input tables and shared SQL definitions, and return its rows."""
    return connect(data_dir).sql(with_common_terms(sql)).fetchall()


def assert_matches_sql(
    result: DataFrame, query: Callable, data_dir: Path | str
) -> None:
    connection = connect(data_dir)
    expected = connection.sql(sql_for(query))
    types = (
        SPARK_TYPES.get(name := str(dtype).lower(), name) for dtype in expected.types
    )
    assert result.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected, strict=False):
        assert len(found) == len(wanted) and all(
            map(_values_equal, found, wanted)
        ), f"{found} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [value is None for value in row] + [
        value for value in floats_last if value is not None
    ]


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted and type(found) is type(wanted)
