"""Helpers for comparing a Spark result with the equivalent DuckDB reference query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starmart import duckdb_sql

STATEMENTS = duckdb_sql.load_statements()
_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted independently of Spark's output order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')")
    return connection


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that schema and rows match DuckDB, with a float tolerance for summation order."""
    reference = connect_duckdb(data_dir).sql(STATEMENTS[query_name])
    dtypes = [str(dtype).lower().replace(" ", "") for dtype in reference.types]
    assert result_df.dtypes == [
        (column, _SPARK_TYPES.get(dtype, dtype))
        for column, dtype in zip(reference.columns, dtypes)
    ]
    actual = collect_sorted_rows(result_df)
    expected = sort_rows(reference.fetchall())
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_cells_match, got, wanted)
        ), f"{got} is not {wanted}"


def _cells_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
