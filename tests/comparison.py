"""Helpers for comparing job output with DuckDB reference queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallystar.sources.extracts import TABLE_SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    conn = duckdb.connect(config={"threads": 2})
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')")
    return conn


def _sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float columns first so floating-point error does not affect their order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = repr([0.0 if isinstance(value, float) else value for value in row])
        return exact_key, [
            (math.isnan(value), value) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-10)
    return found == expected


def assert_same_rows(found, expected) -> None:
    """Assert multiset equality, comparing doubles to 12 digits (under a cent for any total)."""
    found = _sort_rows(found)
    expected = _sort_rows(expected)
    for left, right in zip(found, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(found) == len(
        expected
    ), f"unmatched: {found[-3:]}, expected: {expected[-3:]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    with connect(data_dir) as conn:
        conn.execute(f"CREATE TABLE expected AS {sql}")
        expected = conn.table("expected")
        spark_types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        found = df.toArrow()
        conn.register("found", found)
        assert_same_rows(
            conn.sql("FROM found EXCEPT ALL FROM expected").fetchall(),
            conn.sql("FROM expected EXCEPT ALL FROM found").fetchall(),
        )
    return found.num_rows


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query against the tables in ``data_dir`` and return all rows."""
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()
