"""Helpers for comparing results against DuckDB queries and reading job output."""

import csv
import datetime as dt
import io
import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillwise.schema import TABLE_SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
            )
    return connection


def _normalize_row(row) -> tuple:
    """Convert timestamps to UTC, since Spark's are in local time and DuckDB's are zone-aware."""
    return tuple(x.astimezone(dt.UTC) if isinstance(x, dt.datetime) else x for x in row)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(got: object, expected: object) -> bool:
    if isinstance(got, float) and isinstance(expected, (float, int)):
        return math.isclose(got, expected, rel_tol=1e-11, abs_tol=1e-9)
    return got == expected


def assert_same_rows(got, expected) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    got, expected = (
        sorted(
            map(
                _normalize_row, rows.collect() if isinstance(rows, DataFrame) else rows
            ),
            key=_sort_key,
        )
        for rows in (got, expected)
    )
    assert len(got) == len(expected), f"{len(got)} rows instead of {len(expected)}"
    for got_row, expected_row in zip(got, expected):
        assert len(got_row) == len(expected_row) and all(
            map(_values_match, got_row, expected_row)
        ), f"{got_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as ``sql`` on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        spark_types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        expected = list(zip(result.columns, spark_types))
        assert df.dtypes == expected, f"{df.dtypes} != {expected}"
        assert_same_rows(df, result.fetchall())


def run_query(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def read_json_output(output_dir: Path) -> list[dict]:
    """Read the JSON records that a job wrote to ``output_dir``."""
    part_files = sorted(output_dir.glob("part-*"))
    lines = (
        line for part_file in part_files for line in part_file.read_bytes().splitlines()
    )
    return [json.loads(line) for line in lines]


def read_csv_output(output_dir: Path) -> list[dict]:
    """Read the CSV records that a job wrote to ``output_dir``, using a non-Spark parser."""
    contents = (
        part_file.read_bytes().decode()
        for part_file in sorted(output_dir.glob("part-*"))
    )
    return [
        row
        for text in contents
        for row in csv.DictReader(io.StringIO(text, newline=""))
    ]
