"""Helpers to query a feed directory with DuckDB and compare results, ignoring row order."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


@cache
def _connection(data_dir: str):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for feed in Path(data_dir).glob("*.parquet"):
        path_pattern = feed / "*.parquet" if feed.is_dir() else feed
        connection.execute(f"CREATE VIEW {feed.stem} AS SELECT * FROM '{path_pattern}'")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    return _connection(str(data_dir)).sql(sql).to_arrow_table()


def _naive_utc(table: pa.Table) -> pa.Table:
    def strip_timezone(data_type: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    return table.cast(
        pa.schema([(field.name, strip_timezone(field.type)) for field in table.schema])
    )


def _sort_key(row: tuple) -> list:
    return [
        (0,) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in row
    ]


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the result as sorted tuples, converting timestamps to naive UTC."""
    table = _naive_utc(result.toArrow() if isinstance(result, DataFrame) else result)
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    actual = _naive_utc(df.toArrow())
    expected = _naive_utc(run_sql(data_dir, sql))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)
