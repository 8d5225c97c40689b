"""Compare Spark and DuckDB results as multisets of plain Python rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pyarrow as pa

TABLES = ("wiki_changes", "topic_records", "recorded_lines", "feed_captures")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def normalize_value(value):
    """Convert timestamps to epoch seconds and structs to tuples."""
    if isinstance(value, datetime.datetime):
        return int(
            (
                value if value.tzinfo else value.replace(tzinfo=datetime.timezone.utc)
            ).timestamp()
        )
    if isinstance(value, dict):
        return tuple(normalize_value(field) for field in value.values())
    return value


def rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as normalized tuples, preserving row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [normalize_value(row) for row in table.to_pylist()]


def assert_same_rows(actual, expected) -> None:
    """Assert that two results or lists of tuples match, ignoring order and comparing floats to nine digits."""
    actual, expected = (
        sorted(result if isinstance(result, list) else rows(result), key=_row_sort_key)
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def assert_matches_sql(result_df, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB query's, and return the row count."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _layout(actual.schema) == _layout(expected.schema)
    assert_same_rows(actual, expected)
    return actual.num_rows


def _layout(fields) -> list[tuple]:
    return [(field.name, _type_name(field.type)) for field in fields]


def _type_name(data_type: pa.DataType):
    if pa.types.is_struct(data_type):
        return _layout(data_type)
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _row_sort_key(row: tuple) -> str:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(
        [
            non_float_values,
            [f"{value:.6g}" for value in row if isinstance(value, float)],
        ]
    )


def _is_close(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
