"""Test helpers for reading results and comparing them regardless of row order."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rankcast.sources.tables import SCHEMAS, table_path


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_report_lines(report_dir: Path) -> list[list[str]]:
    """Return the lines of each part file in a report, asserting that every file starts with a UTF-8 BOM."""
    contents = [path.read_bytes() for path in report_dir.glob("part-*.csv")]
    assert contents and all(content.startswith(b"\xef\xbb\xbf") for content in contents)
    return [content.decode("utf-8-sig").splitlines() for content in contents]


def connect(
    data_dir: str, tables: Iterable[str] = SCHEMAS
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for name in tables:
        path = table_path(data_dir, name)
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return left == right


def _sort_rows(rows: list[dict], columns: list[str]) -> list[list]:
    def sort_key(value):
        return (
            value is None,
            round(value, 7) if isinstance(value, float) else str(value),
        )

    return sorted(
        ([row[name] for name in columns] for row in rows),
        key=lambda row: list(map(sort_key, row)),
    )


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    assert len(actual) == len(expected)
    if expected:
        columns = list(expected[0])
        assert set(actual[0]) == set(columns)
        for actual_row, expected_row in zip(
            _sort_rows(actual, columns), _sort_rows(expected, columns)
        ):
            assert _is_close(
                actual_row, expected_row, tolerance
            ), f"{columns}: {actual_row} instead of {expected_row}"


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that the tables have the same schema (column names, order and types) and the same rows."""

    def get_schema(table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_schema(actual) == get_schema(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), tolerance)
