"""Helpers for comparing results against DuckDB or plain Python references, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | Iterable[Sequence]


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in an input folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def as_tuples(rows: Rows) -> list[tuple]:
    """Convert rows to tuples, normalizing timestamps to UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [
        tuple(
            value.astimezone(timezone.utc) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    ]


def assert_same_rows(actual: Rows, expected: Rows, absolute: float = 1e-10) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance for floating-point error."""
    actual, expected = as_tuples(actual), as_tuples(expected)
    float_columns = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            str(value) for i, value in enumerate(row) if i not in float_columns
        ]
        return exact_values, [
            "" if row[i] is None else f"{row[i] + 0.0:.6e}"
            for i in sorted(float_columns)
        ]

    def is_close(left, right) -> bool:
        if (
            left is None
            or right is None
            or not (isinstance(left, float) or isinstance(right, float))
        ):
            return left == right
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=absolute) or (
            math.isnan(left) and math.isnan(right)
        )

    differences = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(
            sorted(actual, key=sort_key), sorted(expected, key=sort_key)
        )
        if len(actual_row) != len(expected_row)
        or not all(map(is_close, actual_row, expected_row))
    ]
    count_summary = f"{len(actual)} rows for {len(expected)} expected"
    assert not differences and len(actual) == len(
        expected
    ), f"{count_summary}; first differences: {differences[:3]}"
