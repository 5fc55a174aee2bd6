"""Helpers for comparing Spark results with expected rows and SQL specifications."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickvol.schemas import TABLE_SCHEMAS


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                scan = f"read_parquet('{source}', can_have_nan = true)"
                connection.execute(f"CREATE VIEW {name} AS FROM {scan}")
        return pa.table(connection.sql(query))


def to_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, with timestamps as timezone-aware datetimes."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, comparing doubles with a relative tolerance."""
    actual, expected = (
        sorted(to_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"\n     got {actual_row}\nexpected {expected_row}"


def assert_matches_sql(
    result: DataFrame | pa.Table, query: str, data_dir: str | Path
) -> None:
    """Assert that the result has the same columns, types and rows as the query output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(actual, expected)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so that floating-point noise cannot change the order."""
    exact = [
        repr(getattr(v, "timestamp", lambda v=v: v)())
        for v in row
        if not _is_float_or_null(v)
    ]
    return exact, [f"{v:.6e}" if isinstance(v, float) else "" for v in row]


def _is_float_or_null(value: object) -> bool:
    return value is None or isinstance(value, float)


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-15)
    return a == b
