"""Comparing a query's result with what its SQL gives in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str) -> pa.Table:
    # Without room to spill, a statement that explodes fails at once instead of filling the disk.
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as database:
        for table in Path(folder).glob("*.parquet"):
            database.read_parquet(str(table)).create_view(table.stem)
        return database.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return repr(
            [
                _sort_key(item)
                for item in sorted(value, key=lambda v: isinstance(v, float))
            ]
        )
    return f"{value + 0.0:.6f}" if isinstance(value, float) else repr(value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            map(_values_match, left.values(), right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """The same rows in any order; doubles may differ in their last digits."""
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(left, right), f"\n  actual:   {left}\n  expected: {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    actual = result.toArrow()
    expected = run_sql(sql, folder)

    def columns(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (c.name, "list" if pa.types.is_list(c.type) else str(c.type))
            for c in table.schema
        ]

    assert columns(actual) == columns(
        expected
    ), f"{columns(actual)} != {columns(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
