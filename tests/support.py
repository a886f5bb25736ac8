"""Test helpers for comparing results, running cross-check SQL and injecting job failures."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from footfall.crosscheck import render_crosscheck_sql
from footfall.sources.extracts import EXTRACT_SCHEMAS, get_extract_path


def query_extract(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables of an extract."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in EXTRACT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{get_extract_path(str(data_dir), table)}'"
        )
    return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the result rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*[column.to_pylist() for column in table.columns], strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point rounding can't change the order."""

    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (type(value).__name__, value if value is not None and value == value else 0)
            for value in floats_last
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}\nnot {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame, data_dir: str | Path, query_name: str
) -> None:
    """Assert that the result has the same columns, types and rows as the cross-check query ``query_name``."""
    actual = result.toArrow()
    expected = query_extract(data_dir, render_crosscheck_sql(query_name))
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_rows(actual, collect_sorted_rows(expected))


@contextmanager
def failing_once(target: object, method: str) -> Iterator[None]:
    """Simulate a job crash by patching a method to raise, and assert that the block fails with that error."""
    with patch.object(target, method, side_effect=RuntimeError("made-up stop")):
        with pytest.raises(Exception, match="made-up stop"):
            yield
