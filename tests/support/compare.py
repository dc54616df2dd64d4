"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from areapulse.sources.tables import SCHEMAS


def to_tuples(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_float_key, [
        (value is None, float(f"{value:.6g}") if isinstance(value, float) else 0)
        for value in row
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual, expected = (
        sorted(to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert got == want or (
            len(got) == len(want) and all(map(_values_match, got, want))
        ), f"{got} != {want}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, input_dir: str, **table_overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the tables in ``input_dir``, substituting any given in ``table_overrides``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            if name in table_overrides:
                conn.register(name, table_overrides[name])
            elif path.exists():
                conn.read_parquet(str(path)).create_view(name)
        return pa.table(conn.sql(sql))


def assert_matches_sql(actual: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that column names, types and rows match a reference query, which must return at least one row."""
    result = actual.toArrow()
    expected = run_sql(sql, input_dir)
    assert [(col.name, col.type) for col in result.schema] == [
        (col.name, col.type) for col in expected.schema
    ]
    assert expected.num_rows, "nothing to compare with"
    sort_keys = [(name, "ascending") for name in map(str, range(result.num_columns))]
    sorted_tables = [
        table.rename_columns(list(dict(sort_keys))).sort_by(sort_keys)
        for table in (result, expected)
    ]
    if sorted_tables[0].columns != sorted_tables[1].columns:
        assert_same_rows(result, expected)


def assert_has_records(actual: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that ``actual`` matches a non-empty collection of records, comparing only the columns in ``actual``."""
    columns = actual.columns
    expected_rows = [tuple(record.get(name) for name in columns) for record in expected]
    assert expected_rows, "nothing to compare with"
    assert_same_rows(actual, expected_rows)
