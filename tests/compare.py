"""Helpers for running SQL statements in DuckDB and comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.awkward import COLUMNS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read an exported table as a list of dicts, with timestamps in UTC."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return [dict(zip(arrow_table.column_names, row)) for row in tuples(arrow_table)]


def tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect rows as tuples in their existing order, with timestamps in UTC."""
    return [tuple(map(_in_utc, row.values())) for row in _as_arrow(table).to_pylist()]


def sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    return sorted(tuples(table), key=_sort_key)


def by_key(df: DataFrame, key: str, value: str) -> dict:
    """Collect the `key` and `value` columns into a dict, asserting that keys are unique."""
    pairs = tuples(df.select(key, value))
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_json_parses_per_step(df: DataFrame) -> list[int]:
    """Count the `from_json` calls in each physical plan node, omitting nodes with none."""
    counts = (node.count("from_json(") for node in physical_plan(df).splitlines())
    return [count for count in counts if count]


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, comparing floats with a small tolerance."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _schema_signature(actual) == _schema_signature(expected)
    collect_rows = tuples if ordered else sorted_tuples
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_close_counts(pairs: Iterable[tuple[int, int]]) -> None:
    """Assert that approximate and exact distinct counts agree, allowing for a 5% standard error."""
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(error <= max(0.3 * exact, 5) for error, exact in errors)
    assert sum(error <= max(0.15 * exact, 2) for error, exact in errors) >= 0.98 * len(
        errors
    )


def _as_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _in_utc(value):
    return value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    rounded = (
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )
    return tuple((value is not None, value) for value in rounded)


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
