"""Helpers for comparing Spark and DuckDB results on the same archive."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickflow.plans.sql_equivalents import get_equivalent_sql, expand_shared_sql


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB with each archive table registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(expand_shared_sql(statement)))


def fetch_sql_rows(statement: str, data_dir: str | Path) -> list[tuple]:
    return sorted_rows(run_sql(statement, data_dir))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted nulls first, with timestamps as naive UTC."""
    columns = [column.to_pylist() for column in _plain(result).columns]
    return sorted(zip(*columns), key=lambda row: [_sort_key(value) for value in row])


def assert_matches_sql(spark: SparkSession, query: Callable, data_dir: str) -> int:
    """Assert that a query matches its SQL equivalent and return the row count."""
    actual = query(spark, data_dir).toArrow()
    assert_same_table(
        _normalize_event_json(actual),
        _normalize_event_json(run_sql(get_equivalent_sql(query), data_dir)),
    )
    return actual.num_rows


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order and floating-point rounding error."""
    actual = _plain(actual)
    expected = _plain(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    for left, right in zip(sorted_rows(actual), sorted_rows(expected)):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def _plain(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _normalize_event_json(table: pa.Table) -> pa.Table:
    """Normalize the JSON in ``event_type``, since its whitespace and escaping are unspecified."""
    if "event_type" not in table.column_names:
        return table
    normalized_values = [
        json.dumps(json.loads(text)) if text and text[0] in "{[" else text
        for text in table["event_type"].to_pylist()
    ]
    column_index = table.column_names.index("event_type")
    return table.set_column(
        column_index, "event_type", pa.array(normalized_values, pa.string())
    )


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
