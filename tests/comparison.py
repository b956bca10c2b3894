"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from featureloom.queries.check_sql import load_check_sql
from featureloom.sources.datasets import TABLE_SCHEMAS

# JSON columns are compared by parsed content because key order and formatting can differ.
JSON_COLUMNS = {"attributes_json", "message_value", "store_value", "repaired_json"}


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def run_reference_sql(query_name: str, data_dir: str) -> list[dict]:
    """Run the reference SQL for ``query_name`` in DuckDB and return its rows."""
    return run_sql(load_check_sql(query_name), data_dir).to_pylist()


def _normalize_value(column: str, value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    if column in JSON_COLUMNS and value:
        try:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        except ValueError:
            return value
    return value


def _normalize_and_sort(rows: list[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        row_values = [row[name] for name in sorted(row)]
        floats = [value for value in row_values if isinstance(value, float)]
        return (
            repr([None if isinstance(value, float) else value for value in row_values]),
            floats,
        )

    return sorted(
        (
            {name: _normalize_value(name, value) for name, value in row.items()}
            for row in rows
        ),
        key=sort_key,
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    actual_rows, expected_rows = (
        _normalize_and_sort(rows if isinstance(rows, list) else records(rows))
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        is_match = left == right or (
            left.keys() == right.keys()
            and all(_is_close(left[k], right[k]) for k in left)
        )
        assert is_match, f"got\n{left}\nexpected\n{right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    actual_table = actual.toArrow()
    expected_table = run_sql(sql, data_dir)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual_table, expected_table)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_same_rows(actual_table.to_pylist(), expected_table.to_pylist())


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several columns as tuples, sorted by ``repr``."""
    collected = [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.select(*columns).collect()
    ]
    return sorted(collected, key=repr)


def index_by_key(df: DataFrame, key: str) -> dict:
    rows = records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def get_single_row(df: DataFrame) -> dict:
    (row,) = records(df)
    return row


def assert_has_values(row: dict, **expected) -> None:
    assert {name: row[name] for name in expected} == expected, row
