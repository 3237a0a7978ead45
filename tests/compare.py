"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

import json
import math
from collections.abc import Iterable
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows in a deterministic order, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0,) if value is None else (1, value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows = to_sorted_rows(actual)
    expected_rows = (
        to_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else sort_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame, data_dir: str | Path, sql: str, json_column: str | None = None
) -> None:
    """Assert that column names, types and rows match the query result. ``json_column`` is compared as parsed JSON."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    if json_column:
        actual = _normalize_json_column(actual, json_column)
        expected = _normalize_json_column(expected, json_column)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(actual, to_sorted_rows(expected))


def _normalize_json_column(table: pa.Table, name: str) -> pa.Table:
    def parse_exact(number: str) -> list[str]:
        return ["number", str(Fraction(number))]

    values = (
        raw and json.loads(raw, parse_float=parse_exact, parse_int=parse_exact)
        for raw in table[name].to_pylist()
    )
    normalized = [json.dumps(value, sort_keys=True) for value in values]
    return table.set_column(
        table.column_names.index(name), name, pa.array(normalized, pa.string())
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition(",")[0]) for field in table.schema]


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return found == wanted
