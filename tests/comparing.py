"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(query))


def as_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    ordered: bool = False,
) -> None:
    """Assert that rows match, including duplicates, with a float tolerance for summation order."""
    actual = as_tuples(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_row_sort_key)
        expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected, strict=True):
        is_equal = row == expected_row or all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        )
        assert is_equal, f"{row} instead of {expected_row}"


def assert_matches_sql(
    result_df: DataFrame, query: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_duckdb_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows_equal(as_tuples(actual), as_tuples(expected), ordered)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return actual == expected


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so rounding errors cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]
