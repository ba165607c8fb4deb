"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from jamline.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows are equal."""
    table = actual.toArrow()
    assert list(zip(table.schema.names, table.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(_to_tuples(table), _to_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal, ignoring order. Doubles are compared with a small tolerance."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column into a sorted list."""
    return sorted(row[name] for row in df.collect())


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(values.to_pylist() for values in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
