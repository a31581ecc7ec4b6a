"""Helpers for comparing results, ignoring row order and treating NaNs as equal."""

import contextlib
import io
import math

import duckdb
import pyarrow as pa

from stationbook.sources.tables import TABLE_SCHEMAS


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table as a list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def collect_records(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected, tolerance=0.0):
    """Assert that rows match in any order, including duplicates. ``actual`` may be a DataFrame."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row), f"{row} != {expected_row}"
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df):
    """Return the formatted ``explain`` output for a DataFrame."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql, data_dir):
    """Run a DuckDB query on the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(
        collect_rows(actual),
        collect_rows(expected, *actual.column_names),
        tolerance=1e-9,
    )


def _get_column_types(table):
    return {field.name: field.type for field in table.schema}


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact, rounded
