"""Helpers for comparing a DataFrame with a DuckDB query result or with expected rows."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def run_sql(query, data_dir):
    """Run a DuckDB query on the tables in ``data_dir`` and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in Path(data_dir).glob("*.parquet"):
            if table.stem in query:
                files = table / "*.parquet" if table.is_dir() else table
                connection.execute(
                    f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.execute(query)
        columns = [
            (name, _SPARK_TYPES.get(str(type_), str(type_)))
            for name, type_, *_ in result.description
        ]
        return columns, result.fetchall()


def assert_matches_sql(df, query, data_dir):
    """Assert that ``df`` has the same columns, types and rows as the query result, and return the row count."""
    columns, expected = run_sql(query, data_dir)
    assert df.dtypes == columns, f"got {df.dtypes}, expected {columns}"
    assert_same_rows(df.collect(), expected)
    return len(expected)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, allowing for floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


@contextmanager
def checks_started(request, check):
    """Submit ``check(name)`` for each selected test using the requesting fixture and yield the futures by ``name``.

    On small data, Spark planning and scheduling dominate query time, so the checks run concurrently.
    """
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            item.callspec.params["name"]: pool.submit(
                check, item.callspec.params["name"]
            )
            for item in test_items
        }
    finally:
        pool.shutdown(cancel_futures=True)


def _order(row):
    """Return a sort key that compares rounded doubles first and uses full precision only to break ties."""
    return [
        f"{value + 0.0:.5e}" if isinstance(value, float) else repr(value)
        for value in row
    ], repr(row)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
