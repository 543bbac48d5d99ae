"""Compare Spark results against DuckDB queries or expected rows computed in Python."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from inkmeter.sources.schemas import ANALYTICS_EVENTS
from inkmeter.sqltext import expand_sql

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    'STRUCT("key" VARCHAR, "value" STRUCT(string_value VARCHAR, int_value BIGINT))[]': ANALYTICS_EVENTS[
        "event_params"
    ],
}


def run_duckdb_query(data_dir: str, sql: str):
    """Run SQL against the tables in ``data_dir``. ``${name}`` expands to the library's SQL statement of that name."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(expand_sql(sql))


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.8g}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floating-point values."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _normalize_value(value):
    """Recursively convert lists, Spark rows and DuckDB dicts to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    expected = run_duckdb_query(data_dir, sql)
    types = [
        DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, types))
    assert (
        df.dtypes == expected_dtypes
    ), f"\n   got {df.dtypes}\nwanted {expected_dtypes}"
    assert_rows_equal(
        list(map(_normalize_value, df.collect())),
        list(map(_normalize_value, expected.fetchall())),
    )
