"""Order-independent row comparisons, with a tolerance for floating-point summation error."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stridelake.schemas import ALL_TABLES

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
    "DOUBLE[]": "array<double>",
}


def open_duckdb(store_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ALL_TABLES:
        if (path := Path(store_dir) / f"{table.name}.parquet").exists():
            connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{path}'")
    return connection


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(_unordered(df.select(*columns) if columns else df), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    actual, expected = (
        Counter(map(_hashable, _unordered(rows))) for rows in (actual, expected)
    )
    unexpected = sorted((actual - expected).elements(), key=_sort_key)
    missing = sorted((expected - actual).elements(), key=_sort_key)
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(unexpected) == len(missing), (unexpected[-1:], missing[-1:])


def assert_matches_sql(actual_df: DataFrame, sql: str, store_dir: str | Path) -> None:
    """Assert that the DataFrame's schema and rows match the result of running the SQL in DuckDB."""
    with open_duckdb(store_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = expected.fetchall()
    assert expected_rows, "the input gives the comparison nothing to compare"
    assert_same_rows(actual_df, expected_rows)


def _unordered(rows: DataFrame | list[tuple]) -> Iterable[tuple]:
    if isinstance(rows, DataFrame):
        return zip(*[column.to_pylist() for column in rows.toArrow().columns])
    return rows


def _hashable(row: tuple) -> tuple:
    return tuple([tuple(value) if isinstance(value, list) else value for value in row])


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
