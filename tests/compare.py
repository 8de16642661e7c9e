"""Compare results as multisets of rows, with a tolerance for floating-point summation order."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "payments",
    "payment_messages",
    "payment_lines",
    "payment_records",
    "payment_documents",
)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples with naive UTC timestamps, regardless of the system time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_to_naive_utc, row)) for row in zip(*columns)]


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            # Use tables rather than views: Parquet statistics exclude NaN, and DuckDB relies on them.
            if table in statement:
                conn.execute(
                    f"CREATE TABLE {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
                )
        result = conn.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    columns, expected = run_sql(data_dir, statement)
    assert df.columns == columns
    assert_same_rows(df, expected)


def _to_naive_utc(value: object) -> object:
    return (
        value.replace(tzinfo=None) - value.utcoffset()
        if isinstance(value, datetime)
        else value
    )


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return non_float_key, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
        key=sort_key,
    )


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return type(ours) is type(theirs) and ours == theirs
