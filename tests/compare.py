"""Helpers for comparing Spark results with expected rows and DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hirestrata.sources.inputs import INPUT_SCHEMAS, input_path
from hirestrata.sql_twins import expand_sql_template

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(
    data_dir: Path | str, statement: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement on the input tables in DuckDB and return its Spark-style dtypes and its rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            if Path(input_path(data_dir, name)).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{input_path(data_dir, name)}'"
                )
        result = connection.sql(expand_sql_template(statement))
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def fetch_sql_rows(data_dir: Path | str, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def assert_matches_sql(result: DataFrame, data_dir: Path | str, statement: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, statement)
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_same_rows(result, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted with nulls last."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is None, value),
    )


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
