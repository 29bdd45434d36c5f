"""Helpers for comparing Spark results with DuckDB results or plain Python rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from uptake_atlas.sqlspec import build_sql


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> list[dict]:
    """Run the named reference SQL query and return its rows as dicts."""
    return run_sql(data_dir, build_sql(name)).to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(_normalise_type(column.type)).to_pylist()
        for column in table.columns
    ]
    return list(zip(*columns))


def get_query_plan(df: DataFrame) -> str:
    """Return the query plan that ``explain("formatted")`` would print."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_same_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing doubles with a tolerance."""
    actual_rows = sorted(collect_rows(result), key=_order)
    expected_rows = sorted(map(tuple, expected), key=_order)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got!r}, expected {want!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the result has the same column names, types and rows as the output of a DuckDB statement."""
    actual = result.toArrow()
    expected = run_sql(data_dir, statement)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(actual, collect_rows(expected))


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, _normalise_type(field.type)) for field in table.schema]


def _normalise_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_list(data_type):
        return pa.list_(_normalise_type(data_type.value_type))
    if pa.types.is_struct(data_type):
        return pa.struct(
            [(field.name, _normalise_type(field.type)) for field in data_type]
        )
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _order(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [round(value, 7) for value in row if isinstance(value, float)],
    )


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
