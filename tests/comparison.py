"""Compare a plan's result with that of its plain SQL in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a statement over views of the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_tuples(table: pa.Table) -> list[tuple]:
    """A table's rows as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two bags of rows are equal, but for the last digits of doubles."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{tuple(got)} instead of {tuple(wanted)}, among {len(actual)} and {len(expected)} rows"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal column names, types and rows."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).split("[")[0].split("<")[0])
        for column in table.schema
    ]


def _sort_key(row: Sequence) -> tuple:
    """Doubles decide last, so that a differing last digit hardly ever changes the order."""
    exact = [repr(value) if not isinstance(value, float) else "" for value in row]
    return exact, [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
