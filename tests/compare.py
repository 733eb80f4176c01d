"""Helpers for comparing query results with each other and with their reference SQL."""

import math
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.queries import sql


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def select(data_dir: str, query: str) -> list[dict]:
    """Run a query that may reference the shared layer CTEs and return its rows as dicts."""
    return run_duckdb_query(data_dir, sql.prepend_layer_ctes(query)).to_pylist()


def to_arrow_table(df: DataFrame) -> pa.Table:
    """Collect a DataFrame as an Arrow table with timezone-naive UTC timestamps."""
    table = df.toArrow()
    dtypes = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def to_dicts(df: DataFrame) -> list[dict]:
    return to_arrow_table(df).to_pylist()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = to_arrow_table(data) if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_for_comparison(rows: Sequence[tuple]) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point error cannot misalign the compared rows."""
    column_indices = range(len(rows[0]) if rows else 0)
    sort_columns = sorted(
        column_indices,
        key=lambda column: any(isinstance(row[column], float) for row in rows),
    )
    return sorted(
        rows,
        key=lambda row: [
            (row[column] is not None, row[column]) for column in sort_columns
        ],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[tuple],
    ordered: bool = False,
) -> None:
    """Assert that the rows match, including duplicates, with a tolerance of 1e-9 for floats."""
    actual_rows = to_tuples(actual)
    expected_rows = expected if isinstance(expected, list) else to_tuples(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:10]}"
    if not ordered:
        actual_rows = _sort_for_comparison(actual_rows)
        expected_rows = _sort_for_comparison(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that a result has the same columns, types and rows as its reference SQL.

    Row order is also checked if the statement has a top-level ORDER BY.
    """
    statement = sql.statement(query_name)
    actual = to_arrow_table(result)
    expected = run_duckdb_query(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(
        actual, expected, ordered=bool(re.search("^ORDER BY", statement, re.MULTILINE))
    )
