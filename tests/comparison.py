"""Order-independent comparison of Spark results with expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from opslake import crosscheck


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0, "") if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key, [
            round(value, 6) if isinstance(value, float) else -math.inf for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(
    result: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    actual_rows = collect_sorted_rows(result)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sort_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_duckdb(data_dir: str, statement: str) -> pa.Table:
    """Run a complete SQL statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def fetch_duckdb_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the sorted rows of a DuckDB query, which may reference the shared cross-check views."""
    return collect_sorted_rows(run_duckdb(data_dir, crosscheck.expand_query(query)))


def assert_matches_sql(result_df: DataFrame, job, data_dir: str) -> int:
    """Assert that the result has the columns, types and rows of the job's reference SQL. Return the row count."""
    expected = run_duckdb(data_dir, crosscheck.get_reference_sql(job))
    actual = result_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows(actual, expected)
    return actual.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("tz=")[0]) for field in table.schema]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
