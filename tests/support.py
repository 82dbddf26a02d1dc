"""Shared test helpers for building small tables and comparing results."""

import contextlib
import io
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from leafline.operators.batches import arrow_schema
from leafline.plans import load_job_sql
from leafline.sources.tables import SCHEMAS

MIDNIGHT = datetime(2026, 3, 15, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp at the given offset in seconds from ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), arrow_schema(SCHEMAS[table_name]))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to a data directory as Parquet; all other tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a table without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dictionary indexed by ``key``, asserting that the key is unique."""
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_definition(result_df: DataFrame, job: str, data_dir: str) -> None:
    """Assert that a job's output matches the result of its SQL definition."""
    expected = run_sql(data_dir, load_job_sql()[job])
    assert result_df.columns == expected.column_names
    assert_rows_equal(collect_rows(result_df), expected.to_pylist())


def assert_rows_equal(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-8
) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n     got {actual_row}\nexpected {expected_row}"


def _row_sort_key(row: dict) -> list[str]:
    return [
        str(value) for value in row.values() if isinstance(value, int | str | datetime)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        same_keys = list(actual) == list(expected)
        return same_keys and _is_close(
            list(actual.values()), list(expected.values()), tolerance
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
