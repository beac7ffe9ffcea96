"""Helpers for comparing results and building small test inputs."""

import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from types import ModuleType

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from stillroom.sources.tables import TABLES


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str = "source_path") -> dict:
    """Collect rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = collect_rows(df)
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(
    data_dir: str, sql: str, tables: Iterable[str] = TABLES
) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in tables:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.execute(sql)


def pair_queries_with_sql(
    query_module: ModuleType, sql_module: ModuleType
) -> dict[str, tuple[Callable, str]]:
    """Pair each query function with the SQL constant of the same name, skipping queries without one."""
    return {
        name.lower(): (getattr(query_module, name.lower()), sql)
        for name, sql in vars(sql_module).items()
        if name.isupper() and callable(getattr(query_module, name.lower(), None))
    }


def assert_matches_sql(
    result_df: DataFrame,
    data_dir: str,
    sql: str,
    ignored_columns: tuple[str, ...] = (),
    tables: Iterable[str] = TABLES,
) -> None:
    """Assert that the DataFrame matches the DuckDB result, checking column order but ignoring row order."""
    expected = run_sql(data_dir, sql, tables)
    actual = result_df.drop(*ignored_columns).toArrow()
    assert actual.column_names == [column[0] for column in expected.description]
    assert_same_rows(
        [tuple(row.values()) for row in actual.to_pylist()], expected.fetchall()
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    actual, expected = (
        sorted(rows, key=lambda row: repr(_mask_float(row)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row!r:.600} differs from {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _mask_float(value):
    if isinstance(value, list | tuple):
        return [_mask_float(item) for item in value]
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return None if isinstance(value, float) else value


def _values_match(a, b) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=2e-7, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
